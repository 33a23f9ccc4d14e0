"""Mixing sources to target weights by capped water-filling.

Each source is to give a share of all words in proportion to its weight, but no
document may be repeated more than ``MAX_EPOCHS`` times. A source that would
need more stops there, and what it leaves is dealt to the others by weight until
none is above. All documents of a source are repeated as often as its target
allows in whole rounds; a seeded order of the documents decides which are taken
once more, the last of them in part, so that a source's words meet its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 17
#: A source's seeded order is cut into this many parts, so that no task needs all of a source.
PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str) -> Column:
    """Number of words, the longest runs without space, tab, line feed or their like; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row for each source with its size.

    Sources take the ``weights`` in turn, in the order of their names' code
    points with null last. There is a level at which the smaller of weight x
    level and limit, summed over all sources, equals all words. In the order of
    limit / weight the sources that stop at their limit come first, so the level
    is that of the first source that stays below its limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    limit = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy(limit / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    leveled = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).select(
        "*", F.struct(F.row_number().over(order), level.alias("level")).alias("place")
    )
    below = F.when(F.col("place.level") * F.col("weight") < limit, F.col("place"))
    share = F.min(below).over(everything)["level"] * F.col("weight")
    return leveled.select("source", "source_size", F.least(share, limit.cast("double")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``) with ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of words that the mix takes of a document, repeats
    counted: at most ``max_epochs`` times its size, and the target when summed
    over a source. Documents without words give none. Rows with a null source
    form a source of their own; repeated rows count each. The same rows and seed
    give the same result in any order and partitioning. Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    lot = F.xxhash64(F.lit(seed), "doc_id")
    # A key that is never null, so that joining and numbering need one shuffle.
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    dealt = docs.withColumns(
        {"_key": source_key, "_part": F.pmod(F.shiftright(lot, 40), F.lit(PARTS)), "_lot": lot}
    )
    parts = dealt.groupBy("_key", "_part").agg(F.first("source").alias("source"), F.sum("size").alias("_words"))
    parts = parts.checkpoint()
    sizes = parts.groupBy("_key").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).withColumn("_key", source_key).drop("source")

    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    goal = F.round("target").cast("long")
    whole = F.floor(goal / F.greatest("source_size", F.lit(1)))
    begun = F.coalesce(F.sum("_words").over(earlier), F.lit(0))
    plan = parts.select("_key", "_part", begun.alias("_begun")).join(targets, "_key")
    plan = plan.withColumns({"_whole": whole, "_rest": goal - whole * F.col("source_size") - F.col("_begun")})

    within = Window.partitionBy("_key", "_part").orderBy("_lot", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_rest") - F.coalesce(F.sum("size").over(within), F.lit(0))
    taken = F.col("_whole") * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    mixed = dealt.join(plan, ["_key", "_part"]).withColumn("taken", taken.cast("long"))
    return mixed.select(*docs.columns, "source_size", "target", "taken")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with ``copy`` counting from 1.

    Of a document that is taken in part, the last copy ends after the words
    taken; ``n_chars`` is each copy's length.
    """
    size = F.greatest("size", F.lit(1))
    mixed = mix(docs.drop("copy").withColumn("size", words("text"))).where("taken > 0")
    copies = mixed.select("*", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / size).cast("int"))).alias("copy"))
    rest = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    first_words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), rest, F.lit("}+"))
    cut = F.call_function("regexp_extract", F.col("text"), first_words, F.lit(0))
    text = F.when(rest < F.col("size"), cut).otherwise(F.col("text"))
    copies = copies.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return copies.select(*docs.drop("copy").columns, "copy")
