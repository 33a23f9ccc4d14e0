"""Classes of near-duplicate documents: BagMinHash signatures, bands, verified overlaps.

Documents are compared as multisets of their five-word shingles. A BagMinHash
signature agrees in a register with a probability equal to the weighted Jaccard
similarity. Documents that agree in all registers of a band are candidates;
their real overlap is computed before they are linked, and linked documents
form a class.

No step puts a whole group into one task: exact copies are one node from the
start, and in each bucket the members are compared with two leaders, one of them
the member that most others resemble. Where that leaves a bucket in several
classes, an exact similarity join over rare shingles finds the links between
them. Texts that are put together from the same common passages and are all just
not similar enough share no rare shingles; that join compares those each with
each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import SLICE_BYTES, mix, slices, windows, word_hashes
from tillroll.session import work_folder

WORDS = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 share no band with a probability of 6 in 100,000.
BANDS, ROWS = 32, 6

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and each text's first one, plus their number.

    A text of fewer than ``WORDS`` words is one shingle; one without words has none.
    """
    words, at = word_hashes(texts)
    hashes, where = windows(words, at, tuple(range(WORDS)))
    text = np.searchsorted(at, where, "right") - 1
    sizes = np.diff(at)
    short = np.flatnonzero((sizes > 0) & (sizes < WORDS))
    if len(short):
        places = np.arange(len(words)) - np.repeat(at[:-1], sizes)
        marked = np.append(mix(words + places.astype(np.uint64) * _GOLDEN), np.uint64(0))
        whole = np.add.reduceat(marked, np.stack((at[short], at[short + 1]), axis=1).ravel())[::2]
        hashes, text = np.concatenate((hashes, mix(whole))), np.concatenate((text, short))
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def weighted(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text, 44-bit shingle, how often)."""
    text = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    keys = np.sort((text << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[first], np.diff(np.append(first, len(keys)))
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def bag_minhash(text: np.ndarray, items: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """BagMinHash signatures: one row of ``registers`` arrival times for each text.

    Every item has a Poisson process of points in time over its possible
    weights. The weights are whole numbers, split into the intervals 0-1, 1-2,
    2-4, 4-8, ..., each with a process of its own, so that an item needs only the
    processes up to its weight; points above the weight are passed over. Each
    point belongs to one register, which keeps its earliest. Points are drawn
    up to a time by which all registers of most texts are full, and on to twice
    that time for the rest. Texts without items keep infinite times.
    """
    levels = 1 + np.ceil(np.log2(weights)).astype(np.int64)
    item = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1)
    seeds = mix(items[item] + level.astype(np.uint64) * _GOLDEN)
    text, weight = text[item], weights[item]
    signature = np.full(texts * registers, np.inf)
    total = np.bincount(text, weights=np.minimum(weight - low, width), minlength=texts)
    until = registers * (np.log(registers) + 2) / np.maximum(total, 1)
    while len(text):
        time, seed, live = np.zeros(len(text)), seeds.copy(), np.arange(len(text))
        while len(live):
            seed = mix(seed + _GOLDEN)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[live]
            soon = time < until[text[live]]
            time, seed, live = time[soon], seed[soon], live[soon]
            point = mix(seed ^ _GOLDEN)
            register = ((point >> np.uint64(40)) % np.uint64(registers)).astype(np.int64)
            place = low[live] + (point & np.uint64(0xFFFFFFFF)).astype(np.int64) % width[live]
            real = place < weight[live]
            np.minimum.at(signature, text[live][real] * registers + register[real], time[real])
        open_texts = np.isinf(signature.reshape(texts, registers)).any(axis=1)
        more = open_texts[text]
        text, weight, seeds, low, width = text[more], weight[more], seeds[more], low[more], width[more]
        until *= 2
    return signature.reshape(texts, registers)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Signatures take many times the memory of their texts.
    for part in slices(batches, "text", SLICE_BYTES // 2):
        text, items, weights = weighted(*shingles(part.column("text")))
        times = bag_minhash(text, items, weights, len(part), BANDS * ROWS)
        keys = np.zeros((len(part), BANDS), dtype=np.uint64)
        keys += np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            keys = mix(keys * _GOLDEN + times.view(np.uint64)[:, row * BANDS : (row + 1) * BANDS])
        full = np.isfinite(times[:, 0])
        ends = np.append(0, np.cumsum(full * BANDS)).astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("node"), part.column("digest"), bands], ["node", "digest", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as 32-bit numbers; further occurrences have numbers of their own."""
    for part in slices(batches, "text", SLICE_BYTES // 2):
        text, items, counts = weighted(*shingles(part.column("text")))
        which = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        numbers = mix(np.repeat(items, counts) + which.astype(np.uint64) * _GOLDEN).astype(np.uint32)
        sizes = np.bincount(text, weights=counts, minlength=len(part)).astype(np.int64)
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("node"), pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers.view(np.int32)))],
            ["node", "shingles"],
        )


def _buckets(nodes: DataFrame) -> DataFrame:
    """``band``, ``node`` and the number of ``members`` of all bands that several nodes share."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return members.join(shared, "band").checkpoint()


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (``node``, ``leader``) of each bucket's members with its two leaders."""
    # Of the documents in a bucket, the one that meets most others over all its bands is
    # the likeliest origin of the rest.
    standing = members.groupBy("node").agg(F.sum("members").alias("standing"))
    ranked = members.join(standing, "node").select("band", "node", "standing")
    leaders = ranked.groupBy("band").agg(
        F.max(F.struct("standing", "node")).alias("hub"),
        F.min(F.struct(F.xxhash64("node").alias("lot"), "node")).alias("drawn"),
    )
    leaders = leaders.select("band", F.explode(F.array("hub.node", "drawn.node")).alias("leader"))
    pairs = members.join(leaders, "band").where("node <> leader")
    return pairs.select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")).distinct()


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``pairs`` whose shingles are similar enough."""
    common = F.size(F.array_intersect("shingles", "others"))
    return (
        pairs.join(sets.select("node", "shingles"), "node")
        .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others")), "leader")
        # common / (both - common) >= SIMILARITY
        .where(common * (1 + SIMILARITY) >= SIMILARITY * (F.size("shingles") + F.size("others")))
        .select("node", "leader")
    )


def _unresolved(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``class_id`` of all members of buckets that hold more than one class."""
    # Of two members each is the other's leader.
    named = members.where("members > 2").join(classes, "node", "left")
    named = named.select("band", "node", F.coalesce("class_id", "node").alias("class_id"))
    mixed = named.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    return named.join(mixed, "band", "left_semi").select("node", "class_id").distinct()


def _across_classes(sets: DataFrame) -> DataFrame:
    """All pairs (``node``, ``leader``) of different classes that can be similar enough, and few others.

    Each text's shingles are ordered from rare to common. ``rest`` counts those
    from a shingle on, so the first one that two texts share bounds their
    overlap; only shingles early enough for ``SIMILARITY`` are looked up. Rows of
    a shingle's largest class are joined with those of other classes only.
    """
    words = sets.select("set", "node", "class_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = words.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = words.join(counts, "shingle").groupBy("set", "node", "class_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared")
    )
    early = ordered.select("node", "class_id", "size", F.size("shared").alias("all"), F.posexplode("shared").alias("at", "entry"))
    early = early.select("node", "class_id", "size", (F.col("all") - F.col("at")).alias("rest"), "entry.shingle")
    early = early.where(F.col("rest") >= SIMILARITY * F.col("size") - 1e-6)
    kinds = early.groupBy("shingle", "class_id").agg(F.count("*").alias("rows"))
    kinds = kinds.groupBy("shingle").agg(F.count("*").alias("classes"), F.max(F.struct("rows", "class_id")).alias("largest"))
    early = early.join(kinds.where("classes > 1"), "shingle")
    early = early.withColumn("aside", F.col("class_id") != F.col("largest.class_id")).drop("classes", "largest").checkpoint()
    # The shorter text of a pair shares more of its shingles than the longer one.
    short = early.where(F.col("rest") * (1 + SIMILARITY) >= 2 * SIMILARITY * F.col("size") - 1e-6).alias("a")
    long = early.alias("b")
    fits = (
        (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class_id") != F.col("b.class_id")) & (F.col("a.size") <= F.col("b.size"))
        & (F.least("a.rest", "b.rest") * (1 + SIMILARITY) >= SIMILARITY * (F.col("a.size") + F.col("b.size")) - 1e-6)
    )
    pairs = short.where("aside").join(long, fits).select("a.node", F.col("b.node").alias("leader"))
    pairs = pairs.unionAll(short.where("not aside").join(long.where("aside"), fits).select("a.node", F.col("b.node").alias("leader")))
    return pairs.select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")).distinct()


def _components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach (``node``, ``class_id``).

    In every round a node takes the smallest class of its neighbours and then
    that class's own class, so that long chains need few rounds.
    """
    both = links.select("node", F.col("leader").alias("other"))
    both = both.unionAll(links.select(F.col("leader").alias("node"), F.col("node").alias("other"))).checkpoint()
    classes = both.groupBy("node").agg(F.least("node", F.min("other")).alias("class_id")).checkpoint()
    while True:
        near = both.join(classes.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("class_id").alias("near")
        )
        lower = classes.join(near, "node").select("node", "class_id", F.least("class_id", "near").alias("next"))
        jump = classes.select(F.col("node").alias("next"), F.col("class_id").alias("beyond"))
        moved = (
            lower.join(jump, "next", "left")
            .select("node", F.least("next", "beyond").alias("class_id"), F.col("class_id").alias("before"))
            .checkpoint()
        )
        classes = moved.select("node", "class_id")
        if moved.where("class_id < before").isEmpty():
            return classes


def _row_key(doc_id: str, digest: str = "digest") -> Column:
    """A row's ``doc_id``, or a number from the text's digest where it is null."""
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(digest))


def _digest() -> Column:
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def _grouped_texts(docs: DataFrame) -> DataFrame:
    """Every different text as ``digest``, with its group of near duplicates and the group's first row.

    ``first`` has the smallest ``doc_id`` of the group and the digest of a text
    with it; the id is null only if no row of the group has one.
    """
    folder = work_folder(docs.sparkSession, "near_duplicates")
    signed = docs.select(F.col("doc_id").cast("long").alias("node"), _digest().alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    signed.mapInArrow(_bands, "node long, digest string, bands array<long>").write.parquet(f"{folder}/signatures")
    signatures = docs.sparkSession.read.parquet(f"{folder}/signatures")
    # One node for each text: the smallest id of its copies, if any has one.
    texts = signatures.groupBy("digest").agg(F.min("node").alias("id"), F.first("bands").alias("bands"))
    texts = texts.select("digest", "id", _row_key("id").alias("node"), "bands").checkpoint()
    members = _buckets(texts)
    pairs = _candidates(members).checkpoint()

    wanted = pairs.select("node").unionAll(pairs.select("leader")).distinct()
    sets = signed.select(_row_key("node").alias("node"), "text").join(wanted, "node", "left_semi").mapInArrow(
        _shingle_sets, "node long, shingles array<int>"
    )
    sets = sets.withColumn("set", F.monotonically_increasing_id()).checkpoint()
    links = _alike(pairs, sets).checkpoint()
    classes = _components(links)
    unresolved = _unresolved(members, classes).checkpoint()
    if not unresolved.isEmpty():
        more = _alike(_across_classes(sets.join(unresolved, "node")), sets).checkpoint()
        if not more.isEmpty():
            classes = _components(links.unionAll(more))
    grouped = texts.select("digest", "id", "node").join(classes, "node", "left")
    grouped = grouped.select("digest", "id", F.coalesce("class_id", "node").alias("group")).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")).alias("first")
    return grouped.select("digest", "group").join(grouped.groupBy("group").agg(first), "group")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document; the class is its smallest ``doc_id``.

    Equal texts share a class. Different texts are linked if the weighted
    Jaccard similarity of their five-word shingles is at least 0.8, and links
    join classes. A null text counts as empty; texts without words are only
    alike if they are equal. Rows that share a ``doc_id`` are one document and
    share a class; a null ``doc_id`` stays null and takes a class by its text,
    which is null too if no document like it has an id. Further columns are
    ignored; an empty table gives an empty result.
    """
    classes = _grouped_texts(docs).select("digest", F.col("first.id").alias("class_id"))
    return docs.select("doc_id", _digest().alias("digest")).join(classes, "digest").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest ``doc_id``.

    Of rows that share this id one stays. Where no row of a class has an id, one
    of them stays as well.
    """
    first = _grouped_texts(docs).select("first.*").distinct()
    first = first.select(F.col("digest").alias("_digest"), _row_key("id").alias("_key"))
    rows = docs.withColumn("_digest", _digest()).withColumn("_key", _row_key("doc_id", "_digest"))
    return rows.join(first, ["_key", "_digest"], "left_semi").dropDuplicates(["_key", "_digest"]).select(docs.columns)
