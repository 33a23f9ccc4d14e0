"""Quality rules: repetition and length limits, and n-gram perplexity within each language's usual range.

Every language has a modified Kneser-Ney model over pairs of words, counted from
all documents. The most frequent words are known by their hashes; all others of a
language are equally likely where one of them stands. The pairs' counts are kept in sorted arrays of hashes, one for each range of hashes, and are never in
one place: documents send their pairs to the ranges and get back the sum of the
logarithms. Only the most frequent pairs, a fixed number, go out to all tasks.
Texts whose perplexity lies far outside the range of their language are rejected:
above it stands noise, below it boilerplate that repeats itself.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import mix, slices, utf8, windows, word_hashes
from tillroll.session import work_folder

MIN_WORDS, MAX_REPEATED = 50, 50
#: So many (language, word) pairs are known by themselves, and so many word pairs are scored without a look-up.
VOCABULARY, COMMON = 1 << 15, 1 << 18
#: Words seen less often than this are never known by themselves.
LEAST = 3
#: Other languages are tried for a text of which less than this share are known words.
FOREIGN = 0.5
#: The band reaches this many times the distance from the median to the quartile beyond each quartile, and farther
#: for short texts, whose means vary more: by SHORT divided by the root of their number of words.
REACH, SHORT = 4.0, 2.0
#: Below the band, texts are rejected if at least this share of their words stands in repeated windows.
REPEATS = 0.1
#: Text bytes whose pairs are counted together, and words of a range of hashes.
SLICE, RANGE_WORDS = 8 << 20, 4 << 20

#: Words are counted by so many bits of their hashes, in so many groups.
_BITS, _GROUPS = 24, 64
#: In pairs, frequent words are numbers from 1 on, and two marks stand for rare words and for the beginning of a text.
_WORD = 16
_RARE, _START = 0, (1 << _WORD) - 1
_MASK = (1 << _WORD) - 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_ALONE = np.sort(word_hashes(pa.array([a + b for a in string.punctuation for b in ("", *string.punctuation)]))[0])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Words(NamedTuple):
    """Languages with numbers from 1 on (0 for none and for rare ones), and which word numbers are frequent.

    ``rare`` counts the different other words of each language.
    """

    languages: dict[str, int]
    frequent: np.ndarray
    rare: np.ndarray


def _pack(values: np.ndarray, rising: bool = False) -> bytes:
    """Numbers as bytes that compress well: first all highest bytes, at last all lowest ones, of ``rising`` numbers' steps."""
    values = np.diff(values, prepend=0) if rising else values
    return values.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes, rising: bool = False) -> np.ndarray:
    values = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(">i8").ravel().astype(np.int64)
    return np.cumsum(values) if rising else values


def _spoken(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` without marks that stand alone, which would make tables look like easy prose."""
    words, at = word_hashes(texts)
    kept = _ALONE[np.minimum(np.searchsorted(_ALONE, words), len(_ALONE) - 1)] != words
    return words[kept], np.append(0, np.cumsum(kept))[at]


def _numbers(hashes: np.ndarray, language: np.ndarray) -> np.ndarray:
    return (mix(hashes + language.astype(np.uint64)) >> np.uint64(64 - _BITS)).astype(np.int64)


def _labels(part: pa.RecordBatch, languages: dict[str, int]) -> np.ndarray:
    return np.array([languages.get(name, 0) for name in part.column("lang").to_pylist()], dtype=np.int64)


def _cutoff(histogram: dict[int, int], most: int) -> int:
    """The smallest count that at most ``most`` things reach."""
    reached, last = 0, max(histogram, default=0) + 1
    for count in sorted(histogram, reverse=True):
        reached += histogram[count]
        if reached > most:
            break
        last = count
    return last


def frequent_words(docs: DataFrame) -> tuple[Words, int]:
    """The most frequent words of all documents, and the number of all words."""
    # A number for a language fits into a byte; rarer languages share a model.
    top = docs.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(255).collect()
    languages = {row["lang"]: i + 1 for i, row in enumerate(top)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, spoken = np.zeros(1 << _BITS, dtype=np.int32), np.zeros(1 << _BITS, dtype=np.uint8)
        for part in slices(batches, "text"):
            words, at = _spoken(part.column("text"))
            language = np.repeat(_labels(part, languages), np.diff(at))
            found, first, counts = np.unique(_numbers(words, language), return_index=True, return_counts=True)
            total[found] += counts.astype(np.int32)
            spoken[found] = np.maximum(spoken[found], language[first].astype(np.uint8))
        found = np.flatnonzero(total)
        at = np.searchsorted(found, np.arange(_GROUPS + 1) * ((1 << _BITS) // _GROUPS))
        own = [(i, found[at[i] : at[i + 1]]) for i in range(_GROUPS) if at[i] < at[i + 1]]
        columns = [[_pack(o, True) for _, o in own], [_pack(total[o]) for _, o in own], [_pack(spoken[o]) for _, o in own]]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in own], pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["group", "words", "counts", "languages"])

    def add(table: pa.Table) -> pa.Table:
        """The words of one group that can be frequent, and for each language and count the number of the others."""
        words = np.concatenate([_unpack(b.as_py(), True) for b in table["words"]])
        counts, language = (np.concatenate([_unpack(b.as_py()) for b in table[c]]) for c in ("counts", "languages"))
        words, first, place = np.unique(words, return_index=True, return_inverse=True)
        totals, language = np.bincount(place, weights=counts).astype(np.int64), language[first]
        often = totals >= LEAST
        rest, times = np.unique(totals[~often] << 8 | language[~often], return_counts=True)
        columns = [np.append(words[often], np.full(len(rest), -1)), np.append(totals[often], rest >> 8), np.append(language[often], rest & 255), np.append(np.ones(often.sum(), np.int64), times)]
        return pa.table(dict(zip(("word", "count", "language", "words"), map(pa.array, columns))))

    packed = docs.select("text", "lang").mapInArrow(count, "group int, words binary, counts binary, languages binary")
    counted = packed.groupBy("group").applyInArrow(add, "word long, count long, language long, words long").checkpoint()
    histogram = {row["count"]: row["words"] for row in counted.groupBy("count").agg(F.sum("words").alias("words")).collect()}
    known = F.col("count") >= max(LEAST, _cutoff(histogram, VOCABULARY))
    frequent, rare = np.zeros(1 << _BITS, dtype=bool), np.ones(256)
    frequent[counted.where(known).select("word").toArrow()["word"].to_numpy()] = True
    for row in counted.where(~known).groupBy("language").agg(F.sum("words").alias("words")).collect():
        rare[row["language"]] = row["words"]
    return Words(languages, np.packbits(frequent), rare), sum(count * words for count, words in histogram.items())


def _known(words: Words) -> np.ndarray:
    """For each word number its place among the frequent ones from 1 on, or 0."""
    frequent = np.unpackbits(words.frequent)
    return np.cumsum(frequent, dtype=np.uint16) * frequent


def pairs(part: pa.RecordBatch, words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each word with the one before it, the text of each, and the texts' languages.

    The number holds language, earlier word and word. ``known`` is what
    ``_known`` gives for the ``words``.
    """
    texts = part.column("text")
    hashes, at = _spoken(texts)
    sizes, language = np.diff(at), _labels(part, words.languages)
    text = np.repeat(np.arange(len(texts)), sizes)
    number = known[_numbers(hashes, language[text])]
    share = np.bincount(text, weights=number > 0, minlength=len(texts)) / np.maximum(sizes, 1)
    own = np.isin(text, np.flatnonzero(share < FOREIGN))
    if own.any():  # a wrong label must not make a text look like noise
        for other in range(len(words.languages) + 1):
            tried = np.bincount(text[own], weights=known[_numbers(hashes[own], np.full(own.sum(), other))] > 0, minlength=len(texts))
            better = tried / np.maximum(sizes, 1) > share
            share, language = np.where(better, tried / np.maximum(sizes, 1), share), np.where(better, other, language)
        number = known[_numbers(hashes, language[text])]
    number = number.astype(np.int64)
    before = np.append(_START, number[:-1])[: len(number)]
    before[at[:-1][sizes > 0]] = _START
    return (language[text] << 2 * _WORD) | (before << _WORD) | number, text, language


def _ranges(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the ``keys`` by range, and where each range begins in it."""
    own = (mix(keys.astype(np.uint64)) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    return order, np.searchsorted(own[order], np.arange(ranges + 1))


def count_pairs(docs: DataFrame, words: Words, ranges: int) -> DataFrame:
    """One row for each range of hashes: ``keys``, its sorted different pairs, and their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(words)
        kept: list[np.ndarray] = []

        def packed() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(kept), return_counts=True)
            order, at = _ranges(keys, ranges)
            own = [(i, order[at[i] : at[i + 1]]) for i in range(ranges) if at[i] < at[i + 1]]
            columns = [pa.array([i for i, _ in own], pa.int32()), pa.array([_pack(keys[o], True) for _, o in own], pa.binary()), pa.array([_pack(counts[o]) for _, o in own], pa.binary())]
            kept.clear()
            yield pa.RecordBatch.from_arrays(columns, ["range", "keys", "counts"])

        size = 0
        for part in slices(batches, "text"):
            kept.append(pairs(part, words, known)[0])
            size += part.column("text").nbytes
            if size >= SLICE:
                yield from packed()
                size = 0
        if kept:
            yield from packed()

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([_unpack(b, c == "keys") for b in table[c].to_pylist()]) for c in ("keys", "counts"))
        keys, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, weights=counts).astype(np.int64)
        return pa.table({"range": table["range"][:1], "keys": pa.array([_pack(keys, True)], pa.binary()), "counts": pa.array([_pack(totals)], pa.binary())})

    schema = "range int, keys binary, counts binary"
    return docs.select("text", "lang").mapInArrow(count, schema).groupBy("range").applyInArrow(merge, schema)


class Model(NamedTuple):
    """Modified Kneser-Ney: what is known of a pair's two words, and the counts of the most frequent pairs."""

    discounts: np.ndarray  # for each language, what counts of 0, 1, 2 and more are lowered by
    contexts: np.ndarray
    totals: np.ndarray
    freed: np.ndarray
    endings: np.ndarray
    chances: np.ndarray
    rare: np.ndarray
    common: np.ndarray
    counts: np.ndarray

    def log_chances(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log probability of each pair's word after the one before it; ``counts`` are the pairs' own.

        All rare words of a language are equally likely where one of them stands.
        """
        context = np.searchsorted(self.contexts, keys >> _WORD)
        ending = np.searchsorted(self.endings, _ending(keys))
        cut = self.discounts[keys >> 2 * _WORD, np.minimum(counts, 3)]
        chances = np.log((counts - cut + self.freed[context] * self.chances[ending]) / self.totals[context])
        rare = (keys & _MASK) == _RARE
        chances[rare] -= np.log(self.rare[keys[rare] >> 2 * _WORD])
        return chances


def _ending(keys: np.ndarray) -> np.ndarray:
    return (keys >> 2 * _WORD << _WORD) | (keys & _MASK)


def learn(grams: DataFrame, rare: np.ndarray) -> Model:
    """The model of all counted pairs.

    A word's chance without context is in how many different pairs it is the
    second. Counts of one, two and more are lowered by discounts of their own for
    each language, and what that frees goes to these chances.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*([_unpack(b, c == "keys") for b in batch.column(c).to_pylist()] for c in ("keys", "counts"))):
                for kind, ids in (("context", keys >> _WORD), ("ending", _ending(keys)), ("count", counts)):
                    found, place = np.unique(ids, return_inverse=True)
                    sums = [np.bincount(place, weights=w, minlength=len(found)).astype(np.int64) for w in (counts, *(counts == k for k in (1, 2, 3, 4)), counts > 0)]
                    columns = [pa.array([kind] * len(found), pa.string()), pa.array(found), *map(pa.array, sums)]
                    yield pa.RecordBatch.from_arrays(columns, ["kind", "id", "total", "n1", "n2", "n3", "n4", "pairs"])

    sums = ["total", "n1", "n2", "n3", "n4", "pairs"]
    described = grams.mapInArrow(describe, f"kind string, id long, {', '.join(s + ' long' for s in sums)}")
    # At most one context and one ending for each frequent word and each class of words in a language.
    table = described.groupBy("kind", "id").agg(*(F.sum(s).alias(s) for s in sums)).toArrow().sort_by("id")
    own = lambda kind: {c: table.filter(pc.equal(table["kind"], kind))[c].to_numpy() for c in ("id", *sums)}
    context, ending, count = own("context"), own("ending"), own("count")

    language = context["id"] >> _WORD
    times = np.stack([np.bincount(language, weights=context[f"n{k}"], minlength=256) for k in (1, 2, 3, 4)]).clip(1)
    y = times[0] / (times[0] + 2 * times[1])
    cuts = np.stack([np.zeros(256), *(k - (k + 1) * y * times[k] / times[k - 1] for k in (1, 2, 3))], axis=1)
    cuts = np.clip(cuts, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])
    more = context["pairs"] - context["n1"] - context["n2"]
    freed = (np.stack((context["n1"], context["n2"], more), axis=1) * cuts[language, 1:]).sum(axis=1)
    different = np.bincount(ending["id"] >> _WORD, weights=ending["pairs"], minlength=256)
    chances = ending["pairs"] / different[ending["id"] >> _WORD]

    least = _cutoff(dict(zip(count["id"].tolist(), count["pairs"].tolist())), COMMON)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = (np.concatenate([_unpack(b, c == "keys") for b in batch.column(c).to_pylist()]) for c in ("keys", "counts"))
            yield pa.RecordBatch.from_arrays([pa.array(keys[counts >= least]), pa.array(counts[counts >= least])], ["key", "count"])

    common = grams.mapInArrow(choose, "key long, count long").toArrow().sort_by("key")
    return Model(cuts, context["id"], context["total"].astype(float), freed, ending["id"], chances, rare, common["key"].to_numpy(), common["count"].to_numpy())


def _repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text: its words, and those in three-word windows that occur twice or more in it."""
    words, at = word_hashes(texts)
    keys, where = windows(words, at, (0, 1, 2))
    text = (np.searchsorted(at, where, "right") - 1).astype(np.uint64)
    free = np.uint64(64 - len(texts).bit_length())
    keys = (keys >> (np.uint64(64) - free)) | (text << free)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = where[order[np.append(same, False) | np.append(False, same)]] if len(keys) else where
    marked = np.zeros(len(words), dtype=np.int64)
    for k in range(3):
        marked[twice + k] = 1
    return np.diff(at), np.diff(np.append(0, np.cumsum(marked))[at])


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")] if text and "\n" in text else []
    return len(lines) - len(set(lines))


def _measures(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``_COUNTS`` for each text."""
    data, at = utf8(texts)
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[at])
    words, repeated = _repeated_words(texts)
    lines = np.array([_repeated_lines(t) for t in texts.to_pylist()], dtype=np.int64)
    return [words, per_text(~_SPACE[data] & ((data & 0xC0) != 0x80)), per_text(_SYMBOL[data]), lines, repeated]


def measure(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, the counts, the model's ``language`` and the mean ``log_perplexity`` of every document.

    A text without words has no perplexity. Intermediate tables go to ``folder``.
    """
    spark, doc_id = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    words, total = frequent_words(docs)
    ranges = 1 + total // RANGE_WORDS
    count_pairs(docs, words, ranges).write.parquet(f"{folder}/pairs")
    grams = spark.read.parquet(f"{folder}/pairs")
    model = learn(grams, words.rare)
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    schema = f"slice long, place int, doc_id {doc_id}, {counts}, language int, scored long, known double, range int, keys binary, places binary"

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the sum over common pairs, and for each slice and range the other pairs."""
        numbers = _known(words)
        names = [column.strip().split()[0] for column in schema.split(", ")]
        own, begun, size = uuid.uuid4().int >> 65, 0, 0
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def others(doc_id: pa.DataType) -> pa.RecordBatch:
            keys, text = (np.concatenate(column) for column in zip(*kept))
            order = np.lexsort((text, keys))
            keys, text = keys[order], text[order]
            order, at = _ranges(keys, ranges)
            rest = [(i, order[at[i] : at[i + 1]]) for i in range(ranges) if at[i] < at[i + 1]]
            nulls = [pa.nulls(len(rest), t) for t in (pa.int32(), doc_id, *[pa.int64()] * len(_COUNTS), pa.int32(), pa.int64(), pa.float64())]
            columns = [pa.array([i for i, _ in rest], pa.int32()), *(pa.array([_pack(x[o], x is keys) for _, o in rest], pa.binary()) for x in (keys, text))]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(rest), own)), *nulls, *columns], names)

        for part in slices(batches, "text"):
            keys, text, language = pairs(part, words, numbers)
            at = np.minimum(np.searchsorted(model.common, keys), max(0, len(model.common) - 1))
            known = model.common[at] == keys if len(model.common) else np.zeros(len(keys), bool)
            sums = np.bincount(text[known], weights=model.log_chances(keys[known], model.counts[at[known]]), minlength=len(part))
            n, scored = len(part), np.bincount(text, minlength=len(part))
            nulls = [pa.nulls(n, t) for t in (pa.int32(), pa.binary(), pa.binary())]
            columns = [pa.array(np.full(n, own)), pa.array(np.arange(begun, begun + n, dtype=np.int32)), part.column("doc_id"), *map(pa.array, _measures(part.column("text")))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(language.astype(np.int32)), pa.array(scored), pa.array(sums), *nulls], names)
            kept.append((keys[~known], text[~known] + begun))
            begun, size = begun + n, size + part.column("text").nbytes
            if size >= SLICE:
                yield others(part.schema.field("doc_id").type)
                own, begun, size = uuid.uuid4().int >> 65, 0, 0
                kept.clear()
        if kept:
            yield others(part.schema.field("doc_id").type)

    docs.select("doc_id", "text", "lang").mapInArrow(look, schema).write.parquet(f"{folder}/looked")
    looked = spark.read.parquet(f"{folder}/looked")

    def score(asked: pa.Table, counted: pa.Table) -> pa.Table:
        """The sums of each slice's documents over the pairs of one range."""
        known, counts = (_unpack(counted[c][0].as_py(), c == "keys") for c in ("keys", "counts"))
        chances = model.log_chances(known, counts)
        places, sums = [], []
        for keys, text in zip(asked["keys"], asked["places"]):
            text, keys = _unpack(text.as_py()), _unpack(keys.as_py(), True)
            found, place = np.unique(text, return_inverse=True)
            places.append(_pack(found, True))
            sums.append(np.bincount(place, weights=chances[np.searchsorted(known, keys)]).astype(np.float32).tobytes())
        return pa.table({"slice": asked["slice"], "places": pa.array(places, pa.binary()), "sums": pa.array(sums, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        """The sums of one slice's documents over all ranges."""
        places = np.concatenate([_unpack(b.as_py(), True) for b in table["places"]])
        sums = np.bincount(places, weights=np.concatenate([np.frombuffer(b.as_py(), np.float32) for b in table["sums"]]))
        return pa.table({"slice": pa.array(np.full(len(sums), table["slice"][0].as_py())), "place": pa.array(np.arange(len(sums), dtype=np.int32)), "others": pa.array(sums)})

    asked = looked.where("range is not null").select("slice", "range", "keys", "places")
    scored = asked.groupBy("range").cogroup(grams.join(asked.select("range").distinct(), "range", "left_semi").groupBy("range")).applyInArrow(score, "slice long, places binary, sums binary")
    others = scored.groupBy("slice").applyInArrow(add, "slice long, place int, others double")
    mean = -(F.col("known") + F.coalesce("others", F.lit(0.0))) / F.col("scored")
    rows = looked.where("range is null").join(others, ["slice", "place"], "left")
    return rows.select("doc_id", *_COUNTS, "language", F.when(F.col("scored") > 0, mean).alias("log_perplexity"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``perplexity`` and ``kept`` of every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept``: not so, and the perplexity lies in the band of
    its language, which all documents that pass the first rules define. A null
    text counts as empty and fails; repeated rows are judged each; further
    columns are ignored.
    """
    folder = work_folder(docs.sparkSession, "quality_rules")
    measure(docs, folder).write.parquet(f"{folder}/measured")
    measured = docs.sparkSession.read.parquet(f"{folder}/measured").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    )
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    bands = measured.where(~F.col("base_failed")).groupBy("language").agg(quartiles.alias("q"))
    reach = lambda distance: REACH * F.greatest(distance, F.lit(0.02))
    low = F.col("q")[0] - reach(F.col("q")[1] - F.col("q")[0])
    high = F.col("q")[2] + reach(F.col("q")[2] - F.col("q")[1])
    bands = bands.select("language", low.alias("low"), high.alias("high"))
    slack = SHORT / F.sqrt(F.greatest("n_words", F.lit(1)))
    # A document with copies is likely too, which is no fault of its own.
    boilerplate = (F.col("log_perplexity") < F.col("low") - slack) & (F.col("n_repeat_words") >= REPEATS * F.col("n_words"))
    usual: Column = ~boilerplate & (F.col("log_perplexity") <= F.col("high") + slack)
    # One row for each of at most 256 languages.
    return measured.join(F.broadcast(bands), "language", "left").select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"), F.exp("log_perplexity").alias("perplexity"),
    )
