"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over a few words in a row that looks at some of
them and passes over the others, so a changed word there does not hide a match.
The seeds of all benchmark items are looked up at every word of every document.
Around a hit the item is laid over the document word by word, and the document
counts as contaminated if enough words agree; changed words are tolerated, and
so are a few added or missing ones, behind which the rest agrees again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from tillroll.llm.texts import PLAIN, slices, windows, word_hashes
from tillroll.session import work_folder

#: Each mask looks at five words; the first needs them in a row. If a fifth of an item's words is changed, one of
#: them still fits somewhere: either five words in a row are whole, or every five in a row have one change, and
#: the masks fit all such patterns over fifteen words, and all patterns of ten to sixteen words.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
#: Items of five to nine words have one change at most and are looked up by four words.
SHORT_MASKS = ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4))
SHORT, LONG = 5, 10
#: Share of an item's words that must agree.
OVERLAP = 0.8
#: Positions of an item that differ by at most this many words are one occurrence.
SHIFT = 8
#: Items go out to the executors in blocks of about this many characters; each block is one pass.
BLOCK_CHARS = 4 << 20
_FILTER_BITS = 22


class Seeds(NamedTuple):
    """Benchmark items as word hashes, and their seeds in sorted order; ``lines`` has those too short for seeds."""

    items: list
    words: np.ndarray
    at: np.ndarray
    masks: list[int]
    keys: np.ndarray
    places: np.ndarray
    seen: np.ndarray
    lines: tuple[np.ndarray, np.ndarray]


def _whole_lines(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One key for each text of fewer than ``SHORT`` words that has any, and its number."""
    keys, lines, sizes = [], [], np.diff(at)
    for size in range(1, SHORT):
        found, where = windows(words, at, tuple(range(size)))
        line = np.searchsorted(at, where, "right") - 1
        keys.append(found[sizes[line] == size] + np.uint64(size))
        lines.append(line[sizes[line] == size])
    return np.concatenate(keys), np.concatenate(lines)


def seeds(items: list, texts: list[str | None]) -> Seeds:
    """Index the items' texts under the masks for their lengths."""
    words, at = word_hashes(pa.array(texts, pa.string()), PLAIN)
    sizes = np.diff(at)
    kinds = (sizes >= LONG, (sizes >= SHORT) & (sizes < LONG))
    masks, keys, places = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, mask in enumerate(MASKS + SHORT_MASKS):
        found, place = windows(words, at, mask)
        own = kinds[i >= len(MASKS)][np.searchsorted(at, place, "right") - 1]
        if own.any():
            masks.append(i)
            keys.append(found[own] + np.uint64(i))
            places.append(place[own])
    keys, places = np.concatenate(keys), np.concatenate(places)
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
    lines, short = _whole_lines(words, at)
    by_key = np.argsort(lines, kind="stable")
    return Seeds(items, words, at, masks, keys[order], places[order], seen, (lines[by_key], short[by_key]))


def _matches(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal keys, as places in ``keys`` and in ``sorted_keys``."""
    low = np.searchsorted(sorted_keys, keys, "left")
    count = np.searchsorted(sorted_keys, keys, "right") - low
    each = np.repeat(np.arange(len(keys)), count)
    return each, np.repeat(low, count) + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)


def _on_lines(texts: pa.Array, index: Seeds) -> tuple[np.ndarray, np.ndarray]:
    """(text, item) for the shortest items, where they stand alone on a line."""
    if not len(index.lines[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    split = pc.split_pattern(texts.fill_null(""), "\n")
    keys, line = _whole_lines(*word_hashes(split.flatten(), PLAIN))
    each, place = _matches(index.lines[0], keys)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    text, item = np.unique(np.stack((text[line[each]], index.lines[1][place])), axis=1)
    return text, item


def _in_text(texts: pa.Array, index: Seeds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, at = word_hashes(texts, PLAIN)
    hits = [np.zeros((3, 0), np.int64)]
    for i in index.masks:
        keys, where = windows(words, at, (MASKS + SHORT_MASKS)[i])
        keys = keys + np.uint64(i)
        maybe = index.seen[keys >> np.uint64(64 - _FILTER_BITS)]
        keys, where = keys[maybe], where[maybe]
        each, found = _matches(index.keys, keys)
        place = index.places[found]
        item = np.searchsorted(index.at, place, "right") - 1
        # Where the item's first word would lie; it can be before the text.
        hits.append(np.stack((np.searchsorted(at, where[each], "right") - 1, item, where[each] - (place - index.at[item]))))
    text, item, start = np.unique(np.concatenate(hits, axis=1), axis=1)
    if not len(text):
        return text, item, np.zeros(0)
    sizes = np.diff(index.at)[item]
    pair = np.repeat(np.arange(len(item)), sizes)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = start[pair] + step
    inside = (place >= at[text[pair]]) & (place < at[text[pair] + 1])
    same = inside & (words[np.where(inside, place, 0)] == index.words[index.at[item[pair]] + step])
    new = (np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(start, prepend=0) > SHIFT)
    occurrence = np.cumsum(new) - 1
    agreed = np.unique(np.stack((occurrence[pair[same]], step[same])), axis=1)[0]
    text, item = text[new], item[new]
    return text, item, np.bincount(agreed, minlength=len(item)) / np.diff(index.at)[item]


def overlaps(texts: pa.Array, index: Seeds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, share of the item's words that agree) for the best occurrence of each hit item."""
    text, item, share = _in_text(texts, index)
    alone = _on_lines(texts, index)
    text, item = np.concatenate((text, alone[0])), np.concatenate((item, alone[1]))
    share = np.append(share, np.ones(len(alone[0])))
    order = np.lexsort((-share, item, text))
    item, text, share = item[order], text[order], share[order]
    best = np.append(True, (item[1:] != item[:-1]) | (text[1:] != text[:-1])) if len(item) else np.zeros(0, bool)
    return text[best], item[best], share[best]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Seeds]:
    items, texts, size = [], [], 0
    rows = benchmark.where("text is not null").select("item_id", F.lower("text")).distinct()
    for item, text in rows.toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text)
        if size >= block_chars:
            yield seeds(items, texts)
            items, texts, size = [], [], 0
    if items:
        yield seeds(items, texts)


def _found(index: Seeds, item_type: DataType, overlap: float) -> Column:
    """The items that overlap ``text`` enough, as an array of (item_id, overlap)."""
    entry = StructType([StructField("item_id", item_type), StructField("overlap", DoubleType())])

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, found, shares = [], [], []
            for part in slices(iter([pa.RecordBatch.from_arrays([batch], ["text"])]), "text"):
                text, item, share = overlaps(part.column("text"), index)
                enough = share >= overlap
                sizes.append(np.bincount(text[enough], minlength=len(part)))
                found += [index.items[i] for i in item[enough]]
                shares.append(share[enough])
            ends = np.append(0, np.cumsum(np.concatenate([[], *sizes]))).astype(np.int32)
            entries = pa.StructArray.from_arrays(
                [pa.array(found, to_arrow_type(item_type)), pa.array(np.concatenate([[], *shares]))], ["item_id", "overlap"]
            )
            yield pa.ListArray.from_arrays(pa.array(ends), entries)

    return F.arrow_udf(search, ArrayType(entry))(F.lower("text"))


def _passes(docs: DataFrame, benchmark: DataFrame, overlap: float, block_chars: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``found`` of all documents with an item.

    The blocks run one after the other: what one has found is written before the
    next is fetched, so the driver and the tasks hold one block at a time.
    """
    item_type = benchmark.schema["item_id"].dataType
    folder = f"{work_folder(docs.sparkSession, 'decontamination')}/found"
    searched = docs.select("doc_id", _text_key().alias("text_key"), "text")
    for index in chain(_blocks(benchmark, block_chars), [seeds([], [])]):
        hits = searched if index.items else searched.limit(0)  # the last, empty pass gives the table its columns
        hits = hits.withColumn("found", _found(index, item_type, overlap)).where(F.size("found") > 0)
        hits.drop("text").write.mode("append").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _text_key() -> Column:
    return F.unhex(F.md5(F.col("text").cast("binary")))


def contaminated(docs: DataFrame, benchmark: DataFrame, overlap: float = OVERLAP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``overlap`` of every benchmark item found in a document.

    An item is found if at least the share ``overlap`` of its words stands in the
    document in the same places relative to each other; case and ASCII
    punctuation don't count. From 0.8 on, no such item is missed. Items of fewer
    than five words say little by themselves and are found where they make up a
    whole line. Null texts and items without words are never found. Equal items
    are found each; a repeated document gives its rows each time; without
    documents or items the result is empty.
    """
    return _passes(docs, benchmark, overlap, block_chars).select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, overlap: float = OVERLAP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the documents in which ``contaminated`` finds an item."""
    found = _passes(docs, benchmark, overlap, block_chars).select("text_key").distinct()
    return docs.withColumn("_text_key", _text_key()).join(found.withColumnRenamed("text_key", "_text_key"), "_text_key", "left_anti").select(docs.columns)
