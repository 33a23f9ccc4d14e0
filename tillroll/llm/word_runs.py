"""Periodic runs of words: passages that repeat one phrase over and over, found with suffix trees.

A run is a stretch of words with a smallest period that no neighbouring word
extends. Every run holds, once each period, a word sequence that is smaller than
all its own endings (a Lyndon word) and cannot be made longer there, under one of
two orders of the vocabulary. So each position gives one candidate for each
order, and how far its period reaches to both sides is answered by two suffix
trees, of the text and of its reversal: two endings agree up to their lowest
common ancestor, which a tour around the tree gives in constant time.

Few texts need the trees. In a run, every window of five words occurs again one
period away, and a long run has short periods only; stretches without such
windows are left out first. This keeps every run and its limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import slices, windows, word_hashes

#: A run has at least this many words and repeats its period at least so often.
MIN_WORDS, MIN_REPEATS = 6, 4
#: Every window of so many words in a run occurs again one period away, as runs have the length above.
WINDOW = 5

_RUNS = "array<struct<start:long,length:long,period:long>>"


class SuffixTree:
    """Ukkonen's suffix tree of numbers from 0 on, with constant-time common beginnings of two endings.

    After the tree is built, only its tour is kept: the leaves (endings) in
    order, and for each two neighbours the depth of the turn between them. The
    lowest turn between two leaves is their lowest common ancestor.
    """

    def __init__(self, words: list[int]) -> None:
        self.size = len(words)
        self._build([word + 1 for word in words] + [0])
        self.rank, turns = self._tour(self._children(False))
        #: Ranks of the endings under the reversed order of the numbers; an ending's beginning still comes before it.
        self.reversed_rank, _ = self._tour(self._children(True))
        del self._edges, self._start, self._end
        self._lowest = [turns]
        while 1 << len(self._lowest) <= len(turns):
            last, half = self._lowest[-1], 1 << (len(self._lowest) - 1)
            self._lowest.append(np.minimum(last[:-half], last[half:]))

    def _build(self, text: list[int]) -> None:
        """All edges by (node, first word), as spans of the text; a leaf's span is open to the end."""
        self._width = width = max(text) + 1
        self._edges = edges = {}
        self._start, self._end = start, end = [0], [0]
        link, leaf = [0], len(text)
        node = edge = length = waiting = 0
        for i, word in enumerate(text):
            waiting += 1
            made = 0
            while waiting:
                if not length:
                    edge = i
                place = node * width + text[edge]
                child = edges.get(place)
                if child is None:
                    edges[place] = len(start)
                    start.append(i)
                    end.append(leaf)
                    link.append(0)
                    if made:
                        link[made] = node
                        made = 0
                else:
                    size = min(end[child], i + 1) - start[child]
                    if length >= size:
                        edge, length, node = edge + size, length - size, child
                        continue
                    if text[start[child] + length] == word:
                        if made:
                            link[made] = node
                        length += 1
                        break
                    split = len(start)
                    start += [start[child], i]
                    end += [start[child] + length, leaf]
                    link += [0, 0]
                    start[child] += length
                    edges[place] = split
                    edges[split * width + text[start[child]]] = child
                    edges[split * width + word] = split + 1
                    if made:
                        link[made] = split
                    made = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - waiting + 1

    def _children(self, backwards: bool) -> tuple[list[int], list[int]]:
        """All nodes by parent and first word, and each parent's first place among them; the end mark stays first."""
        places = np.fromiter(self._edges.keys(), np.int64, len(self._edges))
        nodes = np.fromiter(self._edges.values(), np.int64, len(self._edges))
        parents, words = places // self._width, places % self._width
        order = np.lexsort((np.where(words > 0, -words, -self._width) if backwards else words, parents))
        return nodes[order].tolist(), np.searchsorted(parents[order], np.arange(len(self._start) + 1)).tolist()

    def _tour(self, children: tuple[list[int], list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Each ending's place among the leaves, and the lowest depth before each leaf since the one before."""
        nodes, first = children
        start, end, size = self._start, self._end, self.size + 1
        rank, turns, lowest = [0] * size, [], 0
        todo = [(node, 0) for node in reversed(nodes[first[0] : first[1]])]
        while todo:
            node, depth = todo.pop()
            if depth < lowest:
                lowest = depth
            depth += end[node] - start[node]
            own = nodes[first[node] : first[node + 1]]
            if own:
                todo += [(child, depth) for child in reversed(own)]
            else:
                rank[size - depth] = len(turns)
                turns.append(lowest)
                lowest = size
        return np.array(rank), np.array(turns, dtype=np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the endings at ``a`` and ``b``, which differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.log2(high - low).astype(np.int64)
        found = np.zeros(len(a), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self._lowest[k][low[own]], self._lowest[k][high[own] - (1 << k)])
        return found


def _lyndon_ends(rank: list[int]) -> list[int]:
    """Where the longest Lyndon word from each position ends: at the next smaller ending."""
    ends = [0] * (len(rank) - 1)
    for i in range(len(ends) - 1, -1, -1):
        end = i + 1
        while end < len(ends) and rank[end] > rank[i]:
            end = ends[end]
        ends[i] = end
    return ends


def runs(words: list[int]) -> np.ndarray:
    """All runs of a sequence of numbers from 0 on: rows of start, length and period, in this order."""
    size = len(words)
    if size < MIN_WORDS:
        return np.zeros((0, 3), dtype=np.int64)
    ahead, back = SuffixTree(words), SuffixTree(words[::-1])
    start = np.tile(np.arange(size), 2)
    end = np.array(_lyndon_ends(ahead.rank.tolist()) + _lyndon_ends(ahead.reversed_rank.tolist()))
    # The ending after the last word and the beginning before the first one are empty.
    after = ahead.common(start, end)
    before = back.common(size - start, size - end)
    period = end - start
    found = np.stack((start - before, before + period + after, period), axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * period)], axis=0)


def stretches(hashes: np.ndarray, words_at: np.ndarray) -> np.ndarray:
    """First word and end of the stretches that can hold a run, over many texts at once.

    A window in a run has an equal one at a distance of the period, which is at
    most a fourth of the run. Windows without one so near, measured by the
    stretch around them, are dropped until none is left to drop.
    """
    keys, at = windows(hashes, words_at, tuple(range(WINDOW)))
    text = np.searchsorted(words_at, at, "right") - 1
    while True:
        if not len(at):
            return np.zeros((0, 2), dtype=np.int64)
        new = np.append(True, (np.diff(at) > WINDOW) | (np.diff(text) > 0))
        first = np.flatnonzero(new)
        starts, ends = at[first], at[np.append(first[1:], len(at)) - 1] + WINDOW
        own = np.cumsum(new) - 1
        order = np.lexsort((at, keys, own))
        gap = np.where((np.diff(keys[order]) == 0) & (np.diff(own[order]) == 0), np.diff(at[order]), len(hashes))
        nearest = np.zeros(len(at), dtype=np.int64)
        nearest[order] = np.minimum(np.append(gap, len(hashes)), np.append(len(hashes), gap))
        near = nearest * MIN_REPEATS <= (ends - starts)[own]
        if near.all():
            return np.stack((starts, ends), axis=1)
        keys, at, text = keys[near], at[near], text[near]


def _search(texts: pa.Array) -> Iterator[tuple[list[dict], bytes]]:
    """Each text's runs, and the text without the repeats, with single spaces."""
    hashes, words_at = word_hashes(texts)
    found = stretches(hashes, words_at)
    of_text = np.searchsorted(found[:, 0], words_at)
    for i, text in enumerate(texts.to_pylist()):
        words = (text or "").encode().split()  # splits at the same characters as the word hashes
        rows, repeats = [], np.zeros(len(words) + 1, dtype=np.int64)
        for start, end in found[of_text[i] : of_text[i + 1]] - words_at[i]:
            number: dict[bytes, int] = {}
            for row in runs([number.setdefault(word, len(number)) for word in words[start:end]]):
                rows.append(row + (start, 0, 0))
        for start, length, period in rows:
            repeats[start + period] += 1
            repeats[start + length] -= 1
        if rows:
            words = [word for word, repeat in zip(words, np.cumsum(repeats)) if not repeat]
        yield [dict(zip(("start", "length", "period"), row.tolist())) for row in rows], b" ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists start (a word number from 0), length and period of every run of
    at least six words and four periods, by start and then period. ``collapsed``
    is the text without the words that repeat a run's first period, joined by
    single spaces. A null text is empty and has no runs; repeated rows are
    searched each; further columns are ignored. Memory follows the longest
    stretch that repeats itself, with about half a kilobyte for each of its words.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for part in slices(batches, "text"):
            found = list(_search(part.column("text")))
            columns = [pa.array([rows for rows, _ in found], kind), pa.array([text.decode() for _, text in found], pa.string())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "runs", "collapsed"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {doc_id}, runs {_RUNS}, collapsed string")


def describe_runs(found: DataFrame) -> DataFrame:
    """The result of ``find_runs`` in figures: number of runs, the one with most repeats, and digests.

    Of equally often repeated runs the first one counts, then the one with the
    smallest period. Without runs its four columns are null.
    """
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    by_repeats = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    most = F.array_max(by_repeats)["run"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"),
        most["period"].alias("period"), F.floor(F.lit(1000) * most["length"] / most["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
