"""Token counts of whole texts under a sentencepiece BPE model.

The model's pieces are read once per task; the merging itself runs on ragged
numpy arrays. A text is cut at its spaces into pre-tokens, equal pre-tokens of a
slice are merged once, and in every step each sequence applies its own
lowest-rank pair, all sequences at the same time. What survives is counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillroll.llm.texts import slices

SPACE = "▁"
#: The vocabulary's size must stay below this, so that two symbols fit one 64-bit key.
_SHIFT = np.int64(1 << 31)
_NONE = np.iinfo(np.int32).max


class PieceMerger:
    """The merge table of a BPE model: which two symbols make which piece, and its rank."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
        }
        blanks = {p: s for p, s in scores.items() if not p.strip(SPACE)}
        words = {p: s for p, s in scores.items() if p.strip(SPACE)}
        if (
            any(SPACE in p[1:] for p in words)
            or len(set(blanks.values())) > 1
            or max(blanks.values()) >= min(s for p, s in words.items() if len(p) > 1)
        ):
            raise ValueError("the model joins spaces with words in a way that pre-tokens cannot show")
        self.blanks = self._blank_runs({len(p) for p in blanks})
        ids = {p: i for i, p in enumerate(dict.fromkeys([SPACE, *scores, *"".join(scores)]))}
        order = sorted((p for p in words if len(p) > 1), key=words.get, reverse=True)
        table = {}
        for rank, piece in enumerate(order):
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    table[left * int(_SHIFT) + right] = (rank, ids[piece])
        self.keys = np.array(sorted(table), dtype=np.int64)
        self.ranks, self.made = np.array([table[k] for k in self.keys.tolist()], dtype=np.int32).T
        self.longest = max(map(len, order))
        chars = sorted(c for c in ids if len(c) == 1)
        self.chars = np.array([ord(c) for c in chars], dtype=np.uint32)
        self.char_ids = np.array([ids[c] for c in chars], dtype=np.int64)
        self.known = np.array([c in scores for c in chars])
        pairs = {(ord(p[i]) << 32) | ord(p[i + 1]) for p in words for i in range(len(p) - 1)}
        self.neighbours = np.array(sorted(pairs), dtype=np.uint64)

    @staticmethod
    def _blank_runs(sizes: set[int]) -> np.ndarray:
        """Tokens of 0, 1, ... spaces in a row up to the longest piece; they merge from the left."""
        runs, parts = [0], []
        for _ in range(max(sizes)):
            parts.append(1)
            while len(parts) > 1 and parts[-2] + parts[-1] in sizes:
                parts[-2:] = [parts[-2] + parts[-1]]
            runs.append(len(parts))
        return np.array(runs)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left * _SHIFT + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NONE), self.made[at]

    def count(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each word with a space before it; whether that space stays a token alone.

        The words hold no spaces. Characters without a piece count one token
        for each of their UTF-8 bytes.
        """
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        listed = self.chars[at] == codes
        symbols = np.where(listed, self.char_ids[at], -1)
        extra = np.where(codes < 0x80, 0, np.where(codes < 0x800, 1, np.where(codes < 0x10000, 2, 3)))
        weight = 1 + np.where(listed & self.known[at], 0, extra)
        head = codes == ord(SPACE)
        word = np.cumsum(head) - 1
        tokens = np.bincount(word, weights=weight, minlength=len(words)).astype(np.int64)
        # No piece reaches over neighbours that no piece has, so sequences end there.
        pairs = (codes[:-1].astype(np.uint64) << np.uint64(32)) | codes[1:]
        near = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        cut = np.concatenate(([True], head[1:] | (self.neighbours[near] != pairs)))
        alone = np.ones(len(words), dtype=bool)

        ranks, made = self._pairs(symbols, np.append(symbols[1:], -1))
        ranks[np.append(cut[1:], True)] = _NONE
        while True:
            starts = np.flatnonzero(cut)
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(ranks)))
            live = lowest < _NONE
            if not live.all():  # finished sequences leave the arrays
                keep = np.repeat(live, sizes)
                symbols, ranks, made, cut, word, head = (x[keep] for x in (symbols, ranks, made, cut, word, head))
                lowest, sizes = lowest[live], sizes[live]
                if not len(symbols):
                    return tokens, alone
            hit = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            sequence = np.repeat(np.arange(len(sizes)), sizes)[hit]
            # A merge can only change what lies within a piece's length of it, so later places
            # of the same pair are merged in the same step if they are farther away.
            gap = np.diff(hit, prepend=-(1 << 40)) > 2 * self.longest
            hit = hit[gap | (np.diff(sequence, prepend=-1) != 0)]
            symbols[hit] = made[hit]
            np.subtract.at(tokens, word[hit], 1)
            alone[word[hit[head[hit]]]] = False
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            hit = hit - np.arange(len(hit))  # their places once the right halves are gone
            symbols, ranks, made, cut, word, head = (x[keep] for x in (symbols, ranks, made, cut, word, head))
            touched = np.concatenate((hit, hit[hit > 0] - 1))
            right = np.minimum(touched + 1, len(symbols) - 1)
            new_ranks, new_made = self._pairs(symbols[touched], symbols[right])
            new_ranks[(right == touched) | cut[right]] = _NONE
            ranks[touched], made[touched] = new_ranks, new_made

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null or empty text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        parts = pc.split_pattern(pc.replace_substring(texts, SPACE, " "), " ")
        coded = parts.flatten().dictionary_encode()
        words, each = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        tokens, alone = self.count(words) if words else (np.zeros(0, np.int64), np.zeros(0, bool))
        starts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        blank = np.array([not w for w in words], dtype=bool)[each]
        counts = np.where(blank, 0, tokens[each])
        if blank.any():
            # Spaces in a row are cut into the longest pieces of spaces; the space of the word
            # behind them joins them if no piece has taken it.
            text = np.repeat(np.arange(len(texts)), np.diff(starts))
            first = blank & np.concatenate(([True], ~blank[:-1] | (text[1:] != text[:-1])))
            last = blank & np.concatenate((~blank[1:] | (text[1:] != text[:-1]), [True]))
            begin, end = np.flatnonzero(first), np.flatnonzero(last)
            after = np.minimum(end + 1, len(each) - 1)
            joins = (after > end) & (text[after] == text[end]) & alone[each[after]]
            whole, rest = np.divmod(end - begin + 1 + joins, len(self.blanks) - 1)
            counts[begin] = whole + self.blanks[rest] - joins
        totals = np.append(0, np.cumsum(counts))
        return np.where(pc.binary_length(texts).to_numpy() > 0, totals[starts[1:]] - totals[starts[:-1]], 0)


@lru_cache(maxsize=2)
def _merger(path: str) -> PieceMerger:
    return PieceMerger(path)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each document.

    Counts equal sentencepiece's for whole texts, without begin, end or other
    added tokens; strings that look like special tokens are plain text. A null
    text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted each,
    further columns are ignored, and an empty table gives an empty result.
    ``model_file`` is shipped to the executors by Spark.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(SparkFiles.get(name))
        for part in slices(batches, "text"):
            texts = part.column("text")
            tokens = merger.count_texts(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pc.binary_length(texts).fill_null(0).cast(pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array(tokens > limit),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
