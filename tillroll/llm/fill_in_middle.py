"""Fill-in-the-middle examples: a text is cut twice and its parts are put in another order.

A model that reads the beginning and the end first learns to write what stands
between them. Cuts fall between whole units of a text (its lines), drawn by unit
number, so a cut needs the place of the n-th unit in code points. The units stand
in an indexable skip list: every link of a lane knows how many units and how many
code points it passes over, so the place is found by adding up the links on the
way down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the beginning, the end and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many are rearranged, and of 100 rearranged ones so many have the end first.
RATE, END_FIRST = 100, 50
SEED = 7
#: A lane holds about one in so many links of the lane below.
STRIDE = 4

_CUT = "output string, form string, n_units long, prefix_chars long, middle_chars long"


class Lane(NamedTuple):
    """Links in order: the units and code points that each passes over, and where it starts in the lane below."""

    units: list[int]
    chars: list[int]
    below: list[int]


class SkipList:
    """The units of a text, found by their number; ``sizes`` are their lengths in code points."""

    def __init__(self, sizes: list[int], seed: int = SEED) -> None:
        self.lanes = [Lane([1] * len(sizes), sizes, [])]
        rng = None
        while len(self.lanes[-1].units) > STRIDE:
            rng = rng or np.random.default_rng(seed)
            last = self.lanes[-1]
            raised = rng.random(len(last.units)) < 1 / STRIDE
            raised[0] = True  # the head is on every lane
            starts = np.flatnonzero(raised)
            units, chars = np.add.reduceat(last.units, starts), np.add.reduceat(last.chars, starts)
            self.lanes.append(Lane(units.tolist(), chars.tolist(), [*starts.tolist(), len(last.units)]))

    def chars_before(self, rank: int) -> int:
        """Code points before unit ``rank``, counted from 0; all of them if there are no more units."""
        link = units = chars = 0
        for lane in reversed(self.lanes):
            while link < len(lane.units) and units + lane.units[link] <= rank:
                units += lane.units[link]
                chars += lane.chars[link]
                link += 1
            if lane.below:
                link = lane.below[link]
        return chars


def line_sizes(text: str) -> list[int]:
    """Length of every line with its line feed; an empty end after the last one is no line."""
    sizes = [len(line) + 1 for line in text.split("\n")]
    sizes[-1] -= 1
    return sizes if sizes[-1] else sizes[:-1]


def rearrange(text: str, key: str, rate: int = RATE, end_first: int = END_FIRST, seed: int = SEED) -> tuple:
    """Output, form, number of units, and the lengths of beginning and middle (None if plain).

    ``key`` and ``seed`` decide about everything that is drawn.
    """
    sizes = line_sizes(text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", len(sizes), None, None
    units = SkipList(sizes)
    start, end = (units.chars_before(r) for r in sorted((first % (len(sizes) + 1), second % (len(sizes) + 1))))
    head, middle, tail = text[:start], text[start:end], text[end:]
    if order % 100 < end_first:
        return f"{SUFFIX}{tail}{PREFIX}{head}{MIDDLE}{middle}", "spm", len(sizes), start, end - start
    return f"{PREFIX}{head}{SUFFIX}{tail}{MIDDLE}{middle}", "psm", len(sizes), start, end - start


def fill_in_middle(docs: DataFrame, rate: int = RATE, end_first: int = END_FIRST, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars`` of every document.

    ``form`` is ``psm`` (beginning, end, middle), ``spm`` (end, beginning, middle)
    or ``plain``: unchanged, because the text is empty, holds a mark already or
    was not drawn. A null text counts as empty. What is drawn depends on ``seed``
    and ``doc_id`` alone, so repeated rows give equal rows and reruns agree; all
    null ids draw alike. Further columns are ignored.
    """

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names = [column.split()[0] for column in _CUT.split(", ")]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        for keys, texts in batches:
            rows = [rearrange(t, k, rate, end_first, seed) for k, t in zip(keys.to_pylist(), texts.to_pylist())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 5, types)]
            yield pa.StructArray.from_arrays(columns, names)

    key, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text"))
    cut = F.arrow_udf(run, f"struct<{_CUT.replace(' ', ':').replace(',:', ',')}>")(key, text)
    return docs.select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")


def restore(output: str = "output", form: str = "form") -> Column:
    """The original text, from an output and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    restored = F.col(output)
    for name, places in order.items():
        restored = F.when(F.col(form) == name, F.concat(*(F.get(parts, F.lit(i)) for i in places))).otherwise(restored)
    return restored
