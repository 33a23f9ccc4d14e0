"""Language identification by compression.

A text costs fewer bytes when the compressor already knows its language. Each
language has a zstandard dictionary of plain text; a document is compressed
with every dictionary, and the smallest result names its language. Where two
languages come too close to each other the answer is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import slices, utf8

UNKNOWN = "und"
#: A dictionary is made from at most this many pieces of this many characters.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 600
#: Long texts are compressed in blocks, so that the dictionary matters in all of them.
BLOCK = 4096
LEVEL, FINE_LEVEL = 6, 19
#: Below this margin the text is compressed again at FINE_LEVEL.
CLOSE = 0.08
#: The least margin between the best two languages for an accepted answer.
MARGIN = 0.01

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def remainder(doc_id: str) -> Column:
    """crc32 of the id's text modulo 3: a stable way to set a third of the documents aside."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def _letters(texts: pa.Array) -> list[bytes]:
    """Lower-case letters of each text with single spaces between its words."""
    data, at = utf8(texts)
    if not len(data):
        return [b""] * len(texts)
    plain = _LETTERS[data]
    capital = np.zeros(len(data), dtype=bool)  # in Latin-1's second half: À to Þ
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    plain[capital] += 32
    keep = plain != 32
    keep[1:] |= keep[:-1]
    kept_at = np.append(0, np.cumsum(keep))[at]
    joined = plain[keep].tobytes()
    return [joined[a:b] for a, b in zip(kept_at[:-1].tolist(), kept_at[1:].tolist())]


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language, the commonest first, from rows with ``text`` and a non-null ``lang``.

    The sample is bounded: of each of ``SAMPLE_TEXTS`` parts of a language's rows
    it takes one text, the one with the smallest hash, and of that
    ``SAMPLE_CHARS`` characters from a place that the hash chooses. Repeated rows
    change nothing. Without any labelled text the result is empty.
    """
    key = F.xxhash64("text")
    start = 1 + F.pmod(key, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1)))
    rows = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", key.alias("key"), F.col("text").substr(start.cast("int"), F.lit(SAMPLE_CHARS)).alias("piece"))
        .groupBy("lang", F.pmod(F.hash("key"), F.lit(SAMPLE_TEXTS)).alias("part"))
        .agg(F.min(F.struct("key", "piece")).alias("first"), F.count("*").alias("texts"))
        .select("lang", "first.*", "texts")
        .orderBy("lang", "key")
        .collect()
    )
    texts: dict[str, int] = {}
    for row in rows:
        texts[row["lang"]] = texts.get(row["lang"], 0) + row["texts"]
    model = {lang: b"" for lang in sorted(texts, key=texts.get, reverse=True)}
    for row, text in zip(rows, _letters(pa.array([r["piece"] for r in rows], pa.string()))):
        model[row["lang"]] += text + b" "
    return model


def _compressors(model: dict[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    made = []
    for text in model.values():
        known = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        how = zstandard.ZstdCompressionParameters.from_level(
            level, source_size=BLOCK, dict_size=len(text), write_content_size=False
        )
        made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how))
    return made


def _sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def _margin(sizes: list[int]) -> float:
    best, *rest = sorted(sizes)
    return (rest[0] - best) / max(1, rest[0]) if rest else 1.0


def identify(docs: DataFrame, model: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Only ``text`` decides. A null text, a text without a letter and any text
    under an empty model get ``und``, score 0, and are not accepted; of equal
    sizes the language with more learned texts wins, with score 0. Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    langs = list(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        quick, fine = _compressors(model, LEVEL), _compressors(model, FINE_LEVEL)
        for batch in batches:
            found, margins = [], []
            for part in slices(iter([pa.RecordBatch.from_arrays([batch], ["text"])]), "text"):
                for text in _letters(part.column("text")):
                    sizes = _sizes(text, quick)
                    if (margin := _margin(sizes)) < CLOSE:
                        sizes = _sizes(text, fine)
                        margin = _margin(sizes)
                    found.append(langs[sizes.index(min(sizes))])
                    margins.append(margin)
            yield pa.StructArray.from_arrays(
                [pa.array(found, pa.string()), pa.array(margins, pa.float64())], ["lang", "margin"]
            )

    if langs:
        classify = F.arrow_udf(run, "lang string, margin double")
        guess = F.when(F.col("text").rlike(r"\p{L}"), classify(F.coalesce("text", F.lit(""))))
    else:
        guess = F.lit(None).cast("struct<lang:string,margin:double>")
    # A margin of a tenth is a sure answer; the score grows towards 1 from there.
    sure = 1 - F.exp(-20 * guess["margin"])
    return docs.withColumns(
        {
            "lang_pred": F.coalesce(guess["lang"], F.lit(UNKNOWN)),
            "score": F.coalesce(sure, F.lit(0.0)),
            "accepted": F.coalesce(guess["margin"] >= MARGIN, F.lit(False)),
        }
    )
