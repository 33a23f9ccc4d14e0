"""License notices in texts: phrases that name a license, and known notices however they are wrapped or altered.

Notices are found by an exact set-similarity join. Texts are cut into overlapping
blocks of words; a block matches a notice if it holds at least ``CONTAINMENT`` of
the notice's different words. Words are put in one order for all texts, rare ones
first, as counted over the corpus. Then a block that holds enough of a notice
shares one of its first few words, so blocks and notices are joined on these
only, and pairs whose number of words or place of the shared word rules out
enough overlap are never compared.

Everything is a DataFrame expression. Words are runs of ASCII letters and digits
and of all characters outside ASCII; ASCII case does not count.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Phrases that are a license statement by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual notices: one-line statements and the opening passages of common license texts.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
     to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd", "Released under the BSD License"),
    ("bsd", "Licensed under the BSD License"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
     following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
     and the following disclaimer"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("gpl", "Licensed under the GNU GPL"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc0", "Released into the public domain under CC0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Share of a notice's different words that a block must hold: all of them in notices of fewer than ten.
CONTAINMENT = 0.9

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced(text: str) -> Column:
    """The words of a text column in lower case, each between two single spaces; empty without words."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _BREAK, " "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _count(part: str | Column) -> Column:
    """Number of words in a part of ``spaced`` that ends with a space."""
    return F.length(part) - F.length(F.replace(part, F.lit(" "))) - 1


def phrase_places(words: str, phrase: str) -> Column:
    """Count, first and last word number of a phrase in a column of ``spaced``; numbers from 0, null if it is absent."""
    place = F.lit(f" {phrase} ")
    # The space behind a phrase is also the one before the next, so it is left to be matched again.
    count = F.regexp_count(words, F.lit(f" {phrase}(?= )")).cast("long")
    before = F.concat(F.substring_index(words, f" {phrase} ", 1), F.lit(" "))
    after = F.concat(F.lit(" "), F.substring_index(words, f" {phrase} ", -1))
    last = _count(words) - _count(after) - len(phrase.split())
    held = F.contains(words, place)
    return F.when(held, F.struct(count.alias("count"), _count(before).cast("long").alias("first"), last.cast("long").alias("last")))


def _cut(notice: str) -> list[str]:
    return [word for word in re.split(_BREAK, notice.lower()) if word]


def _span(size: int) -> int:
    """Notices of up to this many words are looked for in the same blocks."""
    return 1 << math.ceil(math.log2(max(size, 8)))


def _starts(span: int) -> Column:
    """The first words of all blocks for notices of up to ``span`` words."""
    blocks = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / span).cast("int"))
    return F.transform(blocks, lambda i: F.struct(F.lit(span).alias("span"), (i * span).alias("start")))


def find_notices(texts: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``text_key``, ``label``, ``containment`` and ``first_word`` of every notice found.

    ``texts`` has ``text_key`` and ``words`` (an array). A notice of n words lies
    whole in a block of 2m words, where m is the next power of two. The best block
    of each label counts, of equal ones the first. The notices are the caller's
    list, so their words and the join's index are small whatever the corpus holds.
    """
    cut = [(label, _cut(notice)) for label, notice in notices]
    vocabulary = sorted({word for _, words in cut for word in words})
    known = lambda words, of: F.array_intersect(F.array(*map(F.lit, of)).cast("array<string>"), words)
    counted = texts.select(F.explode(known(F.col("words"), vocabulary)).alias("word")).groupBy("word").count().collect()
    texts_with = {row["word"]: row["count"] for row in counted}
    order = sorted(vocabulary, key=lambda word: (texts_with.get(word, 0), word))

    index = []
    for number, (label, words) in enumerate(cut):
        ranked = sorted(set(words), key=order.index)
        needed = math.ceil(containment * len(ranked) - 1e-9)
        # Whoever lacks all of these words has fewer than needed of the rest.
        for place, word in enumerate(ranked[: len(ranked) - needed + 1]):
            index.append(Row(number=number, label=label, span=_span(len(words)), needed=needed, notice=ranked, rest=len(ranked) - place, word=word))
    schema = "number int, label string, span int, needed int, notice array<string>, rest int, word string"
    index = texts.sparkSession.createDataFrame(index, schema)

    first_words = sorted({row for (row,) in index.select("word").collect()})
    held = texts.where(F.arrays_overlap("words", F.array(*map(F.lit, first_words)).cast("array<string>")))
    starts = F.flatten(F.array(*(_starts(span) for span in sorted({_span(len(words)) for _, words in cut}))))
    blocks = held.select("text_key", "words", F.explode(starts).alias("at"))
    # Words that no notice has cannot add to an overlap. The intersection keeps the order of its first array.
    blocks = blocks.select("text_key", "at.*", known(F.slice("words", F.col("at.start") + 1, F.col("at.span") * 2), order).alias("block"))
    shared = blocks.select("*", F.size("block").alias("size"), F.posexplode("block").alias("place", "word"))
    pairs = shared.join(F.broadcast(index), ["span", "word"]).where(
        (F.col("size") >= F.col("needed")) & (F.least("rest", F.col("size") - F.col("place")) >= F.col("needed"))
    )
    overlap = F.size(F.array_intersect("notice", "block"))
    found = pairs.where(overlap >= F.col("needed")).select("text_key", "label", (overlap / F.size("notice")).alias("share"), (-F.col("start")).alias("start"))
    best = found.groupBy("text_key", "label").agg(F.max(F.struct("share", "start")).alias("best"))
    return best.select("text_key", "label", F.col("best.share").alias("containment"), (-F.col("best.start")).cast("long").alias("first_word"))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """License statements of every document.

    ``n_words``; ``n_base`` (places of ``PHRASES``) with the smallest and largest
    word number at which one starts (``first_word``, ``last_word``) and their
    ``base_labels``; ``labels`` with those of the notices too; ``notices`` (label,
    containment and first word of the best block of each); ``score``, 1 for a
    phrase and else the best containment. A null text is empty, gets empty labels
    and score 0; repeated rows are scanned each; further columns are ignored.
    """
    text_key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    read = docs.select("doc_id", text_key.alias("text_key"), spaced("text").alias("words"))
    texts = read.select("text_key", F.filter(F.split("words", " "), lambda word: word != "").alias("words"))
    found = find_notices(texts, notices, containment).groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("label", "containment", "first_word"))).alias("notices")
    )
    places = {phrase: phrase_places("words", phrase) for phrase in PHRASES}
    base = read.select("doc_id", "text_key", F.greatest(_count("words"), F.lit(0)).cast("long").alias("n_words"), F.array(
        *(F.struct(F.lit(label).alias("label"), places[phrase].alias("at")) for phrase, label in PHRASES.items())
    ).alias("phrases"))
    base = base.withColumn("phrases", F.filter("phrases", lambda p: p["at"].isNotNull()))
    of = lambda name: F.transform("phrases", lambda p: p["at"][name])
    labels = lambda array: F.array_join(F.array_sort(F.array_distinct(array)), ",")
    none = F.array().cast("array<struct<label:string,containment:double,first_word:long>>")
    joined = base.join(found, "text_key", "left").withColumn("notices", F.coalesce("notices", none))
    named = F.transform("phrases", lambda p: p["label"])
    return joined.select(
        "doc_id", "n_words", F.aggregate(of("count"), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min(of("first")).alias("first_word"), F.array_max(of("last")).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.concat(named, F.transform("notices", lambda n: n["label"]))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0))).alias("score"),
        "notices",
    )
