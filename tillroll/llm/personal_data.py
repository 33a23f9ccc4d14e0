"""Personal data in texts: fixed formats, and further spans learned by weak supervision.

Four formats are always reported: email addresses, IP addresses, card numbers
and international phone numbers. Looser candidates (a phone number without its
country code, a disguised address) are judged by a classifier that needs no
labelled texts: a format rule, a gazetteer and the words around a candidate vote
on all candidates of the corpus, expectation-maximisation estimates from their
agreement how reliable each voter is, and the resulting probabilities train the
classifier.

Everything that touches rows is a DataFrame expression. The driver sees only
the counts of vote patterns, whose number does not depend on the data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_folder

KINDS = ("email", "ip", "card", "phone")
#: The fixed formats. Possessive repeats and the conditions on what stands before a match keep
#: the search linear in the text; they do not change what matches.
FIXED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Only runs of 16 to 19 digits can be card numbers, so shorter and longer ones are not looked at.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser formats, of which the classifier picks.
LOOSE = {
    "email": r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{2,63}+){1,4}+",
    "ip": r"(?i)(?<![0-9a-f:.])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:.])",
    "card": r"(?<![0-9./])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9./])",
    "phone": r"(?<![0-9+().-])(?<![0-9+]\x20)(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9(]|[\x20.-][0-9])",
}
#: A text without this cannot hold the kind in either format.
HINTS = {
    "email": r"(?i)@|[\[(]at[\])]",
    "ip": r"[0-9]\.[0-9]|:[0-9A-Fa-f]{1,4}:",
    "card": r"[0-9][\x20./_-]?+[0-9][\x20./_-]?+[0-9][\x20./_-]?+[0-9][\x20./_-]?+[0-9]",
    "phone": r"\+[0-9]|[0-9]{2}\)?[\x20.-]{1,2}[0-9]{3}",
}
#: Known names and prefixes: common top-level domains, country calling codes, card issuers, private networks.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|it|uk|nl|ch|at|eu|us|ca|au|jp|br|mx|ar|cl)$",
    "ip": r"^(?!0|127|255)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(\+(1|7|20|27|3[0-469]|4[0-13-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9][0-9]{2}\D|\(?0[1-9])",
}
FOR = {
    "email": r"(?i)mail|contact|write|address|reach",
    "ip": r"(?i)\bip\b|host|server|address|login|client|from",
    "card": r"(?i)card|visa|master|amex|credit|debit|pay",
    "phone": r"(?i)phone|\btel|call|mobile|cell|\bfax|contact|whatsapp|dial",
}
AGAINST = r"(?i)version|release|order|invoice|isbn|issn|article|section|page|part|serial|model|ticket|\bno\b|\bid\b|lines?|years?"
CONTEXT = 40
#: Matches whose places are added up together.
BLOCK = 64
#: A loose candidate is reported from this probability on.
CERTAIN = 0.6
#: How likely a candidate is personal data before anyone votes, and the weight of the trust in voters.
BASE_RATE, TRUST = 0.3, 0.5
VOTERS = ("format", "names", "words")
TRAITS = ("kind", "length", "before", "after", "names", "words")

_MATCH = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches with their places in code points and the text on both sides.

    A regular expression function returns matches or what lies between them, so
    the places are running sums over both. Adding to an array copies it, so the
    sums run over blocks of matches first and then inside each block.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    count = F.size(found)
    pieces = F.arrays_zip(
        F.slice(between, 1, count).alias("before"), found.alias("value"), F.slice(between, 2, count).alias("after")
    )

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        end = start + F.length(piece["value"])
        one = F.struct(
            start.alias("start"), end.alias("end"), piece["value"].alias("value"),
            F.right(piece["before"], F.lit(CONTEXT)).alias("before"), F.left(piece["after"], F.lit(CONTEXT)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(done["matches"], F.array(one)).alias("matches"))

    def placed(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), F.array().cast(_MATCH).alias("matches")), add)["matches"]

    def in_blocks(pieces: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(pieces, i * BLOCK + 1, BLOCK))

    def all_placed(blocks: Column) -> Column:
        length = lambda block: F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["before"]) + F.length(p["value"]))
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + length(block))))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), placed))

    return F.when(count > 0, _once(_once(pieces, in_blocks), all_placed)).otherwise(F.array().cast(_MATCH))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' check sum holds: from the right, every second digit counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    double = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    counted = F.transform(digits, lambda d, i: F.when(i % 2 == 1, double(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """What a match of a fixed format must fulfil besides."""
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _format_vote(kind: str, value: Column) -> Column:
    """The format rule's vote: yes or no, on fixed and loose candidates alike."""
    if kind == "card":
        return _luhn(value).cast("int")
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15).cast("int")
    if kind == "email":
        return value.rlike(r"(?i)[a-z]{2,}$").cast("int")
    return F.lit(1)


def _judged(kind: str, match: Column, fixed: bool) -> Column:
    """A candidate with its votes (1 yes, 0 no, -1 none) and the traits that the classifier sees."""
    value, around = match["value"], F.concat_ws(" ", match["before"], match["after"])
    words = F.when(around.rlike(AGAINST), 0).when(around.rlike(FOR[kind]), 1).otherwise(-1)
    edge = lambda c: F.when(c.rlike(r"^[\p{L}]"), "letter").when(c.rlike(r"^[0-9]"), "digit").when(c.rlike(r"^\s|^$"), "space").otherwise("sign")
    return F.struct(
        F.lit(kind).alias("kind"), match["start"].alias("start"), match["end"].alias("end"), F.lit(fixed).alias("fixed"),
        _format_vote(kind, value).alias("format"), value.rlike(GAZETTEER[kind]).cast("int").alias("names"), words.alias("words"),
        F.least(F.floor(F.length(value) / 5), F.lit(6)).cast("int").alias("length"),
        edge(F.right(match["before"], F.lit(1))).alias("before"), edge(match["after"]).alias("after"),
    )


def _of_kind(text: Column, kind: str) -> tuple[Column, Column]:
    hint, none = text.rlike(HINTS[kind]), F.array().cast(_MATCH)
    fixed = F.when(hint, F.filter(matches(text, FIXED[kind]), lambda m: _valid(kind, m["value"]))).otherwise(none)
    loose = F.when(hint, matches(text, LOOSE[kind])).otherwise(none)
    return F.transform(fixed, lambda m: _judged(kind, m, True)), F.transform(loose, lambda m: _judged(kind, m, False))


def candidates(text: Column) -> Column:
    """All spans of the fixed formats and the loose candidates that don't touch them, judged."""
    return F.concat(*[part for kind in KINDS for part in _of_kind(text, kind)])


def estimate(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 40) -> dict[tuple[str, tuple[int, ...]], float]:
    """Expectation-maximisation: how likely each (kind, votes) is personal data.

    ``patterns`` counts the candidates of each kind with the same votes. The
    voters are taken as independent given the truth; a vote may be missing.
    Voters are expected to be right more often than wrong, with the weight of
    ``TRUST`` times the candidates; otherwise votes that never vary would drown
    the ones that tell candidates apart.
    """
    chance = {}
    for kind, votes, _ in patterns:
        given = [v for v in votes if v >= 0]
        chance[kind, votes] = (sum(given) + 0.5) / (len(given) + 1)
    for kind in {p[0] for p in patterns}:
        own = [(votes, count) for k, votes, count in patterns if k == kind]
        belief = TRUST * sum(count for _, count in own) + 1
        expected = {(t, i, v): belief * (0.2 if v < 0 else 0.65 if v == t else 0.15) for t in (0, 1) for i in range(len(VOTERS)) for v in (-1, 0, 1)}
        for _ in range(rounds):
            total, said = [belief, belief], dict(expected)
            for votes, count in own:
                for truth, p in ((1, chance[kind, votes]), (0, 1 - chance[kind, votes])):
                    total[truth] += p * count
                    for voter, vote in enumerate(votes):
                        said[truth, voter, vote] += p * count
            for votes, _ in own:
                like = [abs(1 - t - BASE_RATE) * math.prod(said[t, i, v] / total[t] for i, v in enumerate(votes)) for t in (0, 1)]
                chance[kind, votes] = like[1] / sum(like)
    return chance


def train(found: DataFrame) -> dict[str, dict[tuple, float]]:
    """Log odds of each trait's values by kind: a naive Bayes classifier from weighted candidates.

    ``found`` has one row of ``candidates`` in ``spans`` for each text. Only
    counts of equal votes and traits are collected.
    """
    columns = list(dict.fromkeys((*VOTERS, *TRAITS)))
    rows = found.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in columns]).count().collect()
    patterns: dict[tuple[str, tuple[int, ...]], int] = defaultdict(int)
    for row in rows:
        patterns[row["kind"], tuple(row[v] for v in VOTERS)] += row["count"]
    chance = estimate([(kind, votes, count) for (kind, votes), count in patterns.items()])
    seen: dict[tuple, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for row in rows:
        p = chance[row["kind"], tuple(row[v] for v in VOTERS)]
        for trait in TRAITS:
            pair = seen[row["kind"], trait, row[trait]]
            pair[0] += (1 - p) * row["count"]
            pair[1] += p * row["count"]
    odds: dict[str, dict[tuple, float]] = defaultdict(dict)
    for (kind, trait, value), (no, yes) in seen.items():
        base_no, base_yes = seen[kind, "kind", kind]
        odds[kind][trait, value] = math.log(yes / no) if trait == "kind" else math.log(yes / base_yes) - math.log(no / base_no)
    return dict(odds)


def _probable(span: Column, odds: dict[str, dict[tuple, float]]) -> Column:
    """Whether the classifier is certain of a candidate."""
    listed = [(f"{kind}|{trait}|{value}", w) for kind, of in odds.items() for (trait, value), w in of.items()]
    if not listed:
        return F.lit(False)
    weights = F.create_map(*[F.lit(x) for pair in listed for x in pair])
    one = lambda trait: F.coalesce(weights[F.concat_ws("|", span["kind"], F.lit(trait), span[trait].cast("string"))], F.lit(0.0))
    return sum((one(t) for t in TRAITS[1:]), one(TRAITS[0])) >= math.log(CERTAIN / (1 - CERTAIN))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: an array of (kind, start, end, fixed).

    ``start`` and ``end`` (exclusive) count code points; spans are in the order
    of ``KINDS`` and then by start. ``fixed`` marks the four formats, the rest was
    found by the classifier, which learns from all of ``docs``. A null text is
    empty and has no spans; each repeated row gives its own row; further columns
    are ignored.
    """
    folder = work_folder(docs.sparkSession, "personal_data")
    docs.select("doc_id", candidates(F.coalesce("text", F.lit(""))).alias("spans")).write.parquet(f"{folder}/candidates")
    found = docs.sparkSession.read.parquet(f"{folder}/candidates")
    odds = train(found)
    touches = lambda s: F.exists("spans", lambda b: b["fixed"] & (b["start"] < s["end"]) & (s["start"] < b["end"]))
    kept = F.filter("spans", lambda s: s["fixed"] | (_probable(s, odds) & ~touches(s)))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["fixed"].alias("fixed"))))
    return found.select("doc_id", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["fixed"].alias("fixed"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
