"""Secrets in texts: candidate strings by pattern, false positives removed by a random forest.

Any long run of letters and digits can be a credential, and most are not: they
are hashes, file names, identifiers. So can any value that is assigned to a
password, secret, token or key, and many are code or prose. The forest judges a
candidate by its length, how often its characters change kind, how much of it is
made of dictionary words, whether it is part of a path, and the words beside it.
It is trained on labelled findings.
"""

from __future__ import annotations

import base64
import random
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import slices

#: At least 16 characters of a credential's alphabet with a letter and a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}")
#: The value after such a name and a sign of assignment: up to the closing quote, or without quotes up to a
#: space, the next parameter of an address, or the marks that end a sentence or a list.
ASSIGNED = re.compile(
    r"""(?i)(?:passw(?:or)?d|pwd|secret|token|key)["'`]?[ \t]*(?::=|=>|=|:)[ \t]*"""
    r"""(?:"(?P<a>(?:\\.|[^"\\\n])+)"|'(?P<b>(?:\\.|[^'\\\n])+)'|["'`]?(?P<c>(?:(?!&\w+=|[,;.)\]}]{1,4}(?:\s|$))[^\s"'`<])+))"""
)
_PASSWORD = re.compile(r"""(?i)(?:passw(?:or)?d|pwd|secret)["'`]?[ \t]*(?::=|=>|=|:)[ \t]*["'`]?$""")
#: How much text beside a candidate counts.
CONTEXT = 48
THRESHOLD = 0.5
MASK = "[secret]"

SECRET_WORDS = re.compile(r"(?i)secret|token|passw|pwd|api.?key|access.?key|private|auth|bearer|credential|client.?key")
OTHER_WORDS = re.compile(r"(?i)commit|sha\d*|md5|hash|digest|etag|checksum|uuid|revision|version|build|image|request|trace|order|file|page")
#: Common words of texts, code and file names, as a secret rarely has them.
DICTIONARY = (
    "about access account action admin after article assets backup before build button cache chapter check client "
    "color common config content control country create data date default delete design detail device document "
    "download edition email error event example export field file filter final first font form from group guide "
    "header height history home icon image import index info input item language last latest layout level line link "
    "list local login main manager market media menu message model module month name network news number option "
    "order output page panel part path photo picture player point post preview price print product profile project "
    "public query question range reader recipe record release report request resource response result review sample "
    "screen script search section select series server service session setting share simple size source start state "
    "static status store story string style summary system table template test text that the theme this thumb time "
    "title tools total travel type update upload user value version video view week width window with word world year"
).split()
_WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_KINDS = str.maketrans({c: "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in map(chr, range(33, 127))})
_RUN = re.compile(r"(.)\1*")


def features(before: str, value: str, after: str) -> list[float]:
    """What the forest sees of a candidate and up to ``CONTEXT`` characters on both sides."""
    kinds = value.translate(_KINDS)
    runs = sum(1 for _ in _RUN.finditer(kinds))
    covered = sum(len(m[0]) for m in _WORDS.finditer(value.lower()))
    secret, other = SECRET_WORDS.search(before), OTHER_WORDS.search(before)
    attached = before[before.rfind(" ") + 1 :]
    return [
        min(len(value), 400),
        (runs - 1) / max(1, len(value) - 1),
        covered / len(value),
        value.count("/") + value.count("-") + value.count("_"),
        float("/" in attached or "\\" in attached or re.match(r"\.\w{2,5}\b", after) is not None),
        float(secret is not None),
        float(other is not None),
        float(re.search(r"[=:]\s*[\"'`]?$", before) is not None),
        kinds.count("0") / len(value),
        float(kinds.count("A") > 0) + float(kinds.count("a") > 0),
        float(_PASSWORD.search(before) is not None),
        float(before[-1:] in ("\"", "'", "`")) + 2 * float(before[-1:] == "="),
        sum(value.count(c) for c in " ()[]{}<>.") / len(value),
    ]


class Forest(NamedTuple):
    """Decision trees side by side: for each node a feature, a threshold, its children and a share."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    share: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The trees' mean share of secrets for each row of features."""
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(rows), len(self.feature)), dtype=np.int64)
        for _ in range(DEPTH):
            feature = self.feature[trees, node]
            above = rows[np.arange(len(rows))[:, None], feature] > self.threshold[trees, node]
            node = np.where(feature < 0, node, self.child[trees, node] + above)
        return self.share[trees, node].mean(axis=1)


TREES, DEPTH = 40, 7


def grow(rows: np.ndarray, labels: np.ndarray, seed: int = 7) -> Forest:
    """A random forest: each tree from a bootstrap sample, each split from a few random features."""
    rng = np.random.default_rng(seed)
    nodes = 2 ** (DEPTH + 1)
    feature = np.full((TREES, nodes), -1)
    threshold, share = np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
    child = np.zeros((TREES, nodes), dtype=np.int64)
    for tree in range(TREES):
        used, todo = 1, [(0, rng.integers(0, len(rows), len(rows)), 0)]
        while todo:
            node, own, depth = todo.pop()
            share[tree, node] = labels[own].mean()
            if depth == DEPTH or share[tree, node] in (0.0, 1.0) or len(own) < 4:
                continue
            best = (np.inf, 0, 0.0)
            for f in rng.choice(rows.shape[1], 4, replace=False):
                values = rows[own, f]
                for cut in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 12), method="lower")):
                    above = values > cut
                    n = above.sum()
                    if 0 < n < len(own):
                        p, q = labels[own][above].mean(), labels[own][~above].mean()
                        best = min(best, (n * p * (1 - p) + (len(own) - n) * q * (1 - q), f, cut))
            if best[0] == np.inf:
                continue
            _, feature[tree, node], threshold[tree, node] = best
            above = rows[own, best[1]] > best[2]
            child[tree, node] = used
            todo += [(used, own[~above], depth + 1), (used + 1, own[above], depth + 1)]
            used += 2
    return Forest(feature, threshold, child, share)


def example_findings(count: int = 6000, seed: int = 11) -> list[tuple[str, str, str, int]]:
    """Labelled findings (before, value, after, is_secret) made up from usual formats.

    For those who have no labelled findings of their own. No value is real.
    """
    rng = random.Random(seed)
    pick = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    hexed, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    coded = lambda n: base64.b64encode(rng.randbytes(n)).decode()
    words = lambda n, sep: sep.join(rng.choices(DICTIONARY, k=n))
    plain = lambda: " ".join(pick("aeinorst", 2, 9) for _ in range(rng.randint(0, 6))) + " "
    secrets = [
        # Words such as "page" and "order" can stand before any assignment.
        lambda: (rng.choice(["", "", "", "page order "]) + rng.choice(["token", "secret", "api_key", "apikey", "password", "auth_token", "client_secret", "access_key"])
                 + rng.choice([" = \"", "=", ": ", "=\"", "': '", " := '"]), rng.choice([pick(hexed, 32, 64), pick(mixed, 20, 64), coded(30)]), "\""),
        lambda: (rng.choice(["Authorization: Bearer ", "bearer ", "auth: "]), pick(mixed + "_-", 24, 120), "\n"),
        lambda: ("", rng.choice(["AKIA" + pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16, 16), "ghp_" + pick(mixed, 36, 36)]), " "),
        lambda: (rng.choice(["key = '", "value: \"", ""]), pick(mixed, 32, 64), "'"),
    ]
    others = [
        lambda: (rng.choice(["commit ", "sha256:", "md5 = ", "etag: \"", "checksum ", "image@sha256:", "revision ", ""]), pick(hexed, 32, 64), " "),
        lambda: (rng.choice(["uuid: ", "request id ", "trace=", "order ", ""]), str(uuid.UUID(int=rng.getrandbits(128))), " "),
        lambda: (rng.choice(["/static/", "https://host.example/", "src=\"/img/", "C:\\files\\"]), words(2, "-") + "-" + pick(hexed, 6, 20), rng.choice([".js", ".png", ".html", "/"])),
        lambda: ("", words(rng.randint(3, 6), rng.choice("-_")) + rng.choice("-_") + str(rng.randint(1, 2030)), " "),
        lambda: ("data:image/png;base64,", coded(rng.randint(200, 900)), "\""),
        lambda: ("", pick("aeinorst", 12, 25) + str(rng.randint(1, 99)), " "),
        lambda: (words(1, "") + "/", words(3, "/") + str(rng.randint(1, 2030)), " "),
    ]
    letters = "abcdefghijklmnopqrstuvwxyz"
    typed = lambda: pick(letters + letters.upper(), 2, 8) + pick("0123456789", 1, 4) + pick(letters + "0123456789!$%&*#@?^~", 1, 8)
    password = lambda: rng.choice(["password", "passwd", "db_password", "PASSWORD", "pwd", "secret"])
    code = lambda: rng.choice([
        words(2, "_") + "()", words(2, "."), f"{words(1, '')}[{words(1, '')}]", "os.environ.get(", "None", "null", "true", "string", f"${{{words(1, '')}}}",
        f"<{words(2, ' ')}>", str(rng.randint(0, 9999)),
    ])
    assigned_secrets = [
        lambda: (password() + rng.choice([" = \"", "=\"", "\": \"", ": \""]), rng.choice([typed(), pick(letters, 6, 15), pick(mixed + "!$%&*#@?^~-", 6, 24)]), "\""),
        lambda: (password() + rng.choice(["=", ": "]), rng.choice([typed(), pick(mixed + "!$%*#@?^~-", 8, 24)]), rng.choice([" ", "\n"])),
        lambda: (rng.choice(["token", "api_key", "access_key"]) + rng.choice([" = \"", "=\"", "\": \"", "="]), pick(mixed + "!$%*#@?^~-", 10, 24), "\""),
    ]
    assigned_others = [
        lambda: (rng.choice([password(), "token", "key"]) + rng.choice([" = ", "=", ": "]), code(), rng.choice([" ", "\n", ")"])),
        lambda: (rng.choice([password(), "token", "key"]) + ": ", rng.choice([words(1, ""), pick("aeinorst", 2, 9)]), " "),
        lambda: (rng.choice(["token", "key"]) + rng.choice(["=\"", "\": \"", " = '"]), rng.choice([words(1, ""), words(2, "_"), pick("aeinorst", 2, 9)]), "\""),
    ]
    made = []
    for i in range(count):
        assigned = i % 6 < 2
        before, value, after = rng.choice((assigned_secrets if i % 2 else assigned_others) if assigned else (secrets if i % 2 else others))()
        if assigned or len(value) >= 16:
            made.append(((plain() + before)[-CONTEXT:], value, after + plain(), i % 2))
    return made


def train(findings: list[tuple[str, str, str, int]]) -> Forest:
    """A forest from labelled findings (before, value, after, is_secret), a bounded sample."""
    rows = np.array([features(*f[:3]) for f in findings])
    return grow(rows, np.array([f[3] for f in findings], dtype=float))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every string that can be a secret, in order; they can overlap."""
    return sorted({m.span() for m in CANDIDATE.finditer(text)} | {m.span(m.lastgroup) for m in ASSIGNED.finditer(text)})


def _search(texts: list[str | None], forest: Forest) -> list[list[tuple[int, int, float]]]:
    found = [(i, start, end) for i, text in enumerate(texts) if text for start, end in candidates(text)]
    spans: list[list[tuple[int, int, float]]] = [[] for _ in texts]
    if found:
        rows = [features(texts[i][max(0, start - CONTEXT) : start], texts[i][start:end], texts[i][end : end + CONTEXT]) for i, start, end in found]
        for (i, start, end), score in zip(found, forest.score(np.array(rows)).tolist()):
            if score >= THRESHOLD:
                if spans[i] and start < spans[i][-1][1]:  # parts of one secret
                    first, last, other = spans[i].pop()
                    start, end, score = first, max(last, end), max(other, score)
                spans[i].append((start, end, score))
    return spans


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _spans(forest: Forest) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[dict(zip(("start", "end", "score"), s)) for s in spans] for spans in _search(batch.to_pylist(), forest)], _SPANS)

    return F.arrow_udf(run, "array<struct<start:int,end:int,score:double>>")(F.col("text"))


def find_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """One row for each secret: ``doc_id``, ``start``, ``end`` (exclusive), ``score`` and ``preview``.

    Positions count code points. The preview has the first four characters, so
    that the result can be passed on. A null or empty text has none; each
    repeated row gives its own; further columns are ignored.
    """
    found = docs.select("doc_id", "text", F.explode(_spans(forest)).alias("span"))
    preview = F.concat(F.col("text").substr(F.col("span.start") + 1, F.lit(4)), F.lit("…"))
    return found.select("doc_id", "span.start", "span.end", "span.score", preview.alias("preview"))


def mask_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``MASK``; ``n_chars`` follows if it is there.

    Every row stays; texts without secrets, null ones too, are unchanged.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            masked = [pa.array([], pa.string())]
            for part in slices(iter([pa.RecordBatch.from_arrays([batch], ["text"])]), "text"):
                texts = part.column("text").to_pylist()
                for i, spans in enumerate(_search(texts, forest)):
                    for start, end, _ in reversed(spans):
                        texts[i] = texts[i][:start] + MASK + texts[i][end:]
                masked.append(pa.array(texts, pa.string()))
            yield pa.concat_arrays(masked)

    masked = docs.withColumn("text", F.arrow_udf(run, "string")(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked
