"""The main text of web pages: a recurrent labeller decides for every block.

A page is read as a sequence of blocks, the texts between block-level tags. A
bidirectional LSTM in numpy sees each block's tag path, its words as hashes and
a few measures, and labels it with the whole page as context. It is trained on
pages that are made up from the usual parts of web pages, where it is known
which blocks are the article.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import PLAIN, slices, word_hashes

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|template|noscript|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)
      | (?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag ends open ones of these kinds, up to the next container.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "option": {"option"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
_ENDS |= {tag: {"p"} for tag in BLOCKS - _ENDS.keys() - {"button", "label", "option"}}

PATH_HASHES, WORD_HASHES, WIDTH, HIDDEN = 2048, 1024, 16, 24
#: A page's blocks above this depth of open tags count for its path.
PATH_DEPTH = 8


class Block(NamedTuple):
    text: str
    path: list[int]
    linked: float


def _hash(name: str) -> int:
    code = 2166136261
    for char in name.encode():
        code = (code ^ char) * 16777619 & 0xFFFFFFFF
    return (code ^ code >> 15) % PATH_HASHES


def read_blocks(page: str) -> list[Block]:
    """The page's texts between block-level tags, decoded, with single spaces."""
    blocks: list[Block] = []
    stack: list[tuple[str, list[int]]] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked, link, drawing = 0, False, False

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            path = [code for _, codes in stack[-PATH_DEPTH:] for code in codes]
            last = stack[-1][0] if stack else ""
            blocks.append(Block(text, [*path, _hash(f"in {last}")], min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    for match in _TOKEN.finditer(page):
        text = match["text"]
        if text:
            if drawing:
                continue
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) * link
            continue
        tag = (match["tag"] or "").lower()
        if tag == "a":
            link = not match["end"]
        elif tag == "br":
            pieces.append(" ")
        elif tag == "svg":
            drawing = not match["end"] and not match["more"].endswith("/")
        if tag not in BLOCKS:
            continue
        close()
        drawing = False  # a block cannot stand in a drawing, so it ends one that was left open
        if match["end"]:
            while opened[tag]:
                name = stack.pop()[0]
                opened[name] -= 1
                if name == tag:
                    break
            continue
        while stack and stack[-1][0] in _ENDS.get(tag, ()):
            opened[stack.pop()[0]] -= 1
        if tag != "hr":
            opened[tag] += 1
            names = [w.lower() for m in _NAMES.finditer(match["more"]) for w in _NAME_WORD.findall(m[1])[:6]]
            stack.append((tag, [_hash(tag), *(_hash(f".{name}") for name in names)]))
    close()
    return blocks


def _inputs(pages: list[list[Block]]) -> tuple[np.ndarray, ...]:
    """Path hashes and word hashes of all blocks with their first positions, and the measures."""
    blocks = [b for page in pages for b in page]
    paths = np.array([code for b in blocks for code in b.path], dtype=np.int64)
    paths_at = np.cumsum([0, *(len(b.path) for b in blocks)])
    words, words_at = word_hashes(pa.array([b.text for b in blocks], pa.string()), PLAIN)
    sizes = np.array([len(b.text) for b in blocks])
    stops = np.array([sum(map(b.text.count, ".!?")) for b in blocks])
    place = np.array([i / len(page) for page in pages for i in range(len(page))])
    measures = np.stack((np.log1p(sizes) / 5, [b.linked for b in blocks], np.minimum(stops, 10) / 5, place, np.ones(len(blocks))), axis=1)
    return paths, paths_at, (words % np.uint64(WORD_HASHES)).astype(np.int64), words_at, measures


def _means(table: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(np.concatenate((table[codes], np.zeros((1, table.shape[1])))), at[:-1], axis=0)
    sizes = np.diff(at)
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, mask: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of (time, page, feature) inputs; masked steps leave the state as it is."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    states = np.zeros((len(x), x.shape[1], HIDDEN))
    for t in range(len(x)):
        joined = np.concatenate((x[t], h), axis=1)
        z = joined @ weights
        i, f, o = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN :])
        m = mask[t][:, None]
        new = f * c + i * g
        if keep is not None:
            keep.append((joined, i, f, o, g, c, np.tanh(new), m))
        c, h = m * new + (1 - m) * c, m * o * np.tanh(new) + (1 - m) * h
        states[t] = h
    return states


def _lstm_gradients(given: np.ndarray, kept: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and the weights from those of the hidden states."""
    dx, dw = np.zeros((len(given), given.shape[1], len(weights) - HIDDEN)), np.zeros_like(weights)
    dh = dc = np.zeros(given.shape[1:])
    for t in reversed(range(len(given))):
        joined, i, f, o, g, c, tanh, m = kept[t]
        dh = dh + given[t]
        inner = m * (dc + dh * o * (1 - tanh**2))
        dz = np.concatenate((inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * tanh * o * (1 - o), inner * i * (1 - g**2)), axis=1)
        dw += joined.T @ dz
        back = dz @ weights.T
        dx[t] = back[:, :-HIDDEN]
        dc = inner * f + (1 - m) * dc
        dh = back[:, -HIDDEN:] + (1 - m) * dh
    return dx, dw


def _padded(rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of all pages as (time, page, feature), the mask, and each row's (time, page)."""
    page = np.repeat(np.arange(len(sizes)), sizes)
    time = np.arange(len(page)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    x, mask = np.zeros((sizes.max(), len(sizes), rows.shape[1])), np.zeros((sizes.max(), len(sizes)))
    x[time, page], mask[time, page] = rows, 1
    return x, mask, np.stack((time, page))


def score(model: dict[str, np.ndarray], pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, the probability of each of its blocks to belong to the main text."""
    sizes = np.array([len(p) for p in pages])
    scores: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    start = 0
    while start < len(order):  # pages of like length together, so that little is padded
        end = start + 1
        while end < len(order) and end - start < 256 and sizes[order[end]] <= 1.3 * sizes[order[start]] + 4:
            end += 1
        group, start = order[start:end], end
        paths, paths_at, words, words_at, measures = _inputs([pages[i] for i in group])
        rows = np.concatenate((_means(model["path"], paths, paths_at), _means(model["word"], words, words_at), measures), axis=1)
        x, mask, at = _padded(rows, sizes[group])
        states = np.concatenate((_lstm(x, mask, model["ahead"]), _lstm(x[::-1], mask[::-1], model["back"])[::-1]), axis=2)
        chance = _sigmoid(states[at[0], at[1]] @ model["out"][:-1] + model["out"][-1])
        for i, own in zip(group, np.split(chance, np.cumsum(sizes[group])[:-1])):
            scores[i] = own
    return scores


def train(examples: list[tuple[str, set[str]]], epochs: int = 10, seed: int = 3) -> dict[str, np.ndarray]:
    """A labeller from pages with the set of their main texts' blocks, by back-propagation and Adam."""
    rng = np.random.default_rng(seed)
    features = 2 * WIDTH + 5
    model = {
        "path": rng.normal(0, 0.3, (PATH_HASHES, WIDTH)),
        "word": rng.normal(0, 0.1, (WORD_HASHES, WIDTH)),
        "ahead": rng.normal(0, 0.15, (features + HIDDEN, 4 * HIDDEN)),
        "back": rng.normal(0, 0.15, (features + HIDDEN, 4 * HIDDEN)),
        "out": rng.normal(0, 0.2, 2 * HIDDEN + 1),
    }
    first, second, step = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}, 0
    pages = [(blocks, np.array([b.text in main for b in blocks], dtype=float)) for page, main in examples if (blocks := read_blocks(page))]
    for epoch in range(epochs):
        order = rng.permutation(len(pages))
        for group in np.array_split(order, math.ceil(len(order) / 48)):
            own = [pages[i][0] for i in group]
            labels, sizes = np.concatenate([pages[i][1] for i in group]), np.array([len(p) for p in own])
            paths, paths_at, words, words_at, measures = _inputs(own)
            rows = np.concatenate((_means(model["path"], paths, paths_at), _means(model["word"], words, words_at), measures), axis=1)
            x, mask, at = _padded(rows, sizes)
            ahead, back = [], []
            states = np.concatenate((_lstm(x, mask, model["ahead"], ahead), _lstm(x[::-1], mask[::-1], model["back"], back)[::-1]), axis=2)
            seen = states[at[0], at[1]]
            wrong = (_sigmoid(seen @ model["out"][:-1] + model["out"][-1]) - labels) / len(labels)
            given = np.zeros_like(states)
            given[at[0], at[1]] = wrong[:, None] * model["out"][:-1]
            dx, d_ahead = _lstm_gradients(given[:, :, :HIDDEN], ahead, model["ahead"])
            dx_back, d_back = _lstm_gradients(given[::-1, :, HIDDEN:], back, model["back"])
            d_rows = (dx + dx_back[::-1])[at[0], at[1]]
            gradients = {"ahead": d_ahead, "back": d_back, "out": np.append(wrong @ seen, wrong.sum())}
            for name, codes, codes_at, part in (("path", paths, paths_at, d_rows[:, :WIDTH]), ("word", words, words_at, d_rows[:, WIDTH : 2 * WIDTH])):
                counts = np.diff(codes_at)
                gradients[name] = np.zeros_like(model[name])
                np.add.at(gradients[name], codes, np.repeat(part / np.maximum(counts, 1)[:, None], counts, axis=0))
            step += 1
            for name, gradient in gradients.items():
                first[name] += 0.1 * (gradient - first[name])
                second[name] += 0.001 * (gradient**2 - second[name])
                rate = 0.01 * (1 - epoch / epochs) * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                model[name] -= rate * first[name] / (np.sqrt(second[name]) + 1e-8)
    return {name: value.astype(np.float32) for name, value in model.items()}


def example_pages(count: int = 1200, seed: int = 5) -> list[tuple[str, set[str]]]:
    """Made-up pages with the blocks that are their main text.

    The parts around the article vary in order, tags and class names, and the
    words are random syllables, so that neither a template nor a language is learned.
    """
    rng = random.Random(seed)
    syllables = ["".join(rng.choices("abcdefghilmnoprstuvéäñü", k=rng.randint(1, 4))) for _ in range(400)]
    serial = iter(range(10**9))
    chance = lambda p: rng.random() < p

    def say(low: int, high: int, sentence: bool = True) -> str:
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        words[rng.randrange(len(words))] += str(next(serial))  # every block is unlike all others
        for i in range(len(words)):
            words[i] += rng.choice([".", ",", ".", "!"]) if sentence and chance(0.12) else ""
        return " ".join(words).capitalize() + "." * sentence

    def named(tags: str, names: str) -> tuple[str, str]:
        tag = rng.choice(tags.split())
        name = rng.choice(names.split()) if tag == "div" or chance(0.4) else ""
        return f"<{tag} {rng.choice(['class', 'id'])}=\"{name}\">" if name else f"<{tag}>", f"</{tag}>"

    def boxed(tags: str, names: str, inner: str) -> str:
        begin, end = named(tags, names)
        return begin + inner + end

    links = lambda n: "<ul>" + "".join(f"<li><a href='/'>{say(1, 3, False)}</a></li>" for _ in range(n)) + "</ul>"
    around = {
        "menu": lambda: boxed("nav nav div", "menu nav navigation navbar breadcrumbs", links(rng.randint(2, 9))),
        "header": lambda: boxed("header div", "header top masthead logo banner", f"<a href='/'>{say(1, 3, False)}</a><p>{say(2, 9)}</p>"),
        "advert": lambda: boxed("div aside div", "ad ads advert advertisement sponsored promo banner", say(3, 25)),
        "notice": lambda: boxed("div section", "cookie consent notice popup newsletter subscribe modal alert", f"<p>{rng.choice(['We use cookies. ', 'Subscribe to our newsletter. ', ''])}{say(4, 25)}</p><button>{say(1, 2, False)}</button>"),
        "form": lambda: f"<form><label>{say(1, 4, False)}</label><p>{say(2, 12)}</p><button>{say(1, 2, False)}</button></form>",
        "side": lambda: boxed("aside aside div", "sidebar side related widget recommended trending social share", f"<h3>{say(1, 4, False)}</h3>" + rng.choice([links(4), f"<p>{say(5, 40)}</p>" * 1])),
    }
    after = {
        "comments": lambda: boxed("section div", "comments comment discussion replies responses disqus", f"<h3>{rng.choice(['Comments', 'Replies', say(1, 2, False)])}</h3>" + "".join(boxed("div p article", "comment reply comment-body", say(4, 60)) for _ in range(rng.randint(1, 6)))),
        "footer": lambda: boxed("footer footer div", "footer bottom copyright legal", rng.choice(["&copy; ", "Copyright ", ""]) + say(2, 15) + rng.choice(["", links(3)])),
    }

    def article() -> tuple[str, list[str]]:
        main: list[str] = []

        def keep(low: int, high: int, sentence: bool = True) -> str:
            text = say(low, high, sentence)
            if chance(0.15):
                text = text.upper()
            if chance(0.1):
                text = " ".join(word + rng.choice(["***", "###", "$$$", "!!"]) for word in text.split())
            main.append(" ".join(text.split()))
            return text

        parts = [f"<h1>{keep(2, 12, False)}</h1>"] if chance(0.85) else []
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            kind = rng.random()
            if kind < 0.8:
                parts.append(f"<p>{rng.choice(['', '', '<b>'])}{keep(1, rng.choice([3, 40, 150]))}{rng.choice(['</p>', '</p>', '<br>', ''])}")
            elif kind < 0.87:
                parts.append(f"<h2>{keep(1, 7, False)}</h2>")
            elif kind < 0.93:
                parts.append("<ul>" + "".join(f"<li>{keep(2, 15)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
            elif kind < 0.97:
                parts.append(f"<blockquote>{keep(5, 40)}</blockquote>")
            else:
                parts.append("<table>" + "".join(f"<tr><td>{keep(1, 4, False)}</td><td>{keep(1, 4, False)}</td></tr>" for _ in range(3)) + "</table>")
            if chance(0.04):
                parts.append(around[rng.choice(["advert", "side"])]())
        begin, end = named("article article main div div section", "content post entry article story text body main page")
        return begin + "".join(parts) + end, main

    pages = []
    for _ in range(count):
        text, main = article()
        top = [make() for name, make in around.items() if chance(0.55 if name in ("menu", "header", "advert") else 0.25)]
        bottom = [around["side"]()] * chance(0.25) + [make() for make in after.values() if chance(0.55)]
        wrap = rng.choice([("", ""), ("<div class='wrapper'>", "</div>"), ("<div id='page'><div>", "</div></div>")])
        pages.append((f"<html><body>{wrap[0]}{''.join(top)}{text}{''.join(bottom)}{wrap[1]}</body></html>", set(main)))
    return pages


def main_text(page: Column, model: dict[str, np.ndarray]) -> Column:
    """The main text of an html column: its blocks in page order, joined by line feeds.

    Character references are decoded and white space inside a block is one
    space. A null or empty page, and one without main text, gives an empty text.
    Unclosed tags and pages that break off are read as far as they go.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for part in slices(iter([pa.RecordBatch.from_arrays([batch], ["html"])]), "html"):
                pages = [read_blocks(page or "") for page in part.column("html").to_pylist()]
                for blocks, chances in zip(pages, score(model, pages)):
                    texts.append("\n".join(b.text for b, chance in zip(blocks, chances) if chance >= 0.5))
            yield pa.array(texts, pa.string())

    return F.arrow_udf(run, "string")(page)


def extract_pages(pages: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page; other columns are ignored."""
    found = pages.select("page_id", "url", main_text(F.col("html"), model).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
