"""Main texts: gradients, accuracy on made-up pages set aside, and whole pages with odd markup."""

import time

import numpy as np
import pytest

from tillroll.llm import page_text
from tillroll.session import ship_package


@pytest.fixture(scope="module")
def model():
    return page_text.train(page_text.example_pages(900), epochs=8)


def test_gradients_of_the_recurrent_layer():
    rng = np.random.default_rng(0)
    x, mask = rng.normal(size=(5, 3, 4)), np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0], [1, 0, 0]], float)
    weights = rng.normal(0, 0.3, (4 + page_text.HIDDEN, 4 * page_text.HIDDEN))
    given = rng.normal(size=(5, 3, page_text.HIDDEN))
    kept = []
    page_text._lstm(x, mask, weights, kept)
    dx, dw = page_text._lstm_gradients(given, kept, weights)
    value = lambda: float((page_text._lstm(x, mask, weights) * given).sum())
    for array, gradient, at in ((x, dx, (1, 2, 3)), (x, dx, (4, 0, 1)), (weights, dw, (2, 7)), (weights, dw, (9, 60))):
        array[at] += 1e-5
        above = value()
        array[at] -= 2e-5
        assert (above - value()) / 2e-5 == pytest.approx(gradient[at], rel=1e-4, abs=1e-7)
        array[at] += 1e-5


def test_accuracy_on_pages_set_aside(model):
    aside = page_text.example_pages(200, seed=50)
    blocks = [page_text.read_blocks(page) for page, _ in aside]
    right = [
        (b.text in main) == (chance >= 0.5)
        for own, chances, (_, main) in zip(blocks, page_text.score(model, blocks), aside)
        for b, chance in zip(own, chances)
    ]
    assert np.mean(right) > 0.98


def test_blocks_of_odd_markup():
    page = (
        "<!-- <p>no</p> --><title>no</title><script>var a = '<p>no</p>';</script><P title='a>b'>One &amp;\n two<br>three"
        "<p>4 &lt; 5 <b>and <i>more</i><div>a < b</div><ul><li>x<li>y</ul>&nbsp;<p> </p><foo>last</foo><style>never closed"
    )
    assert [b.text for b in page_text.read_blocks(page)] == ["One & two three", "4 < 5 and more", "a < b", "x", "y", "last"]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ('<p>a</p><svg class="i"/><p>b</p><p>c</p>', ["a", "b", "c"]),
        ('<p>a <svg viewBox="0 > 1"><title>no</title><text>no</text></svg> b</p>', ["a b"]),
        ("<p>a<svg><path d='M0'/><p>b</p>", ["a", "b"]),
        ("<title-card><p>a</p>b</title-card><style-guide>c</style-guide> d<title>no</title>", ["a", "bc d"]),
        ("<script-loader>a</script-loader><script>'</scripts>'</script ><p>b", ["a", "b"]),
        ("</p></div>a</b><p>b</div>c</p>", ["a", "b", "c"]),
    ],
)
def test_nothing_is_lost_around_drawings_and_custom_elements(page, blocks):
    assert [b.text for b in page_text.read_blocks(page)] == blocks


def test_time_grows_with_the_page_only():
    def seconds(n):
        page = "<div>a" * n + "</p>b" * n
        best = []
        for _ in range(3):
            start = time.perf_counter()
            assert len(page_text.read_blocks(page)) == 2 * n
            best.append(time.perf_counter() - start)
        return min(best)

    assert seconds(24_000) < 8 * seconds(6_000)


def test_pages(spark, model):
    ship_package(spark)
    paragraphs = [f"Sentence {i} of the story, which is told at some length here." for i in range(4000)]
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    menu, footer = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>", "<footer>&copy; Host</footer>"
    rows = [(1, None), (2, ""), (3, f"{menu}<article><h1>Title</h1>{body}</article>{footer}"), (4, f"{menu}<article><h1>Short</h1><p>Text.</p></article>{footer}")]
    table = spark.createDataFrame([(i, "u", h, "x") for i, h in [*rows, rows[3]]], "page_id long, url string, html string, text string")
    found = page_text.extract_pages(table, model).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == 5 and all(r["n_chars"] == len(r["text"]) for r in found)
    assert texts == {1: "", 2: "", 3: "\n".join(["Title", *paragraphs]), 4: "Short\nText."}
    assert page_text.extract_pages(table.limit(0), model).count() == 0
