import random

import numpy as np

from fleetlens.llm.html import BlockLabeller, _layout, _padded, blocks, fit_labeller, main_text

# The page is made up for the test.
PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>var a="<p>no</p>"</script></head><body>
<nav><ul><li><a href="/">Home</a><li>News</ul></nav><div class="cookie notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First   <b>bold</b>
line.<p>Second&nbsp;line,<br>still.</p><!-- <p>hidden</p> --></article>
<div class="comments"><p>Nice post!</p></div><footer>&copy; Example</footer></body></html>"""


def test_blocks_have_paths_and_clean_text():
    found = blocks(PAGE)
    assert [text for _, text in found] == [
        "Home", "News", "We use cookies.", "A & B", "First bold line.", "Second line, still.", "Nice post!", "© Example"]
    assert found[2][0] == ("html", "body", "div", "cookie", "notice")
    assert found[5][0] == ("html", "body", "article", "p")
    assert blocks("") == blocks("<p> </p><script>x") == []
    assert blocks("a < b") == [((), "a < b")]


def test_drawings_and_stray_quotes_take_no_text_away():
    texts = lambda page: [text for _, text in blocks(page)]
    assert texts("<p>a</p><svg width='1'/><p>b</p>") == ["a", "b"]
    assert texts("<p>a <svg><g><svg><text>x</text></svg><text>y</text></g></svg> b</p>") == ["a b"]
    assert texts("<p>a</p><svg><text>x</text><p>b</p>") == ["a", "b"]
    assert texts("<p title=it's>a</p><p>it's</p>") == ["a", "it's"]
    assert texts("""<p title="a > b" class='c'>d</p><p ">e</p>""") == ["d", "e"]


def test_slopes_equal_small_differences():
    rng = random.Random(1)
    made = [_layout(rng) for _ in range(3)]
    x, mask = _padded([found[:6] for found, _ in made])
    y = np.zeros(x.shape[:2], np.float32)
    for i, (_, labels) in enumerate(made):
        y[:len(labels[:6]), i] = labels[:6]
    model = BlockLabeller(3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, mask = x.astype(np.float64), mask.astype(np.float64)

    def loss():
        p = model.predict(x, mask)
        return float((-(y * np.log(p) + (1 - y) * np.log(1 - p)) * mask[..., 0]).sum() / mask.sum())

    slopes = model.gradients(x, mask, y)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        old = weights[at]
        weights[at] = old + 1e-4
        above = loss()
        weights[at] = old - 1e-4
        below = loss()
        weights[at] = old
        assert abs((above - below) / 2e-4 - slopes[name][at]) < 1e-4 * max(1, abs(slopes[name][at])), name


def test_main_text_of_pages(spark):
    model = fit_labeller()
    rng = random.Random(77)  # layouts that the model has not seen
    made = [_layout(rng) for _ in range(200)]
    right = [own == np.array(labels, bool) for own, (_, labels) in
             zip(model.label([found for found, _ in made]), made, strict=True)]
    assert np.concatenate(right).mean() > 0.95
    rows = [(0, PAGE, "x"), (1, None, None), (2, "", ""), (3, "<p>", "t"), (4, PAGE, "x"),
            (5, "<article>" + "<p>word word word.</p>" * 3000 + "</article>", ""),
            (6, "<article>" + "<p>word word word.</p>" * 100_000 + "</article>", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text(pages, model).collect()}
    assert found[0] == found[4] == "A & B\nFirst bold line.\nSecond line, still."
    assert found[1] == found[2] == found[3] == ""
    assert found[5].count("\n") == 2999 and found[6].count("\n") == 99_999
    assert main_text(pages.limit(0), model).count() == 0
