"""The main text of web pages, found by a recurrent block labeller.

A page is read as the sequence of its text blocks.  Each block is described by
its tag path (with class and id words) and its hashed words.  A bidirectional
LSTM, written in numpy, reads the whole sequence both ways before it labels any
block, so that a line is judged by what stands around it on the page.

No page comes with labels.  The labeller learns from page layouts composed here
at random from the ways in which pages mark articles, menus, notices, forms and
comments up; only the markup is invented, and the model then reads real pages.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 128  # of a block's vector
HIDDEN = 24

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote opens a value only behind an equals sign.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]{2,}")
_SPACE = re.compile(r"\s+")

# Tags inside a line of text; all others end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr img input".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that end an open tag of the same group, as a paragraph ends the one before it.
_ENDS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
         "option": "option"}
_BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                          "nav ol p pre section table ul".split())
# Tags of text, which end a drawing that was never closed.
_NOT_DRAWN = _BLOCKS_END_P | frozenset("b body br code dd dt em i img li small span strong".split())


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Tag path (outermost first; tags followed by their class and id words) and text of each text block."""
    out: list[tuple[tuple[str, ...], str]] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []

    def close() -> None:
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            out.append((tuple(w for _, own in open_tags for w in own), text))
        parts.clear()

    at = drawings = 0  # open drawings (svg), whose text is none of the page's
    for token in _TOKEN.finditer(page):
        if not drawings:
            parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "svg":
            drawings = max(0, drawings - 1) if token[2] else drawings + (not token[4].endswith("/"))
        if not name or name == "svg" or drawings and name not in _NOT_DRAWN:
            continue
        drawings = 0
        if name == "br":
            parts.append(" ")
        elif name not in _INLINE:
            close()
        if token[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
            continue
        ends = _ENDS.get(name, "").split() or (["p"] if name in _BLOCKS_END_P else [])
        if open_tags and open_tags[-1][0] in ends:
            open_tags.pop()
        if name not in _EMPTY and name not in _INLINE:
            marks = " ".join(x for found in _NAMED.findall(token[4]) for x in found).lower()
            open_tags.append((name, (name, *_WORD.findall(marks))))
    if not drawings:
        parts.append(page[at:])
    close()
    return out


@lru_cache(maxsize=100_000)
def _place(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % 88


@lru_cache(maxsize=100_000)
def _text_place(word: str) -> int:
    return zlib.crc32(b"text " + word.encode("utf-8", "replace")) % 32


def features(found: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One vector per block: 88 places for path words, 32 for words of the text, 8 for its shape."""
    out = np.zeros((len(found), SIZE), np.float32)
    for row, (path, text) in zip(out, found, strict=True):
        for word in path:
            row[_place(word)] = 1
        words = text.lower().split()
        row[88:120] = np.bincount(list(map(_text_place, words)), minlength=32) / len(words)
        row[120:] = (min(len(text), 1000) / 1000, len(words) < 4, len(words) > 12, text[-1] in ".!?:", "." in text[:-1],
                     len(path) / 20, text[0] in "©&|»", 1)
    return out


# What menus, notices, forms and footers say; articles seldom do.
_USUAL = """home|about us|contact|news|products|log in|sign up|search|menu|subscribe to our newsletter|share this|follow us
read more|related articles|most read|next page|previous page|comments|leave a reply|reply|privacy policy|terms of use|cookie settings
we use cookies to improve this site|accept all|advertisement|sponsored|all rights reserved|copyright""".replace("\n", "|").split("|")
_FILLER = "ra len to vis or mel ta ne qui sol an der fi es un".split()
# Ways to mark up the parts of a page: tag, class or id words.
_MAIN = [("article", ""), ("main", ""), ("div", "content"), ("div", "article body"), ("div", "post entry"),
         ("section", "story text"), ("div", "main"), ("td", "content"), ("div", "page content")]
_OTHER = {
    "before": [("nav", ""), ("header", ""), ("div", "menu"), ("ul", "nav navigation"), ("div", "breadcrumb"),
               ("div", "header top"), ("div", "cookie notice"), ("div", "banner consent"), ("div", "ad"),
               ("div", "advert sponsor"), ("form", "search"), ("aside", ""), ("div", "sidebar")],
    "inside": [("div", "ad"), ("aside", ""), ("div", "advertisement promo"), ("form", "newsletter signup"),
               ("div", "share social"), ("div", "related links"), ("div", "notice"), ("nav", "")],
    "after": [("footer", ""), ("div", "footer bottom"), ("aside", ""), ("div", "sidebar widget"), ("div", "comments"),
              ("section", "comment list reader"), ("div", "related more"), ("form", "comment reply"), ("div", "ad"),
              ("div", "copyright legal"), ("ol", "comments discussion"), ("div", "share social"), ("nav", "pager")],
}


def _layout(rng: random.Random) -> tuple[list[tuple[tuple[str, ...], str]], list[int]]:
    """The blocks of one invented page, and which of them are its main text."""
    def line(least: int, most: int) -> str:
        words = ["".join(rng.choices(_FILLER, k=rng.randint(1, 3))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice(["", ".", ".", "."])

    def marked(part: tuple[str, str]) -> tuple[str, ...]:
        return part[0], *rng.sample(part[1].split(), rng.randint(1, len(part[1].split())) if part[1] else 0)

    found, labels = [], []

    def other(where: str, outer: tuple[str, ...]) -> None:
        path = outer + marked(rng.choice(_OTHER[where]))
        inner = rng.choice([("ul", "li"), ("p",), (), ("div",), ("div", "p")])
        for _ in range(rng.randint(1, 7)):
            usual = rng.random() < 0.15
            found.append((path + inner, rng.choice(_USUAL).capitalize() if usual else line(1, rng.choice([3, 10, 40]))))
            labels.append(0)

    top = ("html", "body") + rng.choice([(), (), ("div",), ("div", "wrapper"), ("table", "tr")])
    for _ in range(rng.randint(0, 4)):
        other("before", top)
    main = top + marked(rng.choice(_MAIN))
    if rng.random() < 0.3:
        main += marked(rng.choice(_MAIN))
    for i in range(rng.choice([1, 2, 5, 12, 30])):
        tag = rng.choice(["h1", "h1", "p"] if not i else ["p"] * 8 + ["h2", "div", "blockquote", "", "pre"])
        if tag == "" and rng.random() < 0.5:
            tag = "ul li"
        if i and rng.random() < 0.04:
            other("inside", main)
        if not i and rng.random() < 0.2:
            main_header = ("header",)
        else:
            main_header = ()
        found.append((main + main_header + tuple(tag.split()), line(1, rng.choice([3, 15, 60, 120]))))
        labels.append(1)
    for _ in range(rng.randint(0, 4)):
        other("after", rng.choice([top, top, main]))
    return found, labels


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in ("f", "b"):
            self.weights[f"{way}x"] = rng.normal(0, 0.1, (SIZE, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{way}h"] = rng.normal(0, 0.15, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{way}c"] = np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.2, (2 * HIDDEN + SIZE, 1)).astype(np.float32)

    @staticmethod
    def _gates(z: np.ndarray) -> tuple[np.ndarray, ...]:
        i, f, o, g = np.split(z, 4, axis=1)
        return (*(1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (i, f, o)), np.tanh(g))

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states of all steps, and what ``gradients`` needs; x is (steps, pages, SIZE), mask (steps, pages, 1)."""
        steps, pages, _ = x.shape
        inputs = x @ self.weights[f"{way}x"] + self.weights[f"{way}c"]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        states, trace = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            i, f, o, g = self._gates(inputs[t] + h @ self.weights[f"{way}h"])
            new = f * c + i * g
            tanh = np.tanh(new)
            if learning:
                trace.append((t, i, f, o, g, c, tanh, h))
            h, c = o * tanh * mask[t], new * mask[t]
            states[t] = h
        return states, trace

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The chance of each block to be main text, (steps, pages)."""
        both = np.concatenate([self._read("f", x, mask)[0], self._read("b", x, mask)[0], x], axis=2)
        return 1 / (1 + np.exp(-np.clip((both @ self.weights["out"])[..., 0], -30, 30)))

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss, by back-propagation through time."""
        (forth, forth_trace), (back, back_trace) = (self._read(way, x, mask, learning=True) for way in "fb")
        both = np.concatenate([forth, back, x], axis=2)
        p = 1 / (1 + np.exp(-np.clip(both @ self.weights["out"], -30, 30)))
        error = (p - y[..., None]) * mask / mask.sum()
        out = {"out": np.einsum("tph,tpo->ho", both, error)}
        slope = error @ self.weights["out"].T
        for way, trace, own in (("f", forth_trace, slope[..., :HIDDEN]), ("b", back_trace, slope[..., HIDDEN:2 * HIDDEN])):
            dh = dc = np.zeros(own.shape[1:], np.float32)
            dz_all = np.zeros((*own.shape[:2], 4 * HIDDEN), np.float32)
            dw = np.zeros_like(self.weights[f"{way}h"])
            for t, i, f, o, g, c, tanh, h in reversed(trace):
                dh, dc = (dh + own[t]) * mask[t], dc * mask[t]
                dc = dc + dh * o * (1 - tanh**2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o),
                                     dc * i * (1 - g**2)], axis=1)
                dz_all[t] = dz
                dw += h.T @ dz
                dh, dc = dz @ self.weights[f"{way}h"].T, dc * f
            out |= {f"{way}h": dw, f"{way}x": np.einsum("tps,tpz->sz", x, dz_all, optimize=True),
                    f"{way}c": dz_all.sum(axis=(0, 1))}
        return out

    def label(self, pages: list[list[tuple[tuple[str, ...], str]]]) -> list[np.ndarray]:
        """Which blocks of each page are main text; pages of similar length are read side by side."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, found in enumerate(pages) if found), key=lambda i: len(pages[i]))
        while order:
            steps = len(pages[order[-1]])
            group, order = order[-max(1, 5000 // steps):], order[:-max(1, 5000 // steps)]
            x, mask = _padded([pages[i] for i in group])
            for i, own in zip(group, self.predict(x, mask).T >= 0.5, strict=True):
                out[i] = own[:len(pages[i])]
        return out


def _padded(pages: list[list[tuple[tuple[str, ...], str]]]) -> tuple[np.ndarray, np.ndarray]:
    """Block vectors (steps, pages, SIZE), and a mask of the steps that each page has."""
    shape = max(map(len, pages)), len(pages)
    x, mask = np.zeros((*shape, SIZE), np.float32), np.zeros((*shape, 1), np.float32)
    for i, found in enumerate(pages):
        x[:len(found), i], mask[:len(found), i] = features(found), 1
    return x, mask


@lru_cache(maxsize=4)
def fit_labeller(pages: int = 6000, batch: int = 60, seed: int = 1) -> BlockLabeller:
    """Train on ``pages`` invented layouts (Adam steps over batches of ``batch``); the same seed gives the same model."""
    rng, model = random.Random(seed), BlockLabeller(seed)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, pages // batch + 1):
        made = [_layout(rng) for _ in range(batch)]
        x, mask = _padded([found for found, _ in made])
        y = np.zeros(x.shape[:2], np.float32)
        for i, (_, labels) in enumerate(made):
            y[:len(labels), i] = labels
        for k, slope in model.gradients(x, mask, y).items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            model.weights[k] -= (0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                                 ).astype(np.float32)
    return model


def main_text(pages: DataFrame, model: BlockLabeller, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col`` and text, the main blocks in page order with a line end between them.

    White space inside a block becomes one space; character references are
    decoded.  Null, empty and mark-up-only pages have an empty text.
    """
    weights = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                pages = [blocks(page.as_py() or "") for page in part.column("_html")]
                texts = ["\n".join(text for (_, text), main in zip(found, own, strict=True) if main)
                         for found, own in zip(pages, weights.value.label(pages), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(texts, pa.string())],
                                                 names=[id_col, "text"])

    return pages.select(F.col(id_col).alias("_id"), F.col(html_col).alias("_html")).mapInArrow(
        extract, f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, text string")
