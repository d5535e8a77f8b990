import random

import pyarrow as pa
import pytest

from fleetlens.llm import spans
from fleetlens.llm.spans import without_repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain(texts, window):
    """Kept words of each document, by looking every window up among all that start earlier."""
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        stays = [True] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                stays[i:i + window] = [False] * window
            seen.add(key)
        out.append((len(words), stays.count(False), b" ".join(w for w, s in zip(words, stays, strict=True) if s).decode()))
    return out


@pytest.mark.parametrize(("window", "frequent"), [(20, 20), (7, 20), (7, 2)])
def test_equals_looking_up_every_window(spark, monkeypatch, window, frequent):
    monkeypatch.setattr(spans, "FREQUENT", frequent)
    rng = random.Random(4)
    passages = [prose(i, rng.randint(window - 2, 60)) for i in range(12)]
    texts = []
    for i in range(150):
        parts = [prose(1000 + i, rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(passages).split()
            a = rng.randint(0, 5)
            parts += [" ".join(words[a:]), prose(rng.randint(0, 10**6), rng.randint(0, 9))]
        texts.append("\n".join(parts))
    texts += [texts[3], texts[3], "same " * 70, *ODD_TEXTS, passages[0] + " " + passages[0]]
    rows = without_repeats(documents(spark, texts), window=window).collect()
    assert len(rows) == len(texts)
    want = plain(texts, window)
    for r in rows:
        assert (r.n_words, r.n_removed, r.kept) == want[r.doc_id], r.doc_id
        all_words = (texts[r.doc_id] or "").encode().split()
        for s in r.spans:
            source = (texts[s.source] or "").encode().split()
            assert all_words[s.start:s.start + s.length] == source[s.source_start:s.source_start + s.length]


def test_repeated_rows_and_empty_tables(spark):
    text = prose(1, 50)
    rows = without_repeats(documents(spark, [text, text, text], ids=[5, 5, 6])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(5, 0), (5, 0), (6, 50)]
    assert without_repeats(documents(spark, [text]).limit(0)).count() == 0
    assert without_repeats(documents(spark, [text, None], ids=[None, 1])).count() == 2


def test_one_phrase_in_every_document(spark):
    # The phrase names a block wherever its hash is the smallest around, each time among other words.
    phrases = [prose(i, 4) for i in range(3000)]
    names = spans._windows(pa.record_batch({"id": pa.array(range(3000)), "text": phrases}), 4)["name"]
    phrase = phrases[int(names.argmin())]
    texts = [f"{prose(i, 30)} {phrase} {prose(i + 5000, 30)}" for i in range(400)]
    texts += [f"{prose(7, 30)} {phrase} {prose(5008, 30)}", f"x {texts[9]}"]
    assert len(spans._frequent_names(documents(spark, texts).selectExpr("doc_id id", "text"), 20))
    rows = without_repeats(documents(spark, texts)).collect()
    want = plain(texts, 20)
    assert all((r.n_words, r.n_removed, r.kept) == want[r.doc_id] for r in rows) and want[400][1] == 64 and want[401][1] == 64
