import random

import numpy as np

from fleetlens.llm.components import components
from fleetlens.llm.near import aligned_share, drop_near_duplicates, labelled_runs, near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, prose


def roots(pairs):
    """Smallest reachable id of every id, by repeated relabelling."""
    root = {x: x for pair in pairs for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_equal_relabelling(spark):
    rng = random.Random(1)
    pairs = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1020)]
    pairs = [(a, b) for a, b in pairs if a != b] + [(7, 7)]
    found = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.id: r.root for r in found} == roots([p for p in pairs if p[0] != p[1]])
    assert len(found) == len({r.id for r in found})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def changed(text, places, seed):
    words = text.split()
    for i in places:
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def runs(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_alignment_counts_runs_in_order():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2**63, 400).astype(np.uint64)
    other = words.copy()
    other[[50, 200]] = 5
    a, b = labelled_runs(words, 5), labelled_runs(other, 5)
    assert aligned_share(a, a, 0.8) == 1
    assert abs(aligned_share(a, b, 0.8) - 386 / 406) < 1e-9
    assert aligned_share(a, labelled_runs(np.roll(words, 200), 5), 0.8) < 0.8
    repeated = labelled_runs(np.array([1, 2] * 50, np.uint64), 5)
    assert len(set(repeated.tolist())) == len(repeated)


def test_classes_equal_a_full_comparison(spark):
    rng = random.Random(2)
    texts = []
    for base in range(25):
        text = prose(100 + base, rng.randint(20, 400))
        size = len(text.split())
        texts += [text, text.replace(" ", "  ", 3)]
        texts += [changed(text, rng.sample(range(size), rng.randint(1, max(1, size // 40))), i) for i in range(base % 5)]
    # One large group of near copies, and many texts that share a passage but little else.
    common = prose(999, 150)
    texts += [changed(common, [rng.randrange(150)], i) for i in range(60)]
    texts += [common + " " + prose(2000 + i, 140) for i in range(60)]
    # Common five-word runs over all runs; the runs of these texts stand in one order.
    sets = [runs(text) for text in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if (both := len(sets[i] & sets[j])) and both / (len(sets[i]) + len(sets[j]) - both) >= 0.8]
    want = {i: i for i in range(len(texts))} | roots(links)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == want
    sizes = {c: sum(1 for x in want.values() if x == c) for c in want.values()}
    assert all(r.class_size == sizes[r.class_id] for r in rows)


def test_near_pairs_inside_a_large_template_are_found(spark):
    template, texts = prose(50, 165), []
    for i in range(150):
        text = template + " " + prose(3000 + i, 35)
        # Four changed words leave 176 common runs of 216 in all, just above the limit of 0.8.
        texts += [text, changed(text, [170, 178, 186, 194], i)]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_odd_texts_and_dropping(spark):
    rows = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS)
    by_words = {}
    for i, text in enumerate(ODD_TEXTS):
        words = tuple((text or "").split())
        assert rows[i] == (by_words.setdefault(words, i) if words else i)
    docs = documents(spark, ["a b", "a b", None, None, "c"], ids=[1, 2, 3, None, 1])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "3", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0
