import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import mixing
from fleetlens.llm.language import fit_languages, identify_languages
from fleetlens.llm.mixing import in_mixed_order, mix_sources, schedule
from fleetlens.llm.toxicity import best_segments, fit_toxicity, score_toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose


def language(name, seed, words=60):
    """Made-up texts of two invented languages that differ in their syllables."""
    rng = random.Random(seed)
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "urg", "eft", "ol"]}[name]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def test_languages_are_told_apart(spark):
    names = ["aa", "bb"] * 20
    learned = documents(spark, [language(n, i) for i, n in enumerate(names)], lang=names)
    prototypes = fit_languages(learned.union(documents(spark, [None, "x", ""], lang=["aa", None, "bb"])))
    assert list(prototypes) == ["aa", "bb"]
    rows = identify_languages(documents(spark, [language(n, 100 + i) for i, n in enumerate(names)]), prototypes)
    assert {r.doc_id: r.lang_pred for r in rows.collect()} == dict(enumerate(names))
    odd = {r.doc_id: r for r in identify_languages(documents(spark, ODD_TEXTS), prototypes).collect()}
    assert len(odd) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert 0 <= odd[i].score <= 1
        assert (odd[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert {r.lang_pred for r in identify_languages(learned, {}).collect()} == {"und"}
    assert fit_languages(learned.limit(0)) == {}


@pytest.mark.parametrize("sources", [1, 2, 7, 60, 5_000])
def test_schedule_stays_within_one_block_of_every_share(sources):
    rng = np.random.default_rng(sources)
    weights = rng.random(sources) ** 3 + 1e-5
    shares = weights / weights.sum()
    turns, blocks = schedule(weights.tolist(), [10_000] * sources if sources < 100 else [40] * sources)
    assert len(set(zip(turns.tolist(), blocks.tolist()))) == len(turns) == sum([10_000, 40][sources >= 100] for _ in shares)
    seen = np.zeros(sources)
    for now, source in enumerate(turns[:10_000].tolist(), 1):
        seen[source] += 1
        if seen[source] == [10_000, 40][sources >= 100]:
            break  # a source has run out
        if now % 7 == 0 or sources < 100:
            assert np.abs(seen - shares * now).max() < 1 + 1e-6


def test_mixture_holds_every_row_and_follows_the_weights(spark):
    sources = ["a"] * 300 + ["b"] * 150 + [None] * 60 + ["c"]
    texts = [prose(i, 1 + i % 9) for i in range(510)] + [None]
    docs = documents(spark, texts, source=sources)
    rows = mix_sources(docs, {"a": 2, "b": 1, None: 1}, block_chars=200).collect()
    assert sorted(r.doc_id for r in rows) == list(range(511))
    blocks = {(r.source, r.block): r.slot for r in rows}
    assert len({(s, slot) for (s, _), slot in blocks.items()}) == len(blocks)
    last = min(max(t for (s, _), t in blocks.items() if s == name) for name in ("a", "b", None))
    shares = {s: sum(1 for (x, _), t in blocks.items() if x == s and t <= last) / (last + 1) for s in ("a", "b", None)}
    assert abs(shares["a"] - 2 * shares["b"]) < 0.2
    docs = docs.withColumns({"slot": F.lit(1), "place": F.lit("x"), "turn": F.lit(2)})
    ordered = in_mixed_order(docs)
    assert ordered.columns == docs.columns
    assert ordered.count() == 511
    assert mix_sources(docs.limit(0)).count() == in_mixed_order(docs.limit(0)).count() == 0


def test_every_source_has_its_own_turn_and_blocks_keep_their_size(spark):
    many = spark.range(100_001).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("source"), F.lit("x").alias("text"))
    assert mix_sources(many).select("slot").distinct().count() == 100_001
    long = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("x"), 10_000).alias("text"))
    assert mix_sources(long, block_chars=1).where("block = place and slot = place").count() == 50


def test_a_mixture_has_the_same_order_however_many_parts_it_is_made_in(spark, monkeypatch):
    docs = documents(spark, [prose(i, 1 + i % 9) for i in range(300)], source=["a", "b", None] * 100)
    whole = {r.doc_id: r for r in mix_sources(docs, block_chars=200).collect()}
    monkeypatch.setattr(mixing, "PART_ROWS", 7)
    assert {r.doc_id: r for r in mix_sources(docs, block_chars=200).collect()} == whole


def plain_segments(scores):
    """Maximal segments by their definition: the best segment, then the best of what is left on either side."""
    if not scores:
        return []
    best = max(((sum(scores[i:j]), -(j - i), -i, i, j) for i in range(len(scores))
                for j in range(i + 1, len(scores) + 1)), key=lambda x: x[:3])
    if best[0] <= 0:
        return []
    _, _, _, i, j = best
    return ([(a, b) for a, b in plain_segments(scores[:i])] + [(i, j - 1)]
            + [(j + a, j + b) for a, b in plain_segments(scores[j:])])


def test_segments_match_their_definition():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.choice([1.3, 2.1, 0.7]) if rng.random() < 0.4 else -0.6 for _ in range(rng.randint(1, 14))]
        places = np.flatnonzero(np.array(scores) > 0)
        found = best_segments(places, np.array(scores)[places], -0.6) if len(places) else []
        assert [(a, b) for a, b, _ in found] == plain_segments(scores)


def test_toxic_passages_are_found(spark):
    # The insults are made up for the test.
    bad, common = ["glurk", "snorvel", "drabbix"], prose(0, 300).split()

    def text(i, toxic):
        words = random.Random(i).choices(common, k=60 + i)
        return " ".join(words[:40] + (bad + [bad[i % 3] + "en"] if toxic else []) + words[40:])

    docs = documents(spark, [text(i, i % 4 == 0) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(1, None), (999, 1)],
                                   "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert {i for i, r in rows.items() if r.score >= 0.5} == set(range(0, 200, 4))
    span = rows[160].passages[0]
    assert text(160, True).encode()[span.start:span.end].decode().split()[:3] == bad
    odd = score_toxicity(documents(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS)
    assert all(0 <= r.score < 0.5 for r in odd)
    assert model.probability(*model.passages(pa.array([None, ""], pa.string()))).max() < 0.5
    nothing = fit_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, nothing).where("score < 0 or score > 1").count() == 0
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_words_of_toxic_texts_alone_count_in_large_tables(spark):
    # The insults are made up for the test.
    common = prose(0, 300).split()

    def text(i):
        insult = [] if i % 10 else ["drabbix"] * 3 if i % 500 == 0 else ["glurk"] * 3
        words = random.Random(i).choices(common, k=20)
        return " ".join(words[:10] + insult + words[10:])

    docs = documents(spark, [text(i) for i in range(4000)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(4000)], "doc_id long, toxic int")
    _, found = fit_toxicity(docs, labels).passages(pa.array([text(10), text(500), text(1)]))
    assert found["text"].tolist() == [0, 1]
