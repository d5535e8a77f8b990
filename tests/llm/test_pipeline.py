"""The stages from raw documents to packed sequences, each on a small made-up collection."""

from collections import Counter, defaultdict

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean prose from two sources, copies, near copies and toxic texts, with labels for most."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(prose(i, 120), "web" if i % 4 else "books") for i in range(400)]
    insults = "vile rotten scum filthy worthless idiot".split()
    toxic = [(" ".join(f"{word} {insults[(i + j) % 6]}" for j, word in enumerate(prose(9000 + i, 60).split())), "web")
             for i in range(60)]
    copies = [texts[i] for i in range(10)]
    near = [(texts[i][0] + " one more line", "web") for i in range(20, 30)]
    rows = [(i, text, "en", source, len(text)) for i, (text, source) in enumerate(texts + toxic + copies + near)]
    rows += [(1000, None, None, None, None), (1001, "", "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    labels = [(i, 1, int(400 <= i < 460)) for i in range(470) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, after = {r.doc_id for r in docs.collect()}, {}
    for name, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        after[name] = ids - (ids := {r.doc_id for r in docs.collect()})
    assert after["toxicity"] == set(range(400, 460))
    assert after["exact duplicates"] == set(range(460, 470)) | {1001}
    assert len(after["near duplicates"]) == 10 and after["near duplicates"] <= {*range(20, 30), *range(470, 480)}
    assert after["mixing"] == set()


def test_sequences_hold_all_tokens_in_the_order_of_the_mixture(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    tokens, whole = Counter(), {}
    for r in pieces:
        tokens[r.doc_id] += r.length
        whole[r.doc_id] = r.doc_tokens
    assert tokens == whole and len(whole) == 401
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sequences = defaultdict(Counter)
    for r in pieces:
        sequences[r.sequence_id][sources[r.doc_id]] += r.length
    assert sum(map(len, sequences.values())) > len(sequences)  # both sources meet in many sequences
