import hashlib
import re
from collections import defaultdict

import pytest

from fleetlens.llm.exact import drop_exact_duplicates, exact_duplicates
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[plain(text)].append(doc_id)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize(("block_bytes", "code_bits"), [(1 << 16, 64), (7, 64), (7, 2), (1 << 16, 1)])
def test_groups_equal_texts(spark, block_bytes, code_bits):
    texts = ODD_TEXTS[:15] + [prose(1, 40), prose(1, 40), prose(1, 41), prose(3, 40), "ababababab", "abababab"]
    found = exact_duplicates(documents(spark, texts), block_bytes=block_bytes, code_bits=code_bits)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(texts)
    assert set(rows) == expected(enumerate(texts))


def test_long_texts_that_differ_at_the_end(spark):
    long = prose(5, 50_000)
    rows = exact_duplicates(documents(spark, [long, long + "x", long, None])).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 0, 1: 1, 2: 0, 3: 3}


def test_one_row_stays_when_ids_repeat(spark):
    docs = documents(spark, ["a b", "a  b", "a b", "c", None, "d"], ids=[1, 1, 2, 1, None, None])
    found = exact_duplicates(docs)
    assert found.where("kept").count() == 4
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), plain(r.text)) for r in kept.collect()) == [
        ("1", "a b"), ("1", "c"), ("None", ""), ("None", "d")]


def test_drops_later_copies_and_takes_empty_tables(spark):
    docs = documents(spark, ["a", "b", "a", "a "])
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == [0, 1, 3]
    assert exact_duplicates(docs.limit(0)).count() == drop_exact_duplicates(docs.limit(0)).count() == 0
