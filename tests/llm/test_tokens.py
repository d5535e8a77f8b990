import os
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import packing
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.token_files import from_bytes, read_token_files, to_bytes, write_token_files
from fleetlens.llm.tokenizer import encoder
from tests.llm.rows import ODD_TEXTS, documents, prose

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name):
    return Tokenizer.from_file(path(name))


def plain(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(), st.text("ab 1'ts.\n\té́ ’中")), max_size=5))
def test_pieces_give_the_tokenizers_ids(name, texts):
    ids, counts = encoder(path(name)).encode(pa.array(texts, pa.string()))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts))[:-1]] == [plain(name, t) for t in texts]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_byte_coding_round_trip(values):
    control, data = to_bytes(np.array(values, np.uint32))
    assert from_bytes(control, data, len(values)).tolist() == values


def test_files_keep_all_ids_in_order(spark, tmp_path):
    texts = ODD_TEXTS + [prose(i, 50) for i in range(40)]
    ids = [1000 - i for i in range(len(texts))]
    out = str(tmp_path / "tokens")
    write_token_files(documents(spark, texts, ids), out, path(FILES[0]), block_tokens=300)
    start = 0
    for row in read_token_files(spark, out).orderBy("doc_id").collect():
        want = [*plain(FILES[0], texts[1000 - row.doc_id]), 2]
        assert (row.start, row.n_tokens) == (start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)
    write_token_files(documents(spark, ["a"]).limit(0), out + "0", path(FILES[0]))
    assert read_token_files(spark, out + "0").count() == 0


def test_packing_loses_nothing_and_needs_no_padding(spark):
    texts = ODD_TEXTS + [prose(i, 1 + i * 37 % 900) for i in range(120)]
    docs = documents(spark, texts)
    rows = pack_documents(docs, path(FILES[1]), largest=1024, step_tokens=4096).collect()
    pieces, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        steps[r.step_id].add((r.window, r.sequence_id))
    assert sorted(pieces) == list(range(len(texts)))
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        want = [*plain(FILES[1], text), 2]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(want)}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert sum(r.length for r in own) == own[0].window <= 1024
        assert own[0].window & (own[0].window - 1) == 0
    for own in steps.values():
        assert len({w for w, _ in own}) == 1
        assert sum(w for w, _ in own) <= 4096
    assert pack_documents(docs.limit(0), path(FILES[1])).agg(F.count("*")).first()[0] == 0


def test_packing_encodes_little_text_at_once(spark, monkeypatch):
    class OneIdPerByte:
        def encode(self, texts):
            sizes = pc.binary_length(texts).to_numpy()
            assert sizes.sum() <= 1 << 20
            return np.ones(sizes.sum(), np.uint32), sizes

    monkeypatch.setattr(packing, "encoder", lambda path: OneIdPerByte())
    docs = spark.range(300, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10_000).alias("text"))
    assert packing.pack_documents(docs, "").agg(F.sum("length")).first()[0] == 300 * 10_001
