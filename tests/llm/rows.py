"""Small document tables for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, id string, pos int, label int"


def documents(spark, texts, ids=None, **columns):
    """A table of ``texts`` with extra columns whose names clash with those operators use inside."""
    rows = []
    for i, text in enumerate(texts):
        own = {name: values[i] for name, values in columns.items()}
        rows.append((ids[i] if ids else i, text, own.get("lang"), own.get("source"), len(text or ""), 7, "x", None, 1))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
                    for _ in range(words))


# Null, empty, white only, repeated, odd white space, other scripts, a tokenizer's special token, a very long text.
ODD_TEXTS = [None, "", " ", "\t\n", "a  b", "a\tb", "a b", " a b ", "a b", "É été", "don't stop", "中文 字", "x y",
             "<|endoftext|> 12", "😀 ok", prose(1, 30_000), prose(1, 30_000), prose(2, 5)]
