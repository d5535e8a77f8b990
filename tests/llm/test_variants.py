import random
import re
from collections import Counter

import pytest

from fleetlens.llm.variants import count_words, spelling_variants
from tests.llm.rows import ODD_TEXTS, documents


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(words):
    """Compare every word with every other."""
    forms, out = {}, set()
    for word, n in words.items():
        others = sorted((-words[x], x) for x in words if near(word, x))
        best = others[0] if others and -others[0][0] >= 5 * n else (None, None)
        forms[word] = best[1]
        out.add((word, best[1], n, len(others), best[0] and -best[0]))
    result = set()
    for word, form, n, count, form_n in out:
        root = word
        while forms[root]:
            root = forms[root]
        result.add((word, form, root, n, count, form_n))
    return result


def test_counts_whole_runs_of_letters(spark):
    texts = [*ODD_TEXTS, "Strasse STRASSE straße9strasse", "ÉCOLES écoles Écoles", "İstanbul straSse"] * 2
    want = Counter()
    for text in texts:
        want.update("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
                    for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    want = {(word, n) for word, n in want.items() if len(word) >= 6 and n >= 4}
    assert {tuple(row) for row in count_words(documents(spark, texts), least_count=4).collect()} == want
    assert ("strasse", 8) in want


@pytest.mark.parametrize("held", [1 << 22, 40])
def test_equals_comparing_all_words(spark, held):
    rng = random.Random(8)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(6, 9))): rng.choice([5, 6, 30, 31, 200, 1000, 9000])
             for _ in range(700)}
    words |= {"": 7, "a": 5, "ab": 50, "q" * 3000: 5, "q" * 3001: 99}
    df = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long").repartition(3)
    got = [tuple(row) for row in spelling_variants(df, held_blocks=held).collect()]
    del words[""]
    assert len(got) == len(words)
    assert set(got) == plain(words)


def test_an_empty_vocabulary(spark):
    assert spelling_variants(count_words(documents(spark, [None, "a b"]))).count() == 0
