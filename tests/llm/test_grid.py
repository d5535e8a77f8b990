import math
import random

import pytest

from fleetlens.llm.grid import linked_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id int, kind string, cell int, n int"


def plain(rows, least):
    """Compare everything with everything, then follow the links."""
    def cosine(a, b):
        return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))
    links = {i: [j for j, w, m in rows if i != j and label == m and len(v) == len(w) and cosine(v, w) >= least]
             for i, v, label in rows}
    out = set()
    for i in links:
        seen, waiting = {i}, [i]
        while waiting:
            new = set(links[waiting.pop()]) - seen
            seen |= new
            waiting += new
        out.add((i, len(links[i]), min(seen), i == min(seen)))
    return out


@pytest.mark.parametrize("cells", [1 << 17, 8])
def test_equals_comparing_all_pairs(spark, cells):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(40)]
    rows = []
    for i in range(900):
        centre = rng.choice(centres)
        noise = rng.choice([0.0, 0.02, 0.1, 0.3])
        rows.append((i, [(x + rng.gauss(0, noise)) * (1 + i % 3) for x in centre][:6 if i % 50 == 0 else 8], i % 2))
    rows += [(2000 + i, centres[0], 1) for i in range(300)]  # a large group of equal vectors
    alone = [(5000, None, 1), (5001, [], 1), (5002, [0.0] * 8, 1), (5003, [None] * 8, 1), (5004, [math.nan] * 8, 1),
             (5005, [math.inf] * 8, 1), (5006, centres[0], None), (5007, [1e200] + [0.0] * 7, 1)]
    df = spark.createDataFrame([(*row, 1, "x", 2, 3) for row in rows + alone], SCHEMA).repartition(4)
    got = [tuple(row) for row in linked_vectors(df, 0.98, block_cells=cells).collect()]
    assert len(got) == len(rows) + len(alone)
    assert set(got) == plain(rows, 0.98) | {(i, 0, i, True) for i, _, _ in alone}


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)]
    df = spark.createDataFrame([(*row, 1, "x", 2, 3) for row in rows], SCHEMA)
    got = sorted(map(tuple, linked_vectors(df).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 0, None, True)]
    assert linked_vectors(df.limit(0)).count() == 0
