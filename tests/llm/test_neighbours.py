import math
import random

import pytest

from fleetlens.llm import neighbours
from fleetlens.llm.neighbours import nearest


def plain(rows, queries, count):
    out = set()
    for q, wanted in queries:
        near = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(v, wanted, strict=True))), i)
                      for i, v in rows if i != q)[:count]
        out |= {(q, rank, i, round(d, 9)) for rank, (d, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize(("rows", "shard", "block"), [(700, 10_000, 20_000), (700, 90, 3), (5, 2, 1)])
def test_equals_a_full_search(spark, rows, shard, block):
    rng = random.Random(rows)
    # Small whole numbers give many ties and repeated vectors.
    good = [(i, [float(rng.randint(-2, 2)) for _ in range(5)] + [1.0]) for i in range(rows)]
    odd = [(-1, None), (-2, []), (-3, [0.0] * 6), (-4, [1.0, None] * 3), (-5, [float("nan")] * 6),
           (-6, [float("inf")] * 6), (None, [1.0] * 6)]
    short = [(-10, [1.0]), (-11, [3.0]), (-12, [2.5])]  # near each other only
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in good + odd + short], "vec_id long, embedding array<float>, id int, shard int")
    found = nearest(df, df.where("vec_id % 10 = 0"), 4, shard_rows=shard, query_rows=block)
    got = {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in found.collect()}
    assert got == plain(good, [x for x in good if x[0] % 10 == 0], 4) | plain(short, short[:1], 4)


def test_far_cells_are_not_visited(spark, monkeypatch):
    visits, route = [], neighbours._other_cells

    def watched(*args):
        visits.append(route(*args))
        return visits[-1]
    monkeypatch.setattr(neighbours, "_other_cells", watched)
    rng = random.Random(2)
    centres = [[rng.uniform(-100, 100) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 1) for x in centres[i % 8]]) for i in range(4000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [x for x in rows if x[0] % 50 == 0]
    found = neighbours.nearest(df, df.where("vec_id % 50 = 0"), 5, shard_rows=100)
    assert {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in found.collect()} == plain(rows, asked, 5)
    cells = 41
    assert visits[0].count() < 0.4 * len(asked) * cells


def test_relaxed_search_finds_most(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = df.where("vec_id % 100 = 0")
    exact = {(r.query_id, r.vec_id) for r in nearest(df, queries).collect()}
    relaxed = {(r.query_id, r.vec_id) for r in nearest(df, queries, relaxation=1.3).collect()}
    assert len(exact & relaxed) >= 0.9 * len(exact)
    assert nearest(df.limit(0), queries.limit(0)).count() == nearest(df, queries.limit(0)).count() == 0
