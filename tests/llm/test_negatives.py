import math
import random

import pytest

from fleetlens.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id int, width int, shard int"


def plain(rows, anchors):
    """Every score of every anchor, sorted in full."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = set()
    for a in anchors:
        vector, label = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (v, _) in whole.items()
                        if i != a and len(v) == len(vector))
        positives = [(-s, i) for s, i in scores if whole[i][1] == label][:5]
        for p, i in positives:
            close = [(-s, j) for s, j in scores if whole[j][1] != label and 80 * p <= -100 * s <= 100 * p][:5]
            out |= {(a, i, rank, j, p, s) for rank, (s, j) in enumerate(close, 1)}
    return out


@pytest.mark.parametrize(("cells", "anchors"), [(1 << 20, 10_000), (900, 7)])
def test_equals_a_full_ranking(spark, cells, anchors):
    rng = random.Random(3)
    # Few different components give ties; two lengths never meet.
    good = [(i, [rng.choice([-0.5, -0.25, 0.0, 0.3, 0.5]) for _ in range(5 if i % 9 == 4 else 12)], rng.randint(0, 3))
            for i in range(500)]
    odd = [(1000, None, 1), (1010, [], 1), (1020, [float("nan")] * 12, 1), (1030, [None] * 12, 1), (1040, [1.0] * 12, None),
           (1050, [float("inf")] * 12, 1), (None, [1.0] * 12, 1)]
    rows = [(*row, 1, 2, 3) for row in good + odd + good[:40]]  # some rows are stored twice
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives(df, df.where("vec_id % 10 = 0"), block_cells=cells, block_anchors=anchors)
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(good, range(0, 500, 10))


def test_without_rows(spark):
    df = spark.createDataFrame([(0, [0.5, 0.5], 1, 0, 0, 0)], SCHEMA)
    assert hard_negatives(df, df).count() == 0
    assert hard_negatives(df.limit(0), df.limit(0)).count() == 0
