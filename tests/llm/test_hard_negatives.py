import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mulewatch.llm import hard_negatives
from mulewatch.llm.hard_negatives import mine_hard_negatives, multiply

SCHEMA = "vec_id long, embedding array<float>, label int"


def _brute_force(rows, is_anchor, positives, negatives, low=80, high=100):
    ok = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], l) for i, v, l in rows
          if l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, v, l in ok:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in ok if j != i)
        for s, j, _ in [x for x in scored if x[2] == l][:positives]:
            fit = [(t, k) for t, k, m in scored if m != l and low * -s <= 100 * -t <= high * -s][:negatives]
            out += [(i, j, r, k, -s, -t) for r, (t, k) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 33, 129), (100, 200, 50), (0, 64, 64)])
def test_product_is_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-1 << 27, 1 << 27, (m, k)), rng.integers(-1 << 27, 1 << 27, (k, n))
    assert (multiply(a, b) == a @ b).all()


def test_equals_brute_force_with_ties_and_bad_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.25, 0.5, -0.25]) for _ in range(rng.choice([3, 4]))], rng.randrange(3))
            for i in range(300)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.25], i % 2) for i in range(60)]
    rows += [(2000, None, 1), (2010, [0.5, None, 0.5, 0.5], 1), (2020, [0.5] * 4, None), (2030, [], 1),
             (2040, [float("nan")] * 4, 1), (2050, [float("inf"), 0.0, 0.0, 0.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("rank", F.lit(9)).withColumn("id", F.lit("x"))
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, lambda i: i % 10 == 0, 4, 3)


def test_no_rows_no_anchors_and_large_components(spark):
    table = spark.createDataFrame([(1, [0.5], 0), (2, [0.5], 0), (3, [0.5], 1)], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 2
    with pytest.raises(ValueError):
        hard_negatives.to_matrix(pa.array([[1e30]]), 256)


def test_repeated_rows_keep_their_places(spark):
    table = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 0), (2, [1.0], 0), (3, [1.0], 1), (3, [1.0], 1)], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") == 1)
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in found.collect()) == [(2, 1, 3), (2, 1, 3), (2, 2, 3), (2, 2, 3)]
