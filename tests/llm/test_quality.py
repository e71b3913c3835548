import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from mulewatch.llm import jobs
from mulewatch.llm.quality import BITS, fit, fit_quality, score_quality

DOCS = "doc_id long, text string"


def _auc(rows):
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def test_held_out_quality_split_and_threshold(spark, sf001):
    scored = jobs.quality_scores(spark, sf001)
    assert dict(scored.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    rows = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert 0.1 < len(held) / len(rows) < 0.3 and _auc(held) > 0.95


def test_held_out_labels_are_not_learnt(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    turned = labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    one, two = (fit_quality(docs, t.where(~held)) for t in (labels, turned))
    assert (one.weights == two.weights).all() and one.offset == two.offset


@pytest.mark.parametrize(("labels", "want"), [([], 0.5), ([(1, 0), (2, 0)], 0.001), ([(1, 1), (2, None)], 0.999)])
def test_missing_labels_give_one_score(spark, labels, want):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "")], DOCS)
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs, model).collect()] == pytest.approx([want] * 3)
    assert score_quality(docs.limit(0), model).count() == 0


def test_odd_rows_and_clashing_columns(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["good", "fine", "text"] if i % 2 else ["spam", "buy", "now"], k=8)), i % 2)
            for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, 1), (501, "good " * 100_000, 1), (1, rows[1][1], 1)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    found = scored.collect()
    assert scored.columns == ["doc_id", "text", "score"] and len(found) == 203
    by_text = {r.text: r.score for r in found}
    assert min(by_text[t] for _, t, q in rows if q) > max(by_text[t] for _, t, q in rows if not q)


def test_fit_takes_less_memory_than_its_rows():
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(1 << BITS, 20_000, replace=False)).astype(np.int32) for _ in range(300)]
    tracemalloc.start()
    fit(rows, np.arange(300) % 2, passes=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(r.nbytes for r in rows)
