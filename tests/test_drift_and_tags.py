import pytest

from mulewatch import jobs
from mulewatch.plans.drift import FEATURE_DRIFT_SQL, feature_drift
from mulewatch.plans.labels import MONTHLY_BY_TAG_SQL, tag_transactions
from tests.oracle import assert_matches_sql

CASES = [("feature_drift_report", FEATURE_DRIFT_SQL, ["feature"]), ("labelled_transactions", MONTHLY_BY_TAG_SQL, ["tag", "ym"])]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql, key, request):
    d = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, d), d, sql, key)


def _drift(spark, rows, base, new):
    features = spark.createDataFrame(rows, "account_id string, x double, y int")
    sides = [spark.createDataFrame([(a,) for a in side], "account_id string") for side in (base, new)]
    return {r.feature: (r.n_base, r.n_new, r.psi) for r in feature_drift(features, *sides).collect()}


def test_equal_sides_don_t_drift_and_ties_nulls_and_empty_sides_are_defined(spark):
    rows = [(f"a{i}", float(i % 7), None) for i in range(40)] + [(f"b{i}", float(i % 7), None) for i in range(40)]
    one, two = [r[0] for r in rows[:40]], [r[0] for r in rows[40:]]
    assert _drift(spark, rows, one, two) == {"x": (40, 40, 0.0), "y": (40, 40, 0.0)}
    moved = [(a, x + 3 if a[0] == "b" else float("nan") if x == 6 else x, 1 if a[0] == "b" else y) for a, x, y in rows]
    found = _drift(spark, moved, one, two)
    assert found["x"][2] > 0.25 and found["y"][2] > 0.25
    assert _drift(spark, rows, one, ["nobody"])["x"][:2] == (40, 0)
    assert _drift(spark, rows, [], []) == {"x": (0, 0, 0.0), "y": (0, 0, 0.0)}


def test_every_transaction_keeps_its_row(spark, odd):
    parsed = jobs.parsed_rows(spark, odd)
    tagged = tag_transactions(parsed, spark.read.parquet(f"{odd}/train_labels.parquet"))
    assert tagged.drop("tag").exceptAll(parsed.select(tagged.drop("tag").columns)).isEmpty() and tagged.count() == parsed.count()
