import random

import pytest
from pyspark.sql import functions as F

from mulewatch import jobs
from mulewatch.operators.ordered import time_slice
from mulewatch.plans.money_trail import MULE_MONEY_TRAIL_SQL, mule_money_trail
from mulewatch.plans.panel import POINT_IN_TIME_PANEL_SQL, point_in_time_panel
from tests.oracle import assert_matches_sql

LABELS = "account_id string, is_mule int, mule_flag_date string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_panel_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_matches_sql(jobs.point_in_time_panel(spark, d), d, POINT_IN_TIME_PANEL_SQL, ["account_id", "snapshot"])


def _parsed(spark, rows):
    """Typed rows from (account, seconds, type, counterparty)."""
    rows = spark.createDataFrame(rows, "account_id string, ts_epoch long, txn_type string, counterparty_id string")
    return rows.withColumn("ts", F.timestamp_seconds("ts_epoch")).withColumn("abs_amt", F.lit(2.0))


def test_later_transactions_change_no_snapshot(spark):
    rng, day = random.Random(2), 86_400
    start = 1_600_000_000 // day * day
    rows = [(f"A{rng.randrange(5)}", start + rng.randrange(0, 400) * day + rng.choice([0, 5]), rng.choice("CD"), None)
            for _ in range(200)]
    cut = start + 250 * day
    labels = spark.createDataFrame([("A1", 1, "2021-01-01 00:00:00"), ("A2", 1, "soon"), ("A3", 0, None)], LABELS)
    whole, early = (point_in_time_panel(_parsed(spark, part), labels)
                    .where(F.unix_timestamp(F.col("snapshot").cast("timestamp")) <= cut).collect()
                    for part in (rows, [r for r in rows if r[1] < cut]))
    assert sorted(map(str, whole)) == sorted(map(str, early)) and len(whole) > 20
    flags = {(r.account_id, str(r.snapshot)): (r.flagged_before, r.flagged_next_90d) for r in whole}
    assert flags["A1", "2020-12-01"] == (0, 1) and flags["A1", "2021-01-01"] == (0, 1) and flags["A1", "2021-02-01"] == (1, 0)
    assert flags["A2", "2021-02-01"] == flags["A4", "2021-02-01"] == (None, None) and flags["A3", "2021-02-01"] == (0, 0)


def _search(rows, mules):
    moves = {(c, a, t) if k == "C" else (a, c, t) for a, t, k, c in rows if c and a != c}
    front, seen, found, hops = {m for m in moves if m[0] in mules}, set(), {}, 1
    while front:
        for _, to, t in sorted(front, key=lambda m: m[2]):
            found.setdefault(to, (hops, t))
        seen |= front
        front = {m for m in moves - seen if any(f[1] == m[0] and 0 <= m[2] - f[2] <= 86_400 for f in front)}
        hops += 1
    return found


@pytest.mark.parametrize("seed", range(4))
def test_trail_equals_search_with_cycles_and_equal_times(spark, seed):
    rng = random.Random(seed)
    names = [f"N{i}" for i in range(60)]
    rows = [(rng.choice(names), rng.randrange(0, 40) * 21_600, rng.choice("CD"), rng.choice(names + [None]))
            for _ in range(500)]
    labels = spark.createDataFrame([("N0", 1, None), ("N1", 1, None), ("N2", 0, None)], LABELS)
    found = mule_money_trail(_parsed(spark, rows + rows[:20]), labels).collect()
    want = _search(rows, {"N0", "N1"})
    assert {r.node: (r.hops, r.first_ts) for r in found} == want and max(h for h, _ in want.values()) > 2
    assert all(r.label == {"N0": 1, "N1": 1, "N2": 0}.get(r.node, -1) for r in found)


def test_trail_matches_sql(spark, sf0001):
    assert_matches_sql(jobs.mule_money_trail(spark, sf0001), sf0001, MULE_MONEY_TRAIL_SQL, ["node"])


def test_no_mules_no_trail(spark):
    labels = spark.createDataFrame([("N2", 0, None)], LABELS)
    assert mule_money_trail(_parsed(spark, [("N1", 5, "C", "N2")]), labels).count() == 0


def test_an_account_has_few_time_slices(spark):
    days = spark.range(365).select((F.col("id") * 86_400).alias("t"))
    assert days.select(time_slice()(F.col("t"))).distinct().count() <= 5
