import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from mulewatch import jobs
from mulewatch.plans import cases

START = 1_700_000_000
WINDOWS = "account_id string, is_mule double, suspicious_start string, suspicious_end string, rule string"


def _iso(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def test_case_files_equal_a_plain_count(spark):
    rng = random.Random(5)
    windows = [(f"A{i}", round(0.4 + i % 3 / 10, 4), _iso(START + 20), _iso(START + 60 + i), "middle") for i in range(7)]
    windows += [("quiet", 0.9, _iso(START), _iso(START + 5), "dormant"), ("A9", 0.1, "", "", "gate")]
    rows = [(f"A{rng.randrange(10)}", START + rng.randrange(90), rng.choice([None, 10.0, 20.0, 35.0]), rng.choice(["C", "D", None]),
             rng.choice([None, "M", "P", "Q", "R", "S"])) for _ in range(400)]
    rows += rows[:50]
    parsed = spark.createDataFrame(rows, "account_id string, ts_epoch long, abs_amt double, txn_type string, counterparty_id string")
    parsed = parsed.withColumn("ts", F.timestamp_seconds("ts_epoch"))
    labels = spark.createDataFrame([("M", 1), ("P", 0)], "account_id string, is_mule int")
    found = cases.open_cases(spark.createDataFrame(windows, WINDOWS))
    got = {r.account_id: r for r in cases.case_files(found, cases.case_transactions(found, parsed), labels).collect()}

    ranked = sorted((w for w in windows if w[2]), key=lambda w: (-w[1], w[0]))
    assert [got[w[0]].case_rank for w in ranked] == list(range(1, 9)) and len(got) == 8
    for account, _, start, end, _ in ranked:
        mine = {r for r in rows if r[0] == account}
        inside = [r for r in mine if start <= _iso(r[1]) <= end]
        known = {r[4] for r in mine if _iso(r[1]) < start}
        parties = {r[4] for r in inside if r[4]}
        sums = {p: sum(r[2] or 0 for r in inside if r[4] == p) for p in parties}
        want = (len(inside), *(sum(r[2] or 0 for r in inside if r[3] == kind) for kind in "CD"), len(parties),
                len(parties - known), sums.get("M", 0), min(parties, key=lambda p: (-sums[p], p), default=None))
        assert tuple(got[account])[6:] == want


def test_cases_of_given_tables_have_one_row_each(spark, sf0001):
    found = jobs.case_files(spark, sf0001).collect()
    flagged = jobs.assign_windows(spark, sf0001).where("suspicious_start != ''").count()
    assert sorted(r.case_rank for r in found) == list(range(1, flagged + 1)) and flagged > 0
