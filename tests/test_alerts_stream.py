import os
import random

import pandas as pd
import pytest

from mulewatch import jobs
from mulewatch.sources.runs import Runs
from mulewatch.sources.tables import SCHEMAS
from mulewatch.streaming.accounts import run_to_end
from mulewatch.streaming.alerts import current_alerts, reactivation_stream

DAY = 86_400


def _expected(parts):
    """Silences of more than 90 days over the last landed readable row of each id, in plain pandas."""
    rows = pd.concat(parts, ignore_index=True)
    time = rows.transaction_timestamp.fillna("").str.replace("T", " ", n=1).str[:19]
    rows = rows.assign(ts=pd.to_datetime(time, format="%Y-%m-%d %H:%M:%S", errors="coerce"))
    rows = rows[rows.ts.notna()].drop_duplicates("transaction_id", keep="last")
    rows = rows.assign(t=rows.ts.astype("datetime64[s]").astype("int64"))
    found = {}
    for account, mine in rows.groupby("account_id"):
        times = sorted(set(mine.t))
        for a, b in zip(times, times[1:]):
            if b - a > 90 * DAY:
                moved = mine.amount[(mine.t >= b) & (mine.t <= b + DAY)].abs().sum()
                found[account, b] = (a, (b - a) / DAY, round(moved, 4))
    return found


def _got(alerts):
    return {(r.account_id, r.woke_at): (r.silent_since, r.gap_days, round(r.moved_24h, 4)) for r in alerts.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_batch_result_and_rerun_changes_nothing(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = _expected([pd.read_parquet(f"{d}/transactions{x}.parquet") for x in ("", "_landing_2", "_landing_3")])
    assert len(want) > 20
    for _ in range(2):
        assert _got(jobs.reactivation_alerts_stream(spark, d)) == want


def test_any_grouping_and_a_restart_give_the_same_alerts(spark, tmp_path):
    rng, names = random.Random(4), SCHEMAS["transactions"].replace(" string", "").replace(" double", "").split(", ")
    parts, source = [], tmp_path / "landed"
    source.mkdir()
    for i in range(5):
        rows = [(f"T{rng.randrange(60)}", f"A{rng.randrange(4)}", str(pd.Timestamp("2024-01-01") + pd.Timedelta(
            days=rng.choice([0, 100, 101, 230, 400]), hours=rng.randrange(30))) if rng.random() < 0.9 else "bad",
            "5411", "UPC", float(rng.randrange(9)), "C", None) for _ in range(14)]
        parts.append(pd.DataFrame(rows, columns=names))
    states = []
    for size in (1, 5):
        states.append(str(tmp_path / f"state-{size}"))
        for i, part in enumerate(parts):
            path = source / f"part-{i}.parquet"
            if not path.exists():
                part.to_parquet(path)
            if size == 1 and i in (1, 4):  # stopped after two files, then started again
                run_to_end(reactivation_stream(spark, str(source), states[0], str(tmp_path / "checkpoint-1"), 1))
        if size == 5:
            run_to_end(reactivation_stream(spark, str(source), states[1], str(tmp_path / "checkpoint-5"), 5))
    want = _expected(parts)
    assert want and _got(current_alerts(spark, states[0])) == _got(current_alerts(spark, states[1])) == want
    runs = Runs(spark, states[0])
    assert len(runs.paths) == 5 and len(Runs(spark, states[1]).paths) == 1
    changes = [spark.read.parquet(f"{p}/alerts").selectExpr("sum(size(raised))", "sum(size(withdrawn))").first() for p in runs.paths]
    assert sum(r[0] for r in changes) - sum(r[1] for r in changes) == len(want) and any(r[1] for r in changes)
