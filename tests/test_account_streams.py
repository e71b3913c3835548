import os

import pytest

from mulewatch.sources.runs import Runs
from mulewatch.sources.tables import SCHEMAS
from mulewatch.streaming.accounts import counters_stream, dormancy_stream, read_current, run_to_end
from mulewatch.streaming.alerts import reactivation_stream

DAYS = [1, 2, 9, 4, 12]


@pytest.fixture
def landed(spark, tmp_path):
    """Five transaction files of one account, made up for the test."""
    for i, day in enumerate(DAYS):
        rows = [(f"T{i}", "A", f"2024-01-{day:02d} 00:00:00", "5411", "UPC", 2.0, "C", "B")]
        spark.createDataFrame(rows, SCHEMAS["transactions"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
    return str(tmp_path / "landed")


def test_counters_take_waiting_files_together(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    run_to_end(counters_stream(spark, landed, out, str(tmp_path / "checkpoint")))
    assert os.listdir(out) == ["epoch-00000000"]
    now = read_current(spark, out).first()
    assert (now.txn_count, now.total_credit_amt) == (5, 10.0)


def test_dormancy_takes_waiting_files_together(spark, landed, tmp_path):
    out, history = str(tmp_path / "out"), str(tmp_path / "history")
    run_to_end(dormancy_stream(spark, landed, out, history, str(tmp_path / "checkpoint")))
    assert os.listdir(out) == os.listdir(history) == ["epoch-00000000"]
    assert read_current(spark, out).first().max_gap_days == 5


def test_alerts_take_waiting_files_together(spark, landed, tmp_path):
    state = str(tmp_path / "state")
    run_to_end(reactivation_stream(spark, landed, state, str(tmp_path / "checkpoint")))
    runs = Runs(spark, state)
    assert len(runs.paths) == 1 and runs.current("rows", "transaction_id").count() == 5
