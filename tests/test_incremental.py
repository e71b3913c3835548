"""Incremental feature refresh: equals a full recompute, leaves untouched accounts alone, reruns are no-ops."""

import pandas as pd

from mulewatch.plans.incremental import FEATURE_COLUMNS, account_features, refresh_account_features
from mulewatch.sources.merge import current

TX = "transaction_id string, account_id string, transaction_timestamp string, mcc_code string, " \
     "channel string, amount double, txn_type string, counterparty_id string"
SIDE = "transaction_id string, balance_after_transaction double, transaction_sub_type string, " \
       "latitude double, longitude double"


def _frame(df):
    return df.toPandas().sort_values("account_id", na_position="first").reset_index(drop=True)


def test_refresh_matches_full_recompute(spark, tmp_path):
    # Made-up transactions: account a only in the first file, b in both, c new, a null account in both.
    first = spark.createDataFrame([
        ("t1", "a", "2024-01-01 10:00:00", "5411", "UPI", 100.0, "C", "x"),
        ("t2", "a", "2024-01-02 10:00:00", "5411", "UPI", -40.0, "D", "y"),
        ("t3", "b", "2024-01-03 10:00:00", None, "ATM", 500.0, "D", None),
        ("t4", None, "2024-01-03 11:00:00", None, "ATM", 7.0, "C", "z"),
        ("t5", "b", "not a time", None, "ATM", 9.0, "C", "z"),
    ], TX)
    second = spark.createDataFrame([
        ("t6", "b", "2024-02-01 09:00:00", "6011", "NEFT", 250.0, "C", "a"),
        ("t7", "c", "2024-02-02 09:00:00", "6011", "NEFT", float("nan"), "C", "a"),
        ("t8", None, "2024-02-03 09:00:00", None, "ATM", 3.0, "D", "z"),
        ("t6", "b", "2024-02-01 09:00:00", "6011", "NEFT", 250.0, "C", "a"),
    ], TX)
    side1 = spark.createDataFrame([("t1", 10.0, "normal", None, None), ("t3", None, "cash", 1.0, 2.0)], SIDE)
    # The second side file repeats t3 (an older transaction of b) and has an orphan row.
    side2 = spark.createDataFrame([("t3", 5.0, "cash", None, None), ("t9", 1.0, None, None, None)], SIDE)
    table = str(tmp_path / "features")
    tx_files = [("tx-1", first), ("tx-2", second)]
    side_files = [("side-1", side1), ("side-2", side2)]

    before = _frame(refresh_account_features(spark, table, tx_files[:1], side_files[:1]))
    after = _frame(refresh_account_features(spark, table, tx_files, side_files))
    full = _frame(account_features(first.unionByName(second), side1.unionByName(side2)))
    assert list(after.columns) == FEATURE_COLUMNS
    pd.testing.assert_frame_equal(after, full, check_dtype=False)
    # a had no new rows: its row is carried over as it was.
    pd.testing.assert_frame_equal(before[before.account_id == "a"].reset_index(drop=True),
                                  after[after.account_id == "a"].reset_index(drop=True), check_dtype=False)
    # b: one new transaction counted twice (repeated row) and t3 now has two side rows.
    b = after[after.account_id == "b"].iloc[0]
    assert b["txn_count"] == 4
    assert after.account_id.isna().sum() == 1

    _, processed, folder = current(spark, table)
    again = _frame(refresh_account_features(spark, table, tx_files, side_files))
    assert current(spark, table)[2] == folder
    assert sorted(processed) == ["side-1", "side-2", "tx-1", "tx-2"]
    pd.testing.assert_frame_equal(again, after, check_dtype=False)


def test_side_rows_are_attached_once(spark):
    rows = spark.createDataFrame([("t1", "a", "2024-01-01 10:00:00", None, "ATM", 5.0, "C", "x")], TX)
    side = spark.createDataFrame([("t1", 1.0, None, None, None), ("t1", 2.0, None, None, None)], SIDE)
    found = account_features(rows, side)
    assert "transaction_id" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert (found.first().txn_count, found.first().n_unique_cp) == (2, 1)
