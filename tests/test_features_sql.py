"""Feature jobs against DuckDB statements of the same rules, on rows with nulls and repeats."""

import pytest

from mulewatch import jobs
from mulewatch.plans import txn_features as txf
from tests.oracle import assert_matches_sql

A = ["account_id"]


def test_feature_table_aggregates_match_sql(spark, odd):
    parts = [txf.TXN_AMOUNT_STATS_SQL, txf.TXN_PATTERN_COUNTS_SQL, txf.BALANCE_STATS_SQL,
             txf.COUNTERPARTY_SPLIT_SQL, txf.ACTIVITY_DAYS_MCC_SPREAD_SQL]
    sql = f"select * from ({parts[0]}) p0 " + " ".join(
        f"left join ({p}) p{i} using (account_id)" for i, p in enumerate(parts[1:], start=1))
    cols = (txf.AMOUNT_COLUMNS + txf.PATTERN_COLUMNS[1:] + txf.BALANCE_COLUMNS[1:] + txf.COUNTERPARTY_COLUMNS[1:]
            + txf.ACTIVITY_COLUMNS[1:])
    got = jobs.txn_feature_table(spark, odd).select(*cols)
    assert_matches_sql(got, odd, f"select {', '.join(cols)} from ({sql}) j", A)
