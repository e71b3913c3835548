import pytest

from mulewatch import jobs
from mulewatch.plans import txn_features as txf
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.txn_amount_stats, txf.TXN_AMOUNT_STATS_SQL, ["account_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_matches_sql(job(spark, odd), odd, sql, key)
