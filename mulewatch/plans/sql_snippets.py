"""DuckDB SQL that restates what the jobs return, used by the test suite.

Each statement runs over views named after the input tables. The parsing
steps shared by most statements are kept here as text fragments.
"""

# Typed transactions: strict yyyy-MM-dd HH:mm:ss after the first T/space split,
# cut to 19 characters; NaN amounts become null.
PARSED_SQL = r"""
select transaction_id, account_id, ts, cast(epoch(ts) as bigint) as ts_epoch, mcc_code, channel,
       amt as amount, abs(amt) as abs_amt, txn_type, counterparty_id
from (
  select t.*,
    case when regexp_full_match(substr(regexp_replace(transaction_timestamp, '[T ]', ' '), 1, 19),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         then try_strptime(substr(regexp_replace(transaction_timestamp, '[T ]', ' '), 1, 19),
                           '%Y-%m-%d %H:%M:%S') end as ts,
    case when isnan(amount) then null else amount end as amt
  from transactions t
) where ts is not null
"""

# Parsed transactions left-joined to the side table.
ENRICHED_SQL = rf"""
select p.*,
  case when isnan(a.balance_after_transaction) then null else a.balance_after_transaction end
    as balance_after_transaction,
  a.transaction_sub_type,
  case when isnan(a.latitude) then null else a.latitude end as latitude,
  case when isnan(a.longitude) then null else a.longitude end as longitude
from ({PARSED_SQL}) p left join transactions_additional a on p.transaction_id = a.transaction_id
"""

# A date column's first 10 characters read strictly as yyyy-MM-dd (as a timestamp).
def day_sql(expr: str) -> str:
    return (f"case when regexp_full_match(substr({expr}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"then cast(try_strptime(substr({expr}, 1, 10), '%Y-%m-%d') as timestamp) end")
