"""Per-account transaction features.

The aggregates are grouped in lists of ``Column`` expressions so that each
contract-sized query runs its own ``groupBy`` while the whole feature job runs
them all in a single ``groupBy('account_id')`` (one shuffle, partial
aggregation before it). Non-algebraic pieces (exact medians, standard
deviation inside merchant codes) are computed by skew-safe operators and
joined back on the account key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulewatch.functions import clip, smoothed_ratio
from mulewatch.operators.ordered import exact_median_by, value_slice
from mulewatch.operators.relational import distinct_counts_by
from mulewatch.plans.sql_snippets import ENRICHED_SQL, PARSED_SQL

KEY = "account_id"

NEAR_LO, NEAR_HI = 45000.0, 50000.0
LARGE = 50000.0
# Amount multiples counted as round amounts.
ROUND_STEPS = (1000, 5000, 10000)
UPI_CHANNELS = ("UPC", "UPD")
# Accounts are many and mostly small: a few slices split a huge one, and more would be as many as the rows.
AMOUNT_SLICE = value_slice(4)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _sum0(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0.0))


def amount_aggregates() -> list[Column]:
    """Count, amount statistics, credit/debit totals, first/last time (median added apart)."""
    is_c = F.col("txn_type") == "C"
    is_d = F.col("txn_type") == "D"
    return [
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("abs_amt").alias("total_abs_amt"),
        F.avg("abs_amt").alias("mean_abs_amt"),
        F.stddev_samp("abs_amt").alias("std_abs_amt"),
        F.max("abs_amt").alias("max_abs_amt"),
        _sum0(F.when(is_c, F.col("amount"))).alias("total_credit_amt"),
        _count_if(is_c).alias("credit_count"),
        _sum0(F.when(is_d, F.col("abs_amt"))).alias("total_debit_amt"),
        _count_if(is_d).alias("debit_count"),
        F.min("ts_epoch").alias("first_ts"),
        F.max("ts_epoch").alias("last_ts"),
    ]


AMOUNT_COLUMNS = ["account_id", "txn_count", "total_abs_amt", "mean_abs_amt", "std_abs_amt", "max_abs_amt",
                  "median_abs_amt", "total_credit_amt", "credit_count", "total_debit_amt", "debit_count",
                  "first_ts", "last_ts"]


def pattern_aggregates() -> list[Column]:
    """Counts of structuring, round, night, UPI, cash, month-edge and large rows."""
    amt = F.col("abs_amt")
    hour = F.hour("ts")
    day = F.dayofmonth("ts")
    sub = F.lower(F.regexp_replace(F.col("transaction_sub_type"), r"^[ \t]+|[ \t]+$", ""))
    out = [_count_if((amt >= NEAR_LO) & (amt < NEAR_HI)).alias("near_50k_count")]
    for step in ROUND_STEPS:
        out.append(_count_if((amt > 0) & (F.pmod(amt, F.lit(float(step))) == 0))
                   .alias(f"round_{step // 1000}k_count"))
    out += [
        _count_if((hour >= 22) | (hour <= 6)).alias("night_count"),
        _count_if(F.col("channel").isin(*UPI_CHANNELS)).alias("upi_count"),
        _count_if(sub == "cash").alias("cash_count"),
        _count_if((day >= 28) | (day <= 3)).alias("month_edge_count"),
        _count_if((F.col("txn_type") == "C") & (amt >= LARGE)).alias("large_credit_count"),
        _count_if((F.col("txn_type") == "D") & (amt >= LARGE)).alias("large_debit_count"),
    ]
    return out


PATTERN_COLUMNS = ["account_id", "near_50k_count", "round_1k_count", "round_5k_count", "round_10k_count",
                   "night_count", "upi_count", "cash_count", "month_edge_count", "large_credit_count",
                   "large_debit_count"]


def balance_aggregates() -> list[Column]:
    """Balance after transaction: min, max, mean, sample std and the latest value."""
    bal = F.col("balance_after_transaction")
    order = F.when(bal.isNotNull(), F.struct(F.col("ts_epoch"), F.col("transaction_id")))
    return [
        F.min(bal).alias("bal_min"),
        F.max(bal).alias("bal_max"),
        F.avg(bal).alias("bal_mean"),
        F.stddev_samp(bal).alias("bal_std"),
        F.max_by(bal, order).alias("bal_last"),
    ]


BALANCE_COLUMNS = ["account_id", "bal_min", "bal_max", "bal_mean", "bal_std", "bal_last"]


COUNTERPARTY_COLUMNS = ["account_id", "n_credit_cp", "max_credit", "n_debit_cp", "max_debit", "n_unique_cp"]


def mcc_spread(parsed: DataFrame) -> DataFrame:
    """Mean and max over merchant codes of the sample std of abs_amt in each code.

    Two-level aggregate: (account, mcc) first, which spreads a hot account over
    its merchant codes, then per account. Codes with fewer than two amounts
    have no std and are skipped.
    """
    per_mcc = (parsed.where(F.col("mcc_code").isNotNull())
               .groupBy(KEY, "mcc_code").agg(F.stddev_samp("abs_amt").alias("_mcc_std")))
    return per_mcc.groupBy(KEY).agg(F.avg("_mcc_std").alias("mean_mcc_std"),
                                    F.max("_mcc_std").alias("max_mcc_std"))


ACTIVITY_COLUMNS = ["account_id", "n_active_days", "n_unique_mcc", "n_unique_months", "mean_mcc_std",
                    "max_mcc_std"]


def txn_amount_stats(enriched: DataFrame) -> DataFrame:
    """Count, amount statistics (exact median), credit/debit totals and first/last time."""
    agg = enriched.groupBy(KEY).agg(*amount_aggregates())
    med = exact_median_by(enriched, [KEY], "abs_amt", alias="median_abs_amt", slice_fn=AMOUNT_SLICE)
    return agg.join(med, on=KEY, how="left").select(*AMOUNT_COLUMNS)


def txn_pattern_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(KEY).agg(*pattern_aggregates()).select(*PATTERN_COLUMNS)


def balance_stats(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(KEY).agg(*balance_aggregates()).select(*BALANCE_COLUMNS)


def counterparty_distinct_values() -> dict[str, Column]:
    """The values whose distinct counts form the counterparty split."""
    cp = F.col("counterparty_id")
    return {"n_credit_cp": F.when(F.col("txn_type") == "C", cp), "n_debit_cp": F.when(F.col("txn_type") == "D", cp),
            "n_unique_cp": cp}


def activity_distinct_values() -> dict[str, Column]:
    """Active dates, merchant codes and month-of-year numbers."""
    return {"n_active_days": F.to_date("ts"), "n_unique_mcc": F.col("mcc_code"), "n_unique_months": F.month("ts")}


def _with_distinct_counts(rows: DataFrame, aggregates: list[Column], values: dict[str, Column]) -> DataFrame:
    """Per-account ``aggregates`` plus distinct counts of ``values`` (0 when none)."""
    d = distinct_counts_by(rows, KEY, values).withColumnRenamed(KEY, "_dk")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in values]
    if aggregates:
        base = rows.groupBy(KEY).agg(*aggregates)
    else:
        base = rows.select(KEY).distinct()
    return base.join(d, base[KEY].eqNullSafe(d["_dk"]), how="left").select(*base.columns, *counts)


def counterparty_split(parsed: DataFrame) -> DataFrame:
    is_c = F.col("txn_type") == "C"
    is_d = F.col("txn_type") == "D"
    maxima = [F.max(F.when(is_c, F.col("abs_amt"))).alias("max_credit"),
              F.max(F.when(is_d, F.col("abs_amt"))).alias("max_debit")]
    return _with_distinct_counts(parsed, maxima, counterparty_distinct_values()).select(*COUNTERPARTY_COLUMNS)


def activity_days_mcc_spread(parsed: DataFrame) -> DataFrame:
    base = _with_distinct_counts(parsed, [], activity_distinct_values())
    return base.join(mcc_spread(parsed), on=KEY, how="left").select(*ACTIVITY_COLUMNS)


RATIO_COLUMNS = ["account_id", "credit_ratio", "near_50k_ratio", "round_ratio", "night_ratio", "upi_ratio",
                 "cash_ratio", "month_edge_ratio", "large_credit_ratio", "large_debit_ratio", "fan_in_ratio",
                 "cp_credit_ratio", "activity_span_days", "txn_per_active_day", "amt_per_active_day",
                 "active_day_ratio", "passthrough_proxy", "credit_debit_diff", "bal_range", "bal_volatility",
                 "bal_drawdown", "max_txn_conc", "max_credit_conc"]


def ratio_columns() -> list[Column]:
    """Smoothed ratios over the aggregate columns (any null input gives null)."""
    c = F.col
    n = c("txn_count")
    span = (c("last_ts") - c("first_ts")) / F.lit(86400.0)
    return [
        smoothed_ratio("credit_count", n).alias("credit_ratio"),
        smoothed_ratio("near_50k_count", n).alias("near_50k_ratio"),
        smoothed_ratio("round_1k_count", n).alias("round_ratio"),
        smoothed_ratio("night_count", n).alias("night_ratio"),
        smoothed_ratio("upi_count", n).alias("upi_ratio"),
        smoothed_ratio("cash_count", n).alias("cash_ratio"),
        smoothed_ratio("month_edge_count", n).alias("month_edge_ratio"),
        smoothed_ratio("large_credit_count", "credit_count").alias("large_credit_ratio"),
        smoothed_ratio("large_debit_count", "debit_count").alias("large_debit_ratio"),
        smoothed_ratio("n_credit_cp", "n_debit_cp").alias("fan_in_ratio"),
        smoothed_ratio("n_credit_cp", "n_unique_cp").alias("cp_credit_ratio"),
        span.alias("activity_span_days"),
        smoothed_ratio(n, "n_active_days").alias("txn_per_active_day"),
        smoothed_ratio("total_abs_amt", "n_active_days").alias("amt_per_active_day"),
        smoothed_ratio("n_active_days", span).alias("active_day_ratio"),
        smoothed_ratio("total_credit_amt", clip("bal_max", lo=1.0)).alias("passthrough_proxy"),
        (c("total_credit_amt") - c("total_debit_amt")).alias("credit_debit_diff"),
        (c("bal_max") - c("bal_min")).alias("bal_range"),
        smoothed_ratio("bal_std", clip("total_abs_amt", lo=1.0)).alias("bal_volatility"),
        smoothed_ratio(c("bal_max") - c("bal_last"), F.abs(c("bal_max"))).alias("bal_drawdown"),
        smoothed_ratio("max_abs_amt", "total_abs_amt").alias("max_txn_conc"),
        smoothed_ratio("max_credit", "total_credit_amt").alias("max_credit_conc"),
    ]


def txn_ratio_features(enriched: DataFrame, parsed: DataFrame) -> DataFrame:
    """Ratios over the five aggregate tables joined on account_id."""
    base = txn_aggregate_table(enriched, parsed)
    return base.select(KEY, *ratio_columns()).select(*RATIO_COLUMNS)


def txn_aggregate_table(enriched: DataFrame, parsed: DataFrame) -> DataFrame:
    """All per-account aggregates in one pass over the enriched rows.

    Amount, pattern, balance and maximum aggregates share one ``groupBy``;
    the six distinct counts come from one narrow de-duplication instead of a
    six-way row expansion. Distinct counts and maxima are unaffected by
    side-table repeats, so they can read the enriched rows. The merchant-code
    spread and the exact median come from their own operators and are joined
    back.
    """
    is_c = F.col("txn_type") == "C"
    is_d = F.col("txn_type") == "D"
    one_pass = _with_distinct_counts(
        enriched,
        [*amount_aggregates(), *pattern_aggregates(), *balance_aggregates(),
         F.max(F.when(is_c, F.col("abs_amt"))).alias("max_credit"),
         F.max(F.when(is_d, F.col("abs_amt"))).alias("max_debit")],
        {**counterparty_distinct_values(), **activity_distinct_values()})
    med = exact_median_by(enriched, [KEY], "abs_amt", alias="median_abs_amt", slice_fn=AMOUNT_SLICE)
    return (one_pass
            .join(med, on=KEY, how="left")
            .join(mcc_spread(parsed), on=KEY, how="left"))


def txn_feature_table(enriched: DataFrame, parsed: DataFrame) -> DataFrame:
    """The whole per-account transaction feature table: aggregates plus ratios."""
    base = txn_aggregate_table(enriched, parsed)
    agg_cols = (AMOUNT_COLUMNS + PATTERN_COLUMNS[1:] + BALANCE_COLUMNS[1:] + COUNTERPARTY_COLUMNS[1:]
                + ACTIVITY_COLUMNS[1:])
    return base.select(*agg_cols, *ratio_columns())


# DuckDB statements restating the contracts above (used by the tests).

TXN_AMOUNT_STATS_SQL = f"""
select account_id, count(*) as txn_count, sum(abs_amt) as total_abs_amt, avg(abs_amt) as mean_abs_amt,
  stddev_samp(abs_amt) as std_abs_amt, max(abs_amt) as max_abs_amt, median(abs_amt) as median_abs_amt,
  coalesce(sum(case when txn_type = 'C' then amount end), 0) as total_credit_amt,
  count(case when txn_type = 'C' then 1 end) as credit_count,
  coalesce(sum(case when txn_type = 'D' then abs_amt end), 0) as total_debit_amt,
  count(case when txn_type = 'D' then 1 end) as debit_count,
  min(ts_epoch) as first_ts, max(ts_epoch) as last_ts
from ({ENRICHED_SQL}) e group by account_id
"""

TXN_PATTERN_COUNTS_SQL = f"""
select account_id,
  count(case when abs_amt >= 45000 and abs_amt < 50000 then 1 end) as near_50k_count,
  count(case when abs_amt > 0 and abs_amt % 1000 = 0 then 1 end) as round_1k_count,
  count(case when abs_amt > 0 and abs_amt % 5000 = 0 then 1 end) as round_5k_count,
  count(case when abs_amt > 0 and abs_amt % 10000 = 0 then 1 end) as round_10k_count,
  count(case when hour(ts) >= 22 or hour(ts) <= 6 then 1 end) as night_count,
  count(case when channel in ('UPC', 'UPD') then 1 end) as upi_count,
  count(case when lower(trim(transaction_sub_type, ' ' || chr(9))) = 'cash' then 1 end) as cash_count,
  count(case when day(ts) >= 28 or day(ts) <= 3 then 1 end) as month_edge_count,
  count(case when txn_type = 'C' and abs_amt >= 50000 then 1 end) as large_credit_count,
  count(case when txn_type = 'D' and abs_amt >= 50000 then 1 end) as large_debit_count
from ({ENRICHED_SQL}) e group by account_id
"""

BALANCE_STATS_SQL = f"""
select account_id, min(balance_after_transaction) as bal_min, max(balance_after_transaction) as bal_max,
  avg(balance_after_transaction) as bal_mean, stddev_samp(balance_after_transaction) as bal_std,
  arg_max(balance_after_transaction, (ts_epoch, transaction_id))
    filter (where balance_after_transaction is not null) as bal_last
from ({ENRICHED_SQL}) e group by account_id
"""

COUNTERPARTY_SPLIT_SQL = f"""
select account_id,
  count(distinct case when txn_type = 'C' then counterparty_id end) as n_credit_cp,
  max(case when txn_type = 'C' then abs_amt end) as max_credit,
  count(distinct case when txn_type = 'D' then counterparty_id end) as n_debit_cp,
  max(case when txn_type = 'D' then abs_amt end) as max_debit,
  count(distinct counterparty_id) as n_unique_cp
from ({PARSED_SQL}) p group by account_id
"""

ACTIVITY_DAYS_MCC_SPREAD_SQL = f"""
with p as ({PARSED_SQL}),
m as (select account_id, stddev_samp(abs_amt) as s from p where mcc_code is not null group by account_id, mcc_code),
ms as (select account_id, avg(s) as mean_mcc_std, max(s) as max_mcc_std from m group by account_id),
a as (select account_id, count(distinct cast(ts as date)) as n_active_days, count(distinct mcc_code) as n_unique_mcc,
        count(distinct month(ts)) as n_unique_months from p group by account_id)
select a.*, ms.mean_mcc_std, ms.max_mcc_std from a left join ms using (account_id)
"""

TXN_RATIO_FEATURES_SQL = f"""
with s as ({TXN_AMOUNT_STATS_SQL}), pc as ({TXN_PATTERN_COUNTS_SQL}), b as ({BALANCE_STATS_SQL}),
cp as ({COUNTERPARTY_SPLIT_SQL}), ad as ({ACTIVITY_DAYS_MCC_SPREAD_SQL}),
j as (select * from s join pc using (account_id) join b using (account_id) join cp using (account_id)
      join ad using (account_id))
select account_id,
  credit_count / (txn_count + 1) as credit_ratio, near_50k_count / (txn_count + 1) as near_50k_ratio,
  round_1k_count / (txn_count + 1) as round_ratio, night_count / (txn_count + 1) as night_ratio,
  upi_count / (txn_count + 1) as upi_ratio, cash_count / (txn_count + 1) as cash_ratio,
  month_edge_count / (txn_count + 1) as month_edge_ratio,
  large_credit_count / (credit_count + 1) as large_credit_ratio, large_debit_count / (debit_count + 1) as large_debit_ratio,
  n_credit_cp / (n_debit_cp + 1) as fan_in_ratio, n_credit_cp / (n_unique_cp + 1) as cp_credit_ratio,
  (last_ts - first_ts) / 86400.0 as activity_span_days, txn_count / (n_active_days + 1) as txn_per_active_day,
  total_abs_amt / (n_active_days + 1) as amt_per_active_day,
  n_active_days / ((last_ts - first_ts) / 86400.0 + 1) as active_day_ratio,
  total_credit_amt / (case when bal_max < 1 then 1 else bal_max end + 1) as passthrough_proxy,
  total_credit_amt - total_debit_amt as credit_debit_diff, bal_max - bal_min as bal_range,
  bal_std / (case when total_abs_amt < 1 then 1 else total_abs_amt end + 1) as bal_volatility,
  (bal_max - bal_last) / (abs(bal_max) + 1) as bal_drawdown,
  max_abs_amt / (total_abs_amt + 1) as max_txn_conc, max_credit / (total_credit_amt + 1) as max_credit_conc
from j
"""
