"""Monthly snapshots of every account from what was known by then, for training and backtests without leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulewatch.plans.sql_snippets import PARSED_SQL

KEY = "account_id"
#: Days that count as recent.
RECENT = 90


def point_in_time_panel(parsed: DataFrame, train_labels: DataFrame, last: str = "2025-07-01") -> DataFrame:
    """One row per account and first of a month, after its first transaction and up to ``last``.

    Counts and sums cover the transactions before the snapshot, those ending
    in ``_90d`` the last 90 days of them. ``flagged_before`` and
    ``flagged_next_90d`` tell whether the account was flagged by then or
    within the 90 days that follow; both are null where that isn't known.

    Rows are summed by day first. A day counts as recent for the next three
    snapshots at most, so it is copied to those alone; totals run on from
    month to month. Later transactions change no earlier snapshot.
    """
    amount, kind = F.col("abs_amt"), F.col("txn_type")
    days = parsed.groupBy(KEY, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amt"), F.sum(F.when(kind == "C", amount)).alias("credit"),
        F.sum(F.when(kind == "D", amount)).alias("debit"), F.max("ts_epoch").alias("latest"))
    months = F.sequence(F.trunc(F.add_months("day", 1), "month"), F.date_add("day", RECENT), F.expr("interval 1 month"))
    first = F.col("place") == 0
    known = (days.select("*", F.posexplode(months).alias("place", "snapshot")).groupBy(KEY, "snapshot").agg(
        F.sum("n").alias("txn_count_90d"), F.sum("credit").alias("credit_90d"), F.sum("debit").alias("debit_90d"),
        F.sum(F.when(first, F.col("n"))).alias("n"), F.sum(F.when(first, F.col("amt"))).alias("amt"),
        F.max("latest").alias("latest"))
        .where(F.col("snapshot") <= F.lit(last).cast("date")))

    by_month = Window.partitionBy(KEY).orderBy("snapshot")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("snapshot").over(by_month), -1), F.lit(last).cast("date"))
    totals = known.select(
        KEY, "txn_count_90d", "credit_90d", "debit_90d", F.sum("n").over(so_far).alias("txn_count"),
        F.sum("amt").over(so_far).alias("total_abs_amt"), F.max("latest").over(so_far).alias("latest"),
        # Months in which nothing recent is left repeat the totals of the last one that had some.
        F.sequence("snapshot", until, F.expr("interval 1 month")).alias("months"))
    rows = totals.select("*", F.posexplode("months").alias("place", "snapshot"))

    flag = F.unix_timestamp(F.try_to_timestamp("mule_flag_date", F.lit("yyyy-MM-dd HH:mm:ss")))
    labels = train_labels.select(KEY, F.col("is_mule").alias("label"), flag.alias("flag"))
    at = F.unix_timestamp(F.col("snapshot").cast("timestamp"))

    def recent(name: str):
        return F.when(first, F.coalesce(name, F.lit(0))).otherwise(F.lit(0))

    def flagged(when):
        return F.when(F.col("label") == 0, 0).when(F.col("label") == 1, when.cast("int"))

    return rows.join(labels, on=KEY, how="left").select(
        KEY, "snapshot", "txn_count", F.coalesce("total_abs_amt", F.lit(0.0)).alias("total_abs_amt"),
        recent("txn_count_90d").cast("long").alias("txn_count_90d"), recent("credit_90d").cast("double").alias("credit_90d"),
        recent("debit_90d").cast("double").alias("debit_90d"), ((at - F.col("latest")) / 86400.0).alias("days_since_last"),
        F.coalesce("label", F.lit(-1)).alias("label"), flagged(F.col("flag") < at).alias("flagged_before"),
        flagged((F.col("flag") >= at) & (F.col("flag") < at + RECENT * 86400)).alias("flagged_next_90d"))


POINT_IN_TIME_PANEL_SQL = rf"""
with p as ({PARSED_SQL}),
spans as (select account_id, min(ts) as first_ts from p group by account_id),
snapshots as (
  select account_id, cast(m as timestamp) as s
  from spans, (select unnest(generate_series(timestamp '2015-01-01', timestamp '2025-07-01', interval 1 month)) as m)
  where m > first_ts),
sums as (
  select account_id, s, count(*) as txn_count, coalesce(sum(abs_amt), 0) as total_abs_amt,
    count(*) filter (ts >= s - interval 90 day) as txn_count_90d,
    coalesce(sum(abs_amt) filter (ts >= s - interval 90 day and txn_type = 'C'), 0) as credit_90d,
    coalesce(sum(abs_amt) filter (ts >= s - interval 90 day and txn_type = 'D'), 0) as debit_90d,
    (epoch(s) - max(ts_epoch)) / 86400.0 as days_since_last
  from snapshots join p using (account_id) where ts < s group by account_id, s),
flags as (select account_id, is_mule, try_strptime(mule_flag_date, '%Y-%m-%d %H:%M:%S') as f from train_labels)
select sums.account_id, cast(s as date) as snapshot, txn_count, total_abs_amt, txn_count_90d, credit_90d, debit_90d,
  days_since_last, coalesce(is_mule, -1) as label,
  case is_mule when 0 then 0 when 1 then cast(f < s as int) end as flagged_before,
  case is_mule when 0 then 0 when 1 then cast(f >= s and f < s + interval 90 day as int) end as flagged_next_90d
from sums left join flags on sums.account_id = flags.account_id
"""
