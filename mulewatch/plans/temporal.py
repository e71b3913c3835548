"""Per-account temporal behaviour: activity span, dormancy, behaviour around the
last mobile-number update, monthly activity and the peak three-month window.

All of it comes from one scan of the parsed rows. Row-level work is reduced
before any join: the mobile-update split only needs per-(account, day) totals,
because the update time is always midnight UTC, so the accounts dimension is
joined to at most one row per account and active day instead of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulewatch.functions import clip, flag, iso_text, parse_day, smoothed_ratio, year_month
from mulewatch.operators.ordered import max_consecutive_gap
from mulewatch.plans.sql_snippets import PARSED_SQL, day_sql

KEY = "account_id"
DAY = 86400.0
DORMANT_DAYS = 90.0
SPIKE_RATIO, SPIKE_COUNT = 2.0, 10


def activity_bounds(parsed: DataFrame) -> DataFrame:
    """First and last time (epoch seconds), row count and span in days."""
    return (parsed.groupBy(KEY)
            .agg(F.min("ts_epoch").alias("first_ts_epoch"), F.max("ts_epoch").alias("last_ts_epoch"),
                 F.count(F.lit(1)).alias("txn_count"))
            .withColumn("activity_span_days",
                        F.greatest(F.col("last_ts_epoch") - F.col("first_ts_epoch"), F.lit(0)) / F.lit(DAY)))


def dormancy_gap(parsed: DataFrame, dormant_days: float = DORMANT_DAYS) -> DataFrame:
    """Longest silence between consecutive rows, its share of the span, and the flag.

    The gap is computed by the skew-safe ``max_consecutive_gap`` operator, so
    an account holding a large share of the rows is split across tasks.
    """
    gaps = max_consecutive_gap(parsed, [KEY], "ts_epoch", alias="_gap")
    span = F.greatest(F.col("last_value") - F.col("first_value"), F.lit(0)) / F.lit(DAY)
    gap_days = F.col("_gap") / F.lit(DAY)
    return gaps.select(
        KEY,
        gap_days.alias("dormancy_gap_days"),
        clip(smoothed_ratio(gap_days, span), hi=1.0).alias("dormancy_fraction"),
        flag(gap_days > dormant_days).alias("is_dormant_reactivated"),
    )


def mobile_update_times(accounts: DataFrame) -> DataFrame:
    """Account id and the last mobile update as epoch seconds, only when after 1970-01-01."""
    u = F.unix_timestamp(parse_day("last_mobile_update_date"))
    return accounts.select(KEY, u.alias("update_epoch")).where(F.col("update_epoch") > 0)


def around_mobile_update(parsed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counts and amounts before/after the last mobile update, ratios and a spike flag.

    Rows are first reduced to per-(account, UTC day) totals; since the update
    time is midnight, a day lies wholly before or wholly after it.
    """
    daily = (parsed.groupBy(KEY, F.floor(F.col("ts_epoch") / F.lit(DAY)).cast("long").alias("_day"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("abs_amt").alias("_amt")))
    joined = daily.join(mobile_update_times(accounts), on=KEY, how="left")
    day_start = F.col("_day") * F.lit(int(DAY))
    has_u = F.col("update_epoch").isNotNull()
    pre = has_u & (day_start < F.col("update_epoch"))
    post = has_u & (day_start >= F.col("update_epoch"))
    out = joined.groupBy(KEY).agg(
        F.coalesce(F.sum(F.when(pre, F.col("_n"))), F.lit(0)).cast("long").alias("pre_mobile_txn_count"),
        F.coalesce(F.sum(F.when(post, F.col("_n"))), F.lit(0)).cast("long").alias("post_mobile_txn_count"),
        F.coalesce(F.sum(F.when(pre, F.col("_amt"))), F.lit(0.0)).alias("pre_mobile_amt"),
        F.coalesce(F.sum(F.when(post, F.col("_amt"))), F.lit(0.0)).alias("post_mobile_amt"),
    )
    ratio = smoothed_ratio("post_mobile_txn_count", "pre_mobile_txn_count")
    return out.select(
        KEY, "pre_mobile_txn_count", "post_mobile_txn_count", "pre_mobile_amt", "post_mobile_amt",
        ratio.alias("post_mobile_txn_ratio"),
        smoothed_ratio("post_mobile_amt", "pre_mobile_amt").alias("post_mobile_amt_ratio"),
        flag((ratio > SPIKE_RATIO) & (F.col("post_mobile_txn_count") > SPIKE_COUNT)).alias("mobile_spike"),
    )


def monthly_activity(parsed: DataFrame) -> DataFrame:
    """Rows with an amount and their amount total per (account, year-month)."""
    return (parsed.groupBy(KEY, year_month("ts").alias("ym"))
            .agg(F.count("abs_amt").alias("month_txn_count"),
                 F.coalesce(F.sum("abs_amt"), F.lit(0.0)).alias("month_total_amt")))


def peak_window(monthly: DataFrame, width: int = 3) -> DataFrame:
    """The ``width`` consecutive observed months with most rows, earliest on ties.

    The window runs over one account's months, at most one row per calendar
    month, so its size is bounded by the time span and not by data volume.
    """
    by_month = Window.partitionBy(KEY).orderBy("ym")
    frame = by_month.rowsBetween(0, width - 1)
    w = F.least(F.lit(width), F.col("_n"))
    ranked = (monthly
              .withColumn("_rn", F.row_number().over(by_month))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(KEY)))
              .withColumn("_sum_n", F.sum("month_txn_count").over(frame))
              .withColumn("_sum_amt", F.sum("month_total_amt").over(frame))
              .withColumn("_end_ym", F.last("ym").over(frame)))
    # A run of w months starting at row rn must end inside the account's months.
    candidates = ranked.where(F.col("_rn") <= F.col("_n") - w + 1)
    best = Window.partitionBy(KEY).orderBy(F.col("_sum_n").desc(), F.col("ym").asc())
    picked = candidates.withColumn("_pick", F.row_number().over(best)).where(F.col("_pick") == 1)
    first_day = F.make_date((F.col("ym") / 100).cast("int"), (F.col("ym") % 100).cast("int"), F.lit(1))
    end_first = F.make_date((F.col("_end_ym") / 100).cast("int"), (F.col("_end_ym") % 100).cast("int"), F.lit(1))
    return picked.select(
        KEY,
        first_day.cast("timestamp").alias("peak_window_start"),
        F.last_day(end_first).cast("timestamp").alias("peak_window_end"),
        F.col("_sum_n").cast("long").alias("peak_txn_count"),
        F.col("_sum_amt").alias("peak_amt"),
    )


def suspicious_window_peak(bounds: DataFrame, peak: DataFrame, around: DataFrame,
                           accounts: DataFrame) -> DataFrame:
    """Peak window, its start moved to the mobile update when a spike follows it."""
    joined = (bounds.select(KEY)
              .join(peak, on=KEY, how="left")
              .join(around.select(KEY, "mobile_spike"), on=KEY, how="left")
              .join(mobile_update_times(accounts), on=KEY, how="left"))
    start = F.when(F.col("mobile_spike") == 1, F.timestamp_seconds("update_epoch")).otherwise(
        F.col("peak_window_start"))
    return joined.select(KEY, iso_text(start).alias("suspicious_start"),
                         iso_text("peak_window_end").alias("suspicious_end"))


def temporal_feature_table(parsed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Activity bounds, dormancy, mobile-update behaviour, peak and suspicious window."""
    bounds = activity_bounds(parsed)
    dorm = dormancy_gap(parsed)
    around = around_mobile_update(parsed, accounts)
    peak = peak_window(monthly_activity(parsed))
    window = suspicious_window_peak(bounds, peak, around, accounts)
    return (bounds.join(dorm, on=KEY, how="left")
            .join(around, on=KEY, how="left")
            .join(peak, on=KEY, how="left")
            .join(window, on=KEY, how="left"))


def temporal_report(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Positives that are dormant-reactivated or spiking, accounts with window ends."""
    pos = labels.where(F.col("is_mule") == 1).select(KEY, F.lit(1).alias("_pos"))
    j = features.join(pos, on=KEY, how="left")
    is_pos = F.col("_pos") == 1
    return j.agg(
        F.count(F.when(is_pos, 1)).alias("positives"),
        F.count(F.when(is_pos & (F.col("is_dormant_reactivated") == 1), 1)).alias("positives_dormant_reactivated"),
        F.count(F.when(is_pos & (F.col("mobile_spike") == 1), 1)).alias("positives_mobile_spike"),
        F.count("suspicious_start").alias("accounts_with_start"),
        F.count("suspicious_end").alias("accounts_with_end"),
    )


ACTIVITY_BOUNDS_SQL = f"""
select account_id, min(ts_epoch) as first_ts_epoch, max(ts_epoch) as last_ts_epoch, count(*) as txn_count,
  greatest(max(ts_epoch) - min(ts_epoch), 0) / 86400.0 as activity_span_days
from ({PARSED_SQL}) p group by account_id
"""

DORMANCY_GAP_SQL = f"""
with g as (
  select account_id, ts_epoch - lag(ts_epoch) over (partition by account_id order by ts_epoch) as gap
  from ({PARSED_SQL}) p),
a as (select account_id, coalesce(max(gap), 0) / 86400.0 as gd from g group by account_id),
b as ({ACTIVITY_BOUNDS_SQL})
select a.account_id, gd as dormancy_gap_days, least(gd / (b.activity_span_days + 1), 1.0) as dormancy_fraction,
  case when gd > 90 then 1 else 0 end as is_dormant_reactivated
from a join b using (account_id)
"""

MOBILE_UPDATE_SQL = f"""
select account_id, cast(epoch({day_sql('last_mobile_update_date')}) as bigint) as u from accounts
where epoch({day_sql('last_mobile_update_date')}) > 0
"""

AROUND_MOBILE_UPDATE_SQL = f"""
with j as (
  select p.account_id, p.ts_epoch, p.abs_amt, m.u from ({PARSED_SQL}) p left join ({MOBILE_UPDATE_SQL}) m using (account_id)),
a as (
  select account_id,
    count(case when u is not null and ts_epoch < u then 1 end) as pre_mobile_txn_count,
    count(case when u is not null and ts_epoch >= u then 1 end) as post_mobile_txn_count,
    coalesce(sum(case when u is not null and ts_epoch < u then abs_amt end), 0) as pre_mobile_amt,
    coalesce(sum(case when u is not null and ts_epoch >= u then abs_amt end), 0) as post_mobile_amt
  from j group by account_id)
select *, post_mobile_txn_count / (pre_mobile_txn_count + 1.0) as post_mobile_txn_ratio,
  post_mobile_amt / (pre_mobile_amt + 1.0) as post_mobile_amt_ratio,
  case when post_mobile_txn_count / (pre_mobile_txn_count + 1.0) > 2 and post_mobile_txn_count > 10 then 1 else 0 end
    as mobile_spike
from a
"""

MONTHLY_ACTIVITY_SQL = f"""
select account_id, cast(year(ts) * 100 + month(ts) as integer) as ym, count(abs_amt) as month_txn_count,
  coalesce(sum(abs_amt), 0) as month_total_amt
from ({PARSED_SQL}) p group by all
"""

PEAK_WINDOW_SQL = f"""
with m as ({MONTHLY_ACTIVITY_SQL}),
r as (
  select *, row_number() over (partition by account_id order by ym) as rn,
    count(*) over (partition by account_id) as n,
    sum(month_txn_count) over (partition by account_id order by ym rows between current row and 2 following) as sn,
    sum(month_total_amt) over (partition by account_id order by ym rows between current row and 2 following) as sa,
    last(ym) over (partition by account_id order by ym rows between current row and 2 following) as end_ym
  from m),
c as (select *, row_number() over (partition by account_id order by sn desc, ym) as pick
      from r where rn <= n - least(3, n) + 1)
select account_id, cast(make_date(ym // 100, ym % 100, 1) as timestamp) as peak_window_start,
  cast(last_day(make_date(end_ym // 100, end_ym % 100, 1)) as timestamp) as peak_window_end,
  cast(sn as bigint) as peak_txn_count, sa as peak_amt
from c where pick = 1
"""

SUSPICIOUS_WINDOW_PEAK_SQL = f"""
with b as ({ACTIVITY_BOUNDS_SQL}), p as ({PEAK_WINDOW_SQL}), a as ({AROUND_MOBILE_UPDATE_SQL}),
m as ({MOBILE_UPDATE_SQL})
select b.account_id,
  strftime(case when a.mobile_spike = 1 then make_timestamp(m.u * 1000000) else p.peak_window_start end,
           '%Y-%m-%dT%H:%M:%S') as suspicious_start,
  strftime(p.peak_window_end, '%Y-%m-%dT%H:%M:%S') as suspicious_end
from b left join p using (account_id) left join a using (account_id) left join m using (account_id)
"""
