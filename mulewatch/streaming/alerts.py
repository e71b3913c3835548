"""Alerts for accounts that wake up after a long silence, corrected as late and corrected rows arrive.

Where a row landed is told by its file's path and its position there, not by
when the stream reads it. So the result is the same however files are grouped
into batches. Each batch recomputes the accounts that it touches and notes
which alerts it raised and which it withdrew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mulewatch.sources.merge import latest_per_key
from mulewatch.sources.runs import Runs
from mulewatch.sources.transactions import parse_transactions
from mulewatch.streaming.accounts import landed_files

ID, KEY = "transaction_id", "account_id"
DAY = 86_400
SILENT_DAYS = 90


def find_alerts(rows: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """account_id, silent_since, woke_at, gap_days and moved_24h of each long silence.

    ``rows`` has account_id, ts_epoch and abs_amt. Such a silence spans days,
    so the first and last times of each day are enough to find it, however
    many rows an account has.
    """
    day = F.floor(F.col("ts_epoch") / DAY)
    days = rows.groupBy(KEY, day.alias("day")).agg(F.min("ts_epoch").alias("woke_at"), F.max("ts_epoch").alias("until"))
    silences = (days.withColumn("silent_since", F.lag("until").over(Window.partitionBy(KEY).orderBy("day")))
                .where(F.col("woke_at") - F.col("silent_since") > silent_days * DAY))
    moved = (silences.select(KEY, "woke_at", F.explode(F.array("day", F.col("day") + 1)).alias("day"))
             .join(rows.select(KEY, day.alias("day"), "ts_epoch", "abs_amt"), on=[KEY, "day"])
             .where(F.col("ts_epoch").between(F.col("woke_at"), F.col("woke_at") + DAY))
             .groupBy(KEY, "woke_at").agg(F.sum("abs_amt").alias("moved")))
    return silences.join(moved, on=[KEY, "woke_at"], how="left").select(
        KEY, "silent_since", "woke_at", ((F.col("woke_at") - F.col("silent_since")) / float(DAY)).alias("gap_days"),
        F.coalesce("moved", F.lit(0.0)).alias("moved_24h"))


def take_batch(landed: DataFrame, state: str, batch: int) -> None:
    """Lay a batch over the state: its rows, and the alerts of all accounts that it touches.

    ``landed`` has account_id, transaction_id, ts_epoch, abs_amt and place. A
    batch that the state already holds is skipped, so a restart repeats none.
    """
    spark = landed.sparkSession
    runs = Runs(spark, state)
    if f"batch {batch}" in runs.inputs:
        return
    path = runs.new_path()
    newest = latest_per_key(landed.withColumn("_place", F.col("place")), ID, ["_place"])
    known = runs.current("rows", ID)
    known = (newest.limit(0) if known is None else known).select(
        F.col(ID).alias("_id"), F.col(KEY).alias("_owner"), F.col("place").alias("_known"))
    fresh = (newest.join(known, newest[ID] == known["_id"], how="left")
             .where(F.col("_known").isNull() | (F.col("place") > F.col("_known"))))
    fresh.select(*newest.columns, "_owner").write.parquet(f"{path}/moved")
    moved = spark.read.parquet(f"{path}/moved")
    moved.drop("_owner").write.parquet(f"{path}/rows")

    touched = moved.select(F.explode(F.array(KEY, "_owner")).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    rows = runs.current("rows", ID, f"{path}/rows").join(touched, on=KEY, how="left_semi")
    alerts = find_alerts(rows).groupBy(KEY).agg(F.sort_array(F.collect_list(
        F.struct("woke_at", "silent_since", "gap_days", "moved_24h"))).alias("alerts"))
    now = touched.join(alerts, on=KEY, how="left").withColumn("alerts", F.coalesce("alerts", F.array()))
    before = runs.current("alerts", KEY)
    before = (now.limit(0) if before is None else before).select(KEY, F.col("alerts").alias("_before"))
    old = F.coalesce("_before", F.array())
    (now.join(before, on=KEY, how="left")
     .select(KEY, "alerts", F.array_except("alerts", old).alias("raised"), F.array_except(old, "alerts").alias("withdrawn"))
     .write.parquet(f"{path}/alerts"))
    runs.commit(path, [f"batch {batch}"])


def reactivation_stream(spark: SparkSession, source: str, state: str, checkpoint: str,
                        files_per_batch: int | None = None):
    """Start the stream over the transaction files at ``source``; returns the running query."""
    raw = landed_files(spark, source, files_per_batch).select(
        "*", F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))

    rows = parse_transactions(raw, "place").select(ID, KEY, "ts_epoch", "abs_amt", "place")
    return (rows.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, number: take_batch(batch, state, number)).start())


def current_alerts(spark: SparkSession, state: str) -> DataFrame:
    """All alerts that stand after the last batch."""
    return (Runs(spark, state).current("alerts", KEY).select(KEY, F.explode("alerts").alias("a"))
            .select(KEY, "a.silent_since", "a.woke_at", "a.gap_days", "a.moved_24h"))
