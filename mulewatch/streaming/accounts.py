"""Per-account state kept current as transaction files arrive.

Both jobs read the transactions folder as a file stream, parse rows like the
batch jobs, and checkpoint their progress under the shared folder, so a
restart neither loses nor repeats a file. Files that wait are taken together,
up to ``BATCH_BYTES``: each batch costs jobs and rewrites the accounts it
touches, so a backlog taken file by file would cost files times accounts.
Every micro-batch writes the changed accounts' current values as a new,
epoch-numbered folder; a replayed epoch finds its folder committed and writes
nothing again. The current table is the latest row per account over all epochs.

* ``counters_stream``: count, sums, first and last time are algebraic, so
  Spark's streaming aggregation holds a constant-size state per account.
* ``dormancy_stream``: a late row can split an earlier gap, so an exact
  longest gap needs the account's times. Each batch appends its parsed
  (account, time) rows to a history table and recomputes the gap for the
  accounts it touched with the skew-safe ``max_consecutive_gap``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.operators.ordered import max_consecutive_gap
from mulewatch.sources.compact import list_dirs, path_exists
from mulewatch.sources.tables import SCHEMAS
from mulewatch.sources.transactions import parse_transactions

KEY = "account_id"
#: Size of the files that a batch takes at most, if no number of files is given.
BATCH_BYTES = 8 << 30


def landed_files(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw transaction rows from a folder (or glob) of Parquet files, as a stream."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS["transactions"]).option(*limit).parquet(source)


def transaction_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Parsed transaction rows from a folder (or glob) of Parquet files, as a stream."""
    return parse_transactions(landed_files(spark, source, files_per_batch))


def _epoch_dir(out: str, epoch: int) -> str:
    return f"{out}/epoch-{epoch:08d}"


def _write_epoch(df: DataFrame, out: str, epoch: int) -> None:
    target = _epoch_dir(out, epoch)
    if path_exists(df.sparkSession, f"{target}/_SUCCESS"):
        return
    df.withColumn("_epoch", F.lit(epoch)).write.mode("append").parquet(target)


def read_current(spark: SparkSession, out: str) -> DataFrame:
    """Latest row per account over all committed epoch folders."""
    epochs = [d for d in list_dirs(spark, out) if path_exists(spark, f"{d}/_SUCCESS")]
    rows = spark.read.parquet(*epochs)
    cols = [c for c in rows.columns if c != "_epoch"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_epoch"))
    return rows.groupBy(KEY).agg(latest.alias("_r")).select("_r.*")


COUNTER_COLUMNS = ["account_id", "txn_count", "credit_count", "debit_count", "total_abs_amt", "total_credit_amt",
                   "total_debit_amt", "first_ts", "last_ts"]


def counters_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                    files_per_batch: int | None = None):
    """Start the counters stream; returns the running query (call ``processAllAvailable``/``stop``)."""
    rows = transaction_stream(spark, source, files_per_batch)
    is_c, is_d = F.col("txn_type") == "C", F.col("txn_type") == "D"
    agg = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(is_c, 1)).alias("credit_count"),
        F.count(F.when(is_d, 1)).alias("debit_count"),
        F.sum("abs_amt").alias("total_abs_amt"),
        F.coalesce(F.sum(F.when(is_c, F.col("amount"))), F.lit(0.0)).alias("total_credit_amt"),
        F.coalesce(F.sum(F.when(is_d, F.col("abs_amt"))), F.lit(0.0)).alias("total_debit_amt"),
        F.min("ts_epoch").alias("first_ts"),
        F.max("ts_epoch").alias("last_ts"),
    )
    return (agg.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, epoch: _write_epoch(df.select(*COUNTER_COLUMNS), out, epoch))
            .start())


def dormancy_stream(spark: SparkSession, source: str, out: str, history: str, checkpoint: str,
                    files_per_batch: int | None = None):
    """Start the dormancy stream; returns the running query."""
    rows = transaction_stream(spark, source, files_per_batch).select(KEY, "ts_epoch")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        ss = batch.sparkSession
        hist_dir = _epoch_dir(history, epoch)
        if not path_exists(ss, f"{hist_dir}/_SUCCESS"):
            batch.write.mode("append").parquet(hist_dir)
        committed = [d for d in list_dirs(ss, history) if path_exists(ss, f"{d}/_SUCCESS")]
        all_rows = ss.read.parquet(*committed)
        touched = ss.read.parquet(hist_dir).select(KEY).distinct()
        gaps = max_consecutive_gap(all_rows.join(touched, on=KEY, how="left_semi"), [KEY], "ts_epoch",
                                   alias="_gap")
        changed = gaps.select(KEY, F.col("last_value").alias("last_seen_epoch"),
                              (F.col("_gap") / F.lit(86400.0)).alias("max_gap_days"))
        _write_epoch(changed, out, epoch)

    return (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(on_batch).start())


def run_to_end(query) -> None:
    """Process every available file, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
