"""The nightly run: newly landed files with corrections go in, refreshed account features come out.

A run writes only what changed: the rows that are new or corrected, the rows
set aside, and fresh features of the accounts touched, so a night costs a scan
and little writing. The files of a run that was stopped are taken in by the
next.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.operators.ordered import max_consecutive_gap
from mulewatch.operators.quality import split_quarantine
from mulewatch.plans import txn_features as txf
from mulewatch.sources.compact import file_state
from mulewatch.sources.merge import latest_per_key
from mulewatch.sources.runs import Runs
from mulewatch.sources.tables import SCHEMAS
from mulewatch.sources.transactions import enrich_transactions, parse_transactions

ID, KEY = "transaction_id", "account_id"
#: Where a row landed: number of its file among those taken in together, then its place.
PLACE = ["_landed", "_file", "_row"]
FEATURES = ["txn_count", "total_credit_amt", "total_debit_amt", "n_unique_cp", "first_ts", "last_ts",
            "dormancy_gap_days", "bal_max"]


def _landed(spark: SparkSession, files: Sequence[str], schema: str) -> DataFrame:
    """Rows of the files, which landed in this order, with their place."""
    parts = [spark.read.schema(schema).parquet(file).select(
        "*", F.lit(i).alias(PLACE[0]), F.col("_metadata.file_path").alias(PLACE[1]),
        F.col("_metadata.row_index").alias(PLACE[2])) for i, file in enumerate(files)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame(
        [], f"{schema}, {PLACE[0]} int, {PLACE[1]} string, {PLACE[2]} long")


def _differs(columns: Sequence[str]) -> Column:
    """Whether a row and its earlier version ``_old`` differ; null equals null, and a missing version is all nulls."""
    return reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in columns])


def _changed(landed: DataFrame, before: DataFrame | None, *keep: Column) -> DataFrame:
    """The last landed row per id where it changes what was known, with columns of the earlier version."""
    rows = latest_per_key(landed, ID, PLACE)
    columns = rows.columns
    if before is None:
        before = rows.limit(0)
    known = before.select(F.col(ID).alias("_id"), F.struct(*columns).alias("_old"))
    # Only landed ids are looked up, so the small side can travel to the large one.
    known = known.join(rows.select(F.col(ID).alias("_id")), on="_id", how="left_semi")
    return (rows.join(known, rows[ID] == known["_id"], how="left")
            .where(_differs([c for c in columns if c != ID])).select(*columns, *keep))


def history_features(transactions: DataFrame, side: DataFrame) -> DataFrame:
    """Features per account from rows that are unique by transaction."""
    parsed = parse_transactions(transactions)
    rows = enrich_transactions(parsed, side)
    sums = rows.groupBy(KEY).agg(*txf.amount_aggregates(), F.max("balance_after_transaction").alias("bal_max"))
    partners = (parsed.where("counterparty_id is not null").select(KEY, "counterparty_id").distinct()
                .groupBy(KEY).agg(F.count(F.lit(1)).alias("n_unique_cp")))
    gaps = max_consecutive_gap(parsed, [KEY], "ts_epoch", alias="_gap").select(
        KEY, (F.col("_gap") / 86400.0).alias("dormancy_gap_days"))
    return (sums.join(partners, on=KEY, how="left").join(gaps, on=KEY, how="left")
            .withColumn("n_unique_cp", F.coalesce("n_unique_cp", F.lit(0))).select(KEY, *FEATURES))


def take_in(spark: SparkSession, folder: str, transaction_files: Sequence[str],
            side_files: Sequence[str]) -> DataFrame:
    """Bring the state at ``folder`` up to date with the files listed, in landing order.

    Files taken in by an earlier run are skipped. Of rows with the same
    transaction id the last landed counts, in both tables; transactions that
    fail the basic rules are set aside with the reason and replace nothing.
    Returns one row per account whose transactions, or their side rows,
    changed in any column, with its features over what counts now; ``change``
    is "new", "updated" or "removed" (no transaction left). Without new files
    nothing is written and the last run's accounts are returned.
    """
    runs = Runs(spark, folder)
    new = {kind: {file: file_state(spark, file) for file in files}
           for kind, files in (("transactions", transaction_files), ("side", side_files))}
    new = {kind: {file: state for file, state in files.items() if state not in runs.inputs} for kind, files in new.items()}
    if runs.paths and not any(new.values()):
        return runs.part("features")
    path = runs.new_path()

    clean, bad = split_quarantine(_landed(spark, list(new["transactions"]), SCHEMAS["transactions"]))
    bad.drop(*PLACE).write.parquet(f"{path}/quarantine")
    _changed(clean, runs.current("transactions", ID), F.col(f"_old.{KEY}").alias("_owner")).write.parquet(
        f"{path}/moved")
    moved = spark.read.parquet(f"{path}/moved")
    moved.drop("_owner").write.parquet(f"{path}/transactions")
    _changed(_landed(spark, list(new["side"]), SCHEMAS["transactions_additional"]),
             runs.current("side", ID)).write.parquet(f"{path}/side")

    transactions, side = (runs.current(t, ID, f"{path}/{t}") for t in ("transactions", "side"))
    owners = transactions.join(spark.read.parquet(f"{path}/side").select(ID), on=ID, how="left_semi").select(KEY)
    touched = (moved.select(KEY).unionByName(moved.select(F.col("_owner").alias(KEY))).unionByName(owners)
               .where(F.col(KEY).isNotNull()).distinct())
    if runs.paths:
        transactions = transactions.join(touched, on=KEY, how="left_semi")
    else:  # the first run touches every account
        touched = moved.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    fresh = history_features(transactions, side)
    before = runs.current("features", KEY)
    known = (touched.limit(0) if before is None else before.where("change != 'removed'")).select(
        KEY, F.lit(True).alias("_known"))
    change = F.when(F.col("txn_count").isNull(), "removed").when(F.col("_known"), "updated").otherwise("new")
    (touched.join(fresh, on=KEY, how="left").join(known, on=KEY, how="left")
     .where(F.col("txn_count").isNotNull() | F.col("_known"))
     .select(KEY, change.alias("change"), F.coalesce("txn_count", F.lit(0)).alias("txn_count"), *FEATURES[1:])
     .write.parquet(f"{path}/features"))
    runs.commit(path, [state for files in new.values() for state in files.values()])
    return spark.read.parquet(f"{path}/features")


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current features of all accounts."""
    return Runs(spark, folder).current("features", KEY).where("change != 'removed'").select(KEY, *FEATURES)
