"""Upserts into consolidated tables: last-arrival-wins transaction merge and
the incremental refresh of the per-account transaction features.

State lives in versioned folders under one table folder: ``v-00001``,
``v-00002``, ... Each version is written in full by a Spark job and becomes
visible only when its manifest (the list of processed inputs) is written
after it, so a stop in the middle leaves the previous version current and a
rerun picks up where it stopped. Processed inputs are skipped, so rerunning
with the same inputs changes nothing. Nothing is ever deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.sources.compact import list_dirs, path_exists, read_text, write_text

KEY = "transaction_id"


def _versions(spark: SparkSession, table: str) -> list[str]:
    return [d for d in list_dirs(spark, table)
            if d.rsplit("/", 1)[-1].startswith("v-") and path_exists(spark, f"{d}/_MANIFEST")]


def current(spark: SparkSession, table: str) -> tuple[DataFrame | None, list[str], str | None]:
    """(current version's rows, processed inputs, its folder) or (None, [], None)."""
    versions = _versions(spark, table)
    if not versions:
        return None, [], None
    latest = versions[-1]
    manifest = json.loads(read_text(spark, f"{latest}/_MANIFEST"))
    return spark.read.parquet(f"{latest}/data"), manifest["processed"], latest


def _commit(spark: SparkSession, table: str, rows: DataFrame, processed: list[str]) -> DataFrame:
    existing = list_dirs(spark, table)
    nums = [int(d.rsplit("-", 1)[-1]) for d in existing if d.rsplit("/", 1)[-1].startswith("v-")]
    folder = f"{table}/v-{(max(nums) + 1 if nums else 1):05d}"
    rows.write.mode("errorifexists").parquet(f"{folder}/data")
    write_text(spark, f"{folder}/_MANIFEST", json.dumps({"processed": processed}))
    return spark.read.parquet(f"{folder}/data")


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (the latest arrival)."""
    cols = [c for c in rows.columns if c not in order]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order]))
    return rows.groupBy(key).agg(best.alias("_row")).select("_row.*")


def merge_transactions(spark: SparkSession, table: str, batches: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Upsert arriving batches (in order) so each transaction id appears once, latest arrival winning.

    ``batches`` are ``(name, rows)`` in arrival order; rows keep their order
    inside a batch (file order). Batches already in the manifest are skipped.
    All pending batches are merged in one job: the state keeps the ids no
    pending batch touches (anti join) plus, per pending id, its last arrival.
    """
    state, processed, _ = current(spark, table)
    pending = [(name, df) for name, df in batches if name not in processed]
    if not pending:
        return state
    arrivals = None
    for seq, (_, df) in enumerate(pending):
        tagged = df.withColumn("_batch", F.lit(len(processed) + seq)).withColumn(
            "_pos", F.monotonically_increasing_id())
        arrivals = tagged if arrivals is None else arrivals.unionByName(tagged)
    newest = latest_per_key(arrivals, KEY, ["_batch", "_pos"])
    merged = newest if state is None else state.join(newest.select(KEY), on=KEY, how="left_anti").unionByName(newest)
    return _commit(spark, table, merged, processed + [name for name, _ in pending])


def refresh_features(spark: SparkSession, table: str, new_inputs: Sequence[str],
                     affected_accounts: DataFrame, recompute: Callable[[DataFrame], DataFrame],
                     initial: DataFrame | None = None) -> DataFrame:
    """Upsert per-account features for the accounts touched by new inputs.

    ``recompute(accounts)`` returns fresh feature rows for the given
    accounts, computed from all inputs so far. Accounts without new rows keep
    their rows unchanged. Inputs already processed are skipped.
    """
    state, processed, _ = current(spark, table)
    if state is None and initial is not None:
        state = initial
    pending = [n for n in new_inputs if n not in processed]
    if not pending:
        return state
    touched = affected_accounts.select("account_id").distinct()
    fresh = recompute(touched)
    if state is None:
        merged = fresh
    else:
        # Null-safe key match, so a null account id is replaced like any other.
        t = touched.select(F.col("account_id").alias("_touched"))
        kept = state.join(t, state["account_id"].eqNullSafe(t["_touched"]), how="left_anti")
        merged = kept.unionByName(fresh)
    return _commit(spark, table, merged, processed + pending)
