"""Incremental refresh of the per-account transaction feature table.

When new transaction files (and side-table files) land, only the accounts
they touch are recomputed, from all files so far, and upserted into the
versioned feature table; every other account keeps its row unchanged. An
account is touched when it owns a new transaction, or owns any transaction
that a new side-table row attaches to (a new side row changes how often that
transaction counts). Processed file names go into the table's manifest, so a
rerun with the same files is a no-op.

Recomputing touched accounts from full history keeps every statistic exact
(medians, standard deviations and distinct counts do not merge from partial
sums). The history scan is filtered to the touched accounts by a semi join,
so only their rows reach the aggregation shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.plans import txn_features as txf
from mulewatch.session import by_account
from mulewatch.sources.merge import current, refresh_features
from mulewatch.sources.transactions import enrich_transactions, parse_transactions

KEY = "account_id"
FEATURE_COLUMNS = txf.AMOUNT_COLUMNS + txf.COUNTERPARTY_COLUMNS[1:]


def account_features(transactions: DataFrame, side: DataFrame) -> DataFrame:
    """Amount statistics plus counterparty split per account, from raw transaction rows."""
    # Side rows only repeat transactions here, which neither distinct counts nor maxima notice.
    rows = by_account(enrich_transactions(parse_transactions(transactions), side).select(
        KEY, "ts_epoch", "amount", "abs_amt", "txn_type", "counterparty_id"), "account-history")
    return txf.txn_amount_stats(rows).join(txf.counterparty_split(rows), on=KEY, how="left").select(*FEATURE_COLUMNS)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def refresh_account_features(spark: SparkSession, table: str, transaction_files: Sequence[tuple[str, DataFrame]],
                             side_files: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Bring the feature table at ``table`` up to date with all files listed so far.

    ``transaction_files`` and ``side_files`` are ``(name, rows)`` pairs for
    every file that has landed, old and new. Files named in the manifest of
    the current version are already included; the rest are pending. The
    first run builds the whole table; later runs upsert touched accounts.
    """
    _, processed, _ = current(spark, table)
    done = set(processed)
    new_tx = [df for name, df in transaction_files if name not in done]
    new_side = [df for name, df in side_files if name not in done]
    pending = [name for name, _ in list(transaction_files) + list(side_files) if name not in done]
    all_tx = _union([df for _, df in transaction_files])
    all_side = _union([df for _, df in side_files])
    touched = []
    if new_tx:
        touched.append(_union(new_tx).select(KEY))
    if new_side:
        ids = _union(new_side).select("transaction_id").distinct()
        touched.append(all_tx.join(ids, on="transaction_id", how="left_semi").select(KEY))
    affected = _union(touched) if touched else all_tx.select(KEY).limit(0)

    def recompute(accounts: DataFrame) -> DataFrame:
        if not done:  # every account is touched
            return account_features(all_tx, all_side)
        a = accounts.select(F.col(KEY).alias("_touched"))
        rows = all_tx.join(a, all_tx[KEY].eqNullSafe(a["_touched"]), how="left_semi")
        return account_features(rows, all_side)

    return refresh_features(spark, table, pending, affected, recompute)
