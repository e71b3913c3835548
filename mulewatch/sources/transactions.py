"""Typed transaction rows: parsing the raw table and attaching the side table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions import epoch_seconds, nan_to_null, parse_event_time

PARSED_COLUMNS = ["transaction_id", "account_id", "ts", "ts_epoch", "mcc_code", "channel",
                  "amount", "abs_amt", "txn_type", "counterparty_id"]

SIDE_COLUMNS = ["balance_after_transaction", "transaction_sub_type", "latitude", "longitude"]


def parse_transactions(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed transactions: rows whose time text is readable, every repeat kept.

    ``ts`` is the parsed UTC time, ``ts_epoch`` its whole seconds, ``amount``
    has NaN turned to null and ``abs_amt`` is its absolute value. Other columns
    pass through unchanged (no case folding, no trimming), further ones only
    if named in ``keep``.
    """
    ts = parse_event_time("transaction_timestamp")
    amount = nan_to_null("amount")
    return (raw
            .select("transaction_id", "account_id", ts.alias("ts"), "mcc_code", "channel",
                    amount.alias("amount"), "txn_type", "counterparty_id", *keep)
            .where(F.col("ts").isNotNull())
            .select("transaction_id", "account_id", "ts", epoch_seconds("ts").alias("ts_epoch"),
                    "mcc_code", "channel", "amount", F.abs("amount").alias("abs_amt"),
                    "txn_type", "counterparty_id", *keep))


def unreadable_time_counts(raw: DataFrame) -> DataFrame:
    """One row: input rows, rows with a readable time, rows dropped for their time."""
    readable = parse_event_time("transaction_timestamp").isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(readable, 1)).alias("rows_kept"),
        F.count(F.when(~readable, 1)).alias("rows_dropped_unreadable_time"),
    )


def side_columns(side: DataFrame) -> DataFrame:
    """The side-table columns the features use, with NaN turned to null."""
    return side.select(
        "transaction_id",
        nan_to_null("balance_after_transaction").alias("balance_after_transaction"),
        "transaction_sub_type",
        nan_to_null("latitude").alias("latitude"),
        nan_to_null("longitude").alias("longitude"),
    )


def enrich_transactions(parsed: DataFrame, side: DataFrame) -> DataFrame:
    """Left-join parsed transactions to their side-table rows on transaction_id.

    A transaction with k side rows appears max(1, k) times; side rows without
    a transaction are dropped. Both sides are large facts keyed by a near
    unique id, so this is a shuffle (sort-merge) join; only the four side
    columns the features need are read.
    """
    return (parsed
            .join(side_columns(side), on="transaction_id", how="left")
            .select("transaction_id", "account_id", "ts", "ts_epoch", "amount", "abs_amt",
                    "txn_type", "channel", "mcc_code", "counterparty_id", *SIDE_COLUMNS))
