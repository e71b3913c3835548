"""Case files: what moved in the suspicious window of each flagged account, for the people who look into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.operators.ordered import row_positions

KEY = "account_id"


def open_cases(windows: DataFrame) -> DataFrame:
    """Accounts with a suspicious window, ranked by score (ties by account id)."""
    cases = windows.where("suspicious_start != ''").select(
        KEY, F.col("is_mule").alias("score"), "suspicious_start", "suspicious_end", "rule", (-F.col("is_mule")).alias("_order"))
    return row_positions(cases, [], "_order", [KEY]).select(
        KEY, (F.col("pos") + 1).cast("int").alias("case_rank"), "score", "suspicious_start", "suspicious_end", "rule")


def case_transactions(cases: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each different transaction of the cases' accounts up to the end of their window.

    ``in_window`` tells those inside, both ends included, from earlier ones.
    """
    start, end = (F.to_timestamp(f"suspicious_{side}", "yyyy-MM-dd'T'HH:mm:ss") for side in ("start", "end"))
    spans = cases.select(KEY, "case_rank", start.alias("_start"), end.alias("_end"))
    return (parsed.join(spans, on=KEY).where(F.col("ts") <= F.col("_end")).distinct()
            .withColumn("in_window", F.col("ts") >= F.col("_start")).drop("_start", "_end"))


def case_files(cases: DataFrame, rows: DataFrame, train_labels: DataFrame) -> DataFrame:
    """One row per case with what moved in its window, with whom, and how much of it with known mules.

    Rows are summed by counterparty first, which spreads a busy account and
    tells whether it dealt with one before the window. Sums skip nulls.
    """
    inside, amount = F.col("in_window"), F.col("abs_amt")

    def total(where):
        return F.coalesce(F.sum(F.when(where, amount)), F.lit(0.0))

    parties = rows.groupBy(KEY, "counterparty_id").agg(
        F.count(F.when(inside, 1)).alias("n"), total(inside).alias("amt"), total(inside & (F.col("txn_type") == "C")).alias("credit"),
        total(inside & (F.col("txn_type") == "D")).alias("debit"), F.count(F.when(~inside, 1)).alias("earlier")).where("n > 0")
    mules = train_labels.where("is_mule = 1").select(F.col(KEY).alias("counterparty_id"), F.lit(True).alias("mule"))
    named = F.col("counterparty_id").isNotNull()
    moved = parties.join(mules, on="counterparty_id", how="left").groupBy(KEY).agg(
        F.sum("n").alias("txn_count"), F.sum("credit").alias("credit_amt"), F.sum("debit").alias("debit_amt"),
        F.count("counterparty_id").alias("n_counterparties"),
        F.count(F.when(named & (F.col("earlier") == 0), 1)).alias("new_counterparties"),
        F.sum(F.when(F.col("mule"), F.col("amt")).otherwise(0.0)).alias("mule_amt"),
        F.min_by("counterparty_id", F.when(named, F.struct(-F.col("amt"), "counterparty_id"))).alias("top_counterparty"))
    found = cases.join(moved, on=KEY, how="left").na.fill(0, [c for c in moved.columns if c not in (KEY, "top_counterparty")])
    return found.select(*cases.columns, *moved.columns[1:])
