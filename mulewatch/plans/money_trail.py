"""Where the money of known mules goes, as long as it is passed on within a day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.operators.ordered import carry_last
from mulewatch.plans.sql_snippets import PARSED_SQL
from mulewatch.session import materialize

KEY = "account_id"
DAY = 86_400


def transfers(parsed: DataFrame) -> DataFrame:
    """Each payment between two different accounts once: payer, receiver and time."""
    credit, debit = F.col("txn_type") == "C", F.col("txn_type") == "D"
    return (parsed.where(credit | debit)
            .select(F.when(credit, F.col("counterparty_id")).otherwise(F.col(KEY)).alias("payer"),
                    F.when(credit, F.col(KEY)).otherwise(F.col("counterparty_id")).alias("receiver"), "ts_epoch")
            .where(F.col("payer") != F.col("receiver")).distinct())


def _passed_on(paid: DataFrame, received: DataFrame, within: int) -> DataFrame:
    """Transfers made up to ``within`` seconds after their payer received one of ``received``.

    Each payment looks up the last receipt at or before it, so no payment is
    ever paired with all receipts of a busy account.
    """
    receipts = received.select(F.col("receiver").alias("payer"), F.lit(None).cast("string").alias("receiver"),
                               "ts_epoch", F.lit(0).alias("_paid"), F.col("ts_epoch").alias("_got")).distinct()
    payments = paid.join(receipts.select("payer"), on="payer", how="left_semi").select(
        "payer", "receiver", "ts_epoch", F.lit(1).alias("_paid"), F.lit(None).cast("long").alias("_got"))
    looked_up = carry_last(receipts.unionByName(payments), ["payer"], ["ts_epoch", "_paid"], "_got", "_last")
    return (looked_up.where((F.col("_paid") == 1) & (F.col("ts_epoch") - F.col("_last") <= within))
            .select("payer", "receiver", "ts_epoch"))


def mule_money_trail(parsed: DataFrame, train_labels: DataFrame, within: int = DAY) -> DataFrame:
    """How many transfers away from a known mule each receiver of its money lies.

    A trail starts with a payment of a known mule; each next payment is made
    by the receiver of the one before, at the same time or up to ``within``
    seconds later. One row per ``node`` at the end of some trail: ``hops`` is
    the length of the shortest, ``first_ts`` the earliest end of those, and
    ``label`` the node's own (-1 if it has none). Mules can be receivers too.

    The search goes from transfer to transfer, since the same account may pass
    on one receipt and not another. It takes one step per hop and ends when no
    transfer is new, so cycles end too.
    """
    every = materialize(transfers(parsed), "transfers")
    mules = train_labels.where("is_mule = 1").select(F.col(KEY).alias("payer"))
    reached = [materialize(every.join(mules, on="payer", how="left_semi"), "trail")]
    while not reached[-1].isEmpty():
        known = reduce(DataFrame.unionByName, reached)
        reached.append(materialize(_passed_on(every, reached[-1], within).join(
            known, on=["payer", "receiver", "ts_epoch"], how="left_anti"), "trail"))
    ends = reduce(DataFrame.unionByName, [
        step.groupBy(F.col("receiver").alias("node")).agg(F.min("ts_epoch").alias("first_ts"))
        .withColumn("hops", F.lit(i)) for i, step in enumerate(reached, 1)])
    nodes = ends.groupBy("node").agg(F.min(F.struct("hops", "first_ts")).alias("end"))
    labels = train_labels.select(F.col(KEY).alias("node"), F.col("is_mule").alias("label"))
    return nodes.join(labels, on="node", how="left").select(
        "node", "end.hops", "end.first_ts", F.coalesce("label", F.lit(-1)).alias("label"))


MULE_MONEY_TRAIL_SQL = rf"""
with recursive t as (
  select distinct case txn_type when 'C' then counterparty_id else account_id end as payer,
    case txn_type when 'C' then account_id else counterparty_id end as receiver, ts_epoch
  from ({PARSED_SQL}) where txn_type in ('C', 'D') and account_id <> counterparty_id),
trail as (
  select receiver, ts_epoch, 1 as hops from t join train_labels on payer = account_id and is_mule = 1
  union
  select t.receiver, t.ts_epoch, trail.hops + 1 from trail join t
    on t.payer = trail.receiver and t.ts_epoch between trail.ts_epoch and trail.ts_epoch + 86400 and trail.hops < 60),
shortest as (select receiver, min(hops) as hops from trail group by receiver)
select s.receiver as node, s.hops, min(trail.ts_epoch) as first_ts, coalesce(any_value(is_mule), -1) as label
from shortest s join trail on trail.receiver = s.receiver and trail.hops = s.hops
left join train_labels l on l.account_id = s.receiver group by s.receiver, s.hops
"""
