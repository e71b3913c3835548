"""Entry points: one job per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Each
job reads what it needs lazily and returns a DataFrame; nothing is collected.
Jobs that must write (compaction, upserts, exports, streams) write under the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.operators import graph as graph_ops
from mulewatch.operators import metrics, quality
from mulewatch.plans import checks, geo, labels, salary, static, temporal, windows
from mulewatch.plans import graph_features as gf
from mulewatch.plans import txn_features as txf
from mulewatch.session import ensure_utc, materialize, scratch_path, shared_dir
from mulewatch.sources.compact import file_state
from mulewatch.sources.tables import TABLES, Tables, table_path
from mulewatch.sources.transactions import enrich_transactions as _enrich
from mulewatch.sources.transactions import parse_transactions as _parse
from mulewatch.sources.transactions import unreadable_time_counts

LOG = logging.getLogger("mulewatch")


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, data_dir)


def _kept_folder(spark: SparkSession, data_dir: str, job: str, table: str = "transactions") -> str:
    """The shared folder in which a job keeps its state between runs over the same table."""
    state = file_state(spark, table_path(data_dir, table))
    return f"{shared_dir(spark)}/{job}-{hashlib.sha256(state.encode()).hexdigest()[:16]}"


def parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse(_tables(spark, data_dir).transactions)


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _enrich(_parse(t.transactions), t.transactions_additional)


# --- transactions -----------------------------------------------------------

def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows with a readable time; the number of dropped rows is logged."""
    counts = unreadable_time_counts(_tables(spark, data_dir).transactions).first()
    LOG.warning("%d of %d rows dropped for an unreadable time", counts.rows_dropped_unreadable_time, counts.rows_in)
    return parsed_rows(spark, data_dir)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed transactions with balance, sub-type and coordinates attached."""
    return enriched_rows(spark, data_dir)


def txn_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account count, amount statistics, credit/debit totals, first/last time."""
    return txf.txn_amount_stats(enriched_rows(spark, data_dir))


def txn_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account structuring, round, night, UPI, cash, month-edge and large counts."""
    return txf.txn_pattern_counts(enriched_rows(spark, data_dir))


def balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account balance minimum, maximum, mean, spread and latest value."""
    return txf.balance_stats(enriched_rows(spark, data_dir))


def counterparty_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account distinct credit/debit counterparties and largest credit/debit."""
    return txf.counterparty_split(parsed_rows(spark, data_dir))


def activity_days_mcc_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account active days, merchant codes, months and in-code amount spread."""
    return txf.activity_days_mcc_spread(parsed_rows(spark, data_dir))


def txn_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed per-account ratios over the transaction aggregates."""
    return txf.txn_ratio_features(enriched_rows(spark, data_dir), parsed_rows(spark, data_dir))


def txn_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole per-account transaction feature table."""
    return txf.txn_feature_table(enriched_rows(spark, data_dir), parsed_rows(spark, data_dir))


def enriched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched row count per account (the account set of the transaction features)."""
    return enriched_rows(spark, data_dir).groupBy("account_id").count().withColumnRenamed("count", "txn_count")


# --- temporal ---------------------------------------------------------------

def activity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account first and last time, row count and active span."""
    return temporal.activity_bounds(parsed_rows(spark, data_dir))


def dormancy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account longest silence, its share of the span and the reactivation flag."""
    return temporal.dormancy_gap(parsed_rows(spark, data_dir))


def around_mobile_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account activity before and after the last mobile-number update."""
    t = _tables(spark, data_dir)
    return temporal.around_mobile_update(_parse(t.transactions), t.accounts)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and amount per account and calendar month."""
    return temporal.monthly_activity(parsed_rows(spark, data_dir))


def peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account busiest run of three observed months."""
    return temporal.peak_window(temporal.monthly_activity(parsed_rows(spark, data_dir)))


def suspicious_window_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account suspicious window from the peak months and the mobile update."""
    t = _tables(spark, data_dir)
    parsed = _parse(t.transactions)
    return temporal.suspicious_window_peak(
        temporal.activity_bounds(parsed), temporal.peak_window(temporal.monthly_activity(parsed)),
        temporal.around_mobile_update(parsed, t.accounts), t.accounts)


def temporal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole per-account temporal feature table."""
    t = _tables(spark, data_dir)
    return temporal.temporal_feature_table(_parse(t.transactions), t.accounts)


def temporal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dormancy, spike and window counts among positives and all accounts."""
    t = _tables(spark, data_dir)
    return temporal.temporal_report(temporal.temporal_feature_table(_parse(t.transactions), t.accounts),
                                    t.train_labels)


# --- location ---------------------------------------------------------------

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return geo.location_cells(t.transactions, t.transactions_additional)


def location_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted two-decimal grid cells per account."""
    return _cells(spark, data_dir)


def location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account geo count, distinct cells, entropy and home cell."""
    return geo.location_profile(_cells(spark, data_dir))


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account largest and mean distance of visited cells from home."""
    return geo.distance_from_home(_cells(spark, data_dir))


def geo_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account largest distance between two of its most used cells."""
    return geo.geo_spread(_cells(spark, data_dir))


def geo_txn_ratio_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location features for every account with transactions."""
    return geo.geo_feature_table(enriched_counts(spark, data_dir), _cells(spark, data_dir))


def geo_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole per-account location feature table."""
    return geo.geo_feature_table(enriched_counts(spark, data_dir), _cells(spark, data_dir))


def geo_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with a spread above 500 km, per label."""
    feats = geo.geo_feature_table(enriched_counts(spark, data_dir), _cells(spark, data_dir))
    return geo.geo_wide_report(feats, _tables(spark, data_dir).train_labels)


# --- recurring credits and pass-through -------------------------------------

def monthly_large_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month, the large credits that could be salary."""
    return salary.monthly_large_credits(parsed_rows(spark, data_dir))


def salary_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account salary months, day regularity and the salary flag."""
    return salary.salary_pattern(salary.monthly_large_credits(parsed_rows(spark, data_dir)))


def post_salary_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debits right after salary credits, drain ratio and mule signal."""
    return salary.post_salary_drain(parsed_rows(spark, data_dir))


def salary_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole per-account recurring-credit feature table."""
    return salary.salary_feature_table(parsed_rows(spark, data_dir))


def rapid_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, money credited and debited again within 24 hours."""
    return salary.rapid_passthrough(parsed_rows(spark, data_dir))


# --- money-flow graph -------------------------------------------------------

def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return gf.flow_edges(_tables(spark, data_dir).transactions)


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed money-flow edges with total weight and row count."""
    return _edges(spark, data_dir)


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-node in/out degree and strength."""
    return gf.node_degrees(_edges(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of every node."""
    return gf.pagerank(_edges(spark, data_dir))


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient in the undirected view."""
    return graph_ops.clustering(gf.weighted(_edges(spark, data_dir)))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components labelled by their smallest node id."""
    return graph_ops.connected_components(gf.weighted(_edges(spark, data_dir)))


def neighbor_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, known-mule neighbours and their share."""
    return gf.neighbor_label_share(_edges(spark, data_dir), _tables(spark, data_dir).train_labels)


def community_mule_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connected component, the mule share among labelled members."""
    comps = graph_ops.connected_components(gf.weighted(_edges(spark, data_dir)))
    return gf.community_mule_density(comps.select("node", F.col("component_id").alias("community_id")), _tables(spark, data_dir).train_labels)


def avg_neighbor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, the mean PageRank of its neighbours."""
    edges = _edges(spark, data_dir)
    return gf.avg_neighbor_pagerank(edges, gf.pagerank(edges))


def _account_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_rows(spark, data_dir).select("account_id").distinct()


def graph_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph features for every account with transactions."""
    t = _tables(spark, data_dir)
    return gf.graph_account_features(_account_spine(spark, data_dir), _edges(spark, data_dir), t.train_labels)


def graph_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole per-account money-flow graph feature table."""
    return graph_account_features(spark, data_dir)


def graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph size, components and the mule rate in high-mule communities."""
    t = _tables(spark, data_dir)
    edges = _edges(spark, data_dir)
    comps = graph_ops.connected_components(gf.weighted(edges))
    part = comps.select("node", F.col("component_id").alias("community_id"))
    feats = gf.graph_account_features(_account_spine(spark, data_dir), edges, t.train_labels, part)
    return gf.graph_report(edges, comps, feats, t.train_labels)


# --- static account features and label profiles -----------------------------

def _master_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return static.static_master(_tables(spark, data_dir)).where(F.col("is_mule").isNotNull())


def master_static_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static features per labelled and test account from the dimension star join.

    The master table of labelled accounts and the static table of test
    accounts are written with all dimension columns.
    """
    master = static.static_master(_tables(spark, data_dir))
    parts = [materialize(master.where(f"is_mule is {known}"), name)
             for known, name in (("not null", "master-labelled"), ("null", "static-test"))]
    return parts[0].unionByName(parts[1]).select(*static.STATIC_COLUMNS)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the categorical account attributes."""
    return static.label_encode(static.static_master(_tables(spark, data_dir)))


def branch_collusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches whose labelled accounts are mostly mules."""
    t = _tables(spark, data_dir)
    flagged = static.collusion_branches(t.train_labels, t.accounts)
    return (flagged.join(t.branches.select("branch_code", "branch_type"), on="branch_code", how="left")
            .select("branch_code", "labelled", "mules", "mule_rate", "branch_type"))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label totals, mules per alert reason and per flagging branch."""
    t = _tables(spark, data_dir)
    return labels.label_summary(t.train_labels, t.test_accounts)


def flag_dates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mule flags per calendar month."""
    return labels.flag_dates_by_month(_tables(spark, data_dir).train_labels)


def category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mule rate per value of each categorical attribute, ranked by spread."""
    return labels.category_rates(_master_train(spark, data_dir))


def age_bucket_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mule rate by bucket of account age, mobile-update and KYC recency."""
    return labels.age_bucket_rates(_master_train(spark, data_dir))


def winsorised_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label density histogram of average balance clipped to its 1%-99% range."""
    return labels.winsorised_histogram(_master_train(spark, data_dir))


def describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics and quartiles per label."""
    t = _tables(spark, data_dir)
    return labels.describe_by_label(_parse(t.transactions), t.train_labels)


def crosstab_share_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel, type and hour shares within mule and legitimate transactions."""
    t = _tables(spark, data_dir)
    return labels.crosstab_share_by_label(_parse(t.transactions), t.train_labels)


def exact_amount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence and mule rate of listed round amounts."""
    t = _tables(spark, data_dir)
    return labels.exact_amount_rates(spark, _parse(t.transactions), t.train_labels)


def reason_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert reason, mule count and average static measures."""
    return labels.reason_profile(_master_train(spark, data_dir))


def hard_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mules without an obvious static signal."""
    return labels.hard_positives(_master_train(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts, rate and positive class weight."""
    return labels.class_balance(_tables(spark, data_dir).train_labels)


def label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weights for doubtful positives times the class weight."""
    t = _tables(spark, data_dir)
    return labels.label_weights(t.train_labels, t.prior_scores)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five label-balanced folds, fixed by seed."""
    return labels.stratified_folds(_tables(spark, data_dir).train_labels)


def seeded_account_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of up to 1000 labelled accounts per label."""
    return labels.seeded_account_sample(_tables(spark, data_dir).train_labels)


def systematic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fourth transaction by the number in its id."""
    return labels.systematic_sample(_tables(spark, data_dir).transactions)


# --- data quality -----------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table read with the schema stored in its files (for checks of that schema)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every column of the transactions table."""
    return quality.null_rates(_raw(spark, data_dir, "transactions"), "transactions")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each transaction channel, nulls included."""
    return quality.value_counts(_raw(spark, data_dir, "transactions"), "channel")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, balance and coordinate summaries with null and negative counts."""
    t = _raw(spark, data_dir, "transactions")
    a = _raw(spark, data_dir, "transactions_additional")
    return quality.numeric_summary([("transactions.amount", t, "amount"),
                                    ("transactions_additional.balance_after_transaction", a,
                                     "balance_after_transaction"),
                                    ("transactions_additional.latitude", a, "latitude"),
                                    ("transactions_additional.longitude", a, "longitude")])


def table_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and stored schema of each input table."""
    return quality.table_meta(spark, {name: _raw(spark, data_dir, name) for name in TABLES})


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and shared join keys between related tables."""
    t = _tables(spark, data_dir)
    return quality.key_overlap([
        ("transactions", t.transactions, "transactions_additional", t.transactions_additional, "transaction_id"),
        ("transactions", t.transactions, "accounts", t.accounts, "account_id"),
        ("customer_account_linkage", t.customer_account_linkage, "accounts", t.accounts, "account_id"),
        ("customer_account_linkage", t.customer_account_linkage, "customers", t.customers, "customer_id"),
        ("train_labels", t.train_labels, "test_accounts", t.test_accounts, "account_id"),
        ("accounts", t.accounts, "train_labels", t.train_labels, "account_id"),
    ])


def key_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of every account id in the label, test, account and transaction tables."""
    t = _tables(spark, data_dir)
    return quality.key_set_ops({"in_labels": t.train_labels, "in_test": t.test_accounts,
                                "in_accounts": t.accounts, "in_transactions": t.transactions})


def dimension_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable and placeholder dates per dimension date column."""
    t = _tables(spark, data_dir)
    cols = [("accounts", t.accounts, c) for c in ["account_opening_date", "last_mobile_update_date",
                                                  "last_kyc_date", "freeze_date", "unfreeze_date"]]
    cols += [("customers", t.customers, c) for c in ["date_of_birth", "relationship_start_date"]]
    cols += [("demographics", t.demographics, c) for c in ["address_last_update_date",
                                                           "passbook_last_update_date"]]
    return quality.date_quality(cols)


def validate_consolidated(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Pass/fail report of the fixed checks over the transaction tables, also written as a table.

    With ``strict``, a failed check raises after the report is written.
    """
    report = materialize(checks.validate_consolidated(spark, _raw(spark, data_dir, "transactions"),
                                                      _raw(spark, data_dir, "transactions_additional")), "validation")
    return quality.fail_on_errors(report) if strict else report


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids repeated in either table and whether the copies are identical."""
    t = _tables(spark, data_dir)
    return checks.duplicate_transactions(t.transactions, t.transactions_additional)


def quarantine_bad_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that fail the basic rules, with the first failed rule; both halves are written as tables."""
    clean, bad = checks.quarantine_bad_transactions(_tables(spark, data_dir).transactions)
    materialize(clean, "transactions-clean")
    return materialize(bad, "transactions-quarantine")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-order arrival per block of file positions."""
    return checks.late_arrival_profile(_tables(spark, data_dir).transactions)


# --- scores and metrics -----------------------------------------------------

def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior scores of labelled accounts with their label."""
    t = _tables(spark, data_dir)
    return (t.prior_scores.join(t.train_labels.select("account_id", F.col("is_mule").alias("label")),
                                on="account_id", how="inner")
            .where(F.col("score").isNotNull()))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of prior scores per fold (null fold as its own group) and overall."""
    scored = _scored(spark, data_dir)
    rows = (scored.select("score", "label", F.lit("fold").alias("scope"), "fold")
            .unionByName(scored.select("score", "label", F.lit("all").alias("scope"),
                                       F.lit(None).cast("int").alias("fold"))))
    rows = rows.withColumn("_g", metrics.group_key("scope", "fold"))
    keys = rows.select("_g", "scope", "fold").distinct()
    res = metrics.auc(metrics.class_counts(rows, ["_g"]), ["_g"])
    return keys.join(res, on="_g").select("scope", "fold", "n_pos", "n_neg", "auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of prior scores over all labelled accounts."""
    scored = _scored(spark, data_dir)
    ap = metrics.average_precision(metrics.class_counts(scored, []), [])
    n = scored.agg(F.count(F.lit(1)).alias("n_rows"))
    return n.unionByName(ap, allowMissingColumns=True).agg(F.first("n_rows", True).alias("n_rows"),
                                                           F.first("ap", True).alias("ap"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct prior score."""
    return metrics.pr_curve(metrics.class_counts(_scored(spark, data_dir), []), [])


def f1_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 over a 200-point threshold grid with the best threshold flagged."""
    return metrics.f1_grid(metrics.class_counts(_scored(spark, data_dir), []), [], n=200)


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold AUC, average precision and best F1 (100 thresholds), and their mean."""
    scored = _scored(spark, data_dir).where(F.col("fold").isNotNull())
    counts = metrics.class_counts(scored, ["fold"])
    a = metrics.auc(counts, ["fold"]).select("fold", "auc")
    ap = metrics.average_precision(counts, ["fold"])
    f1 = (metrics.f1_grid(counts, ["fold"], n=100).where("is_best")
          .select("fold", F.col("f1").alias("best_f1"), F.col("threshold").alias("best_threshold")))
    n = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n_rows"))
    per = n.join(a, on="fold", how="left").join(ap, on="fold", how="left").join(f1, on="fold", how="left")
    mean = per.agg(F.lit(None).cast("int").alias("fold"), F.sum("n_rows").alias("n_rows"), F.avg("auc").alias("auc"),
                   F.avg("ap").alias("ap"), F.avg("best_f1").alias("best_f1"),
                   F.avg("best_threshold").alias("best_threshold"))
    return per.select("fold", "n_rows", "auc", "ap", "best_f1", "best_threshold").unionByName(mean)


def separation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mule against legitimate means and a rank-sum test per transaction feature."""
    t = _tables(spark, data_dir)
    feats = txf.txn_amount_stats(_enrich(_parse(t.transactions), t.transactions_additional))
    numeric = [c for c in feats.columns if c != "account_id"]
    j = feats.join(t.train_labels.select("account_id", F.col("is_mule").alias("label")), on="account_id")
    long = j.select("label", *[F.col(c).cast("double").alias(c) for c in numeric]) \
        .unpivot("label", numeric, "feature", "value")
    return metrics.rank_sum_test(long)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated prior scores from a monotone fit on labelled accounts."""
    from mulewatch.plans import model
    t = _tables(spark, data_dir)
    return model.isotonic_calibration(t.prior_scores, t.train_labels)


def _txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    e = enriched_rows(spark, data_dir)
    return e.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("abs_amt").alias("total_abs_amt"),
        F.count(F.when(F.col("txn_type") == "C", 1)).alias("credit_count"),
        F.count(F.when(F.col("txn_type") == "D", 1)).alias("debit_count"))


def missed_positive_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mules scored below 0.05 against caught mules, by their transaction profile."""
    t = _tables(spark, data_dir)
    pos = (t.train_labels.where(F.col("is_mule") == 1).select("account_id")
           .join(t.prior_scores.where(F.col("score").isNotNull()).select("account_id", "score"), on="account_id"))
    j = pos.join(_txn_counts(spark, data_dir), on="account_id", how="left")
    grp = F.when(F.col("score") < 0.05, "missed").otherwise("caught")
    return j.groupBy(grp.alias("group")).agg(
        F.count(F.lit(1)).alias("accounts"), F.avg("txn_count").alias("mean_txn_count"),
        F.avg("total_abs_amt").alias("mean_total_abs_amt"), F.avg("credit_count").alias("mean_credit_count"),
        F.avg("debit_count").alias("mean_debit_count"))


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of mules, legitimate and unlabelled accounts side by side; the tagged transactions are written."""
    t = _tables(spark, data_dir)
    return labels.monthly_by_tag(materialize(labels.tag_transactions(_parse(t.transactions), t.train_labels),
                                             "transactions-tagged"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each transaction feature of the test accounts has moved from the labelled ones."""
    from mulewatch.plans import drift
    t = _tables(spark, data_dir)
    return drift.feature_drift(txn_ratio_features(spark, data_dir), t.train_labels, t.test_accounts)


def leak_free_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch, neighbour and network risk per account, from the mules of other folds alone."""
    from mulewatch.plans import fold_risk
    t = _tables(spark, data_dir)
    edges = materialize(gf.weighted(_edges(spark, data_dir)), "flow-edges")
    return fold_risk.leak_free_features(t.train_labels, t.test_accounts, t.prior_scores, t.accounts, edges)


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly account snapshots from what was known by then, with the later flag as target."""
    from mulewatch.plans import panel
    return panel.point_in_time_panel(parsed_rows(spark, data_dir), _tables(spark, data_dir).train_labels)


def mule_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers of mule money that was passed on within 24 hours, by number of transfers."""
    from mulewatch.plans import money_trail
    return money_trail.mule_money_trail(parsed_rows(spark, data_dir), _tables(spark, data_dir).train_labels)


# --- suspicious windows -----------------------------------------------------

def _window_inputs(spark: SparkSession, data_dir: str, spine: DataFrame) -> DataFrame:
    t = _tables(spark, data_dir)
    return windows.window_inputs(spine, t.prior_scores, *_window_parts(spark, data_dir))


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rule-based suspicious window per test account."""
    t = _tables(spark, data_dir)
    return windows.assign_windows(_window_inputs(spark, data_dir, t.test_accounts))


def case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved in each flagged account's window, with whom; the transactions behind it are written."""
    from mulewatch.plans import cases
    found = materialize(cases.open_cases(assign_windows(spark, data_dir)), "cases")
    rows = materialize(cases.case_transactions(found, parsed_rows(spark, data_dir)), "case-transactions")
    return cases.case_files(found, rows, _tables(spark, data_dir).train_labels)


def window_flag_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline windows from flag dates or the middle half of activity."""
    t = _tables(spark, data_dir)
    parsed = _parse(t.transactions)
    bounds = parsed.groupBy("account_id").agg(F.min("ts_epoch").alias("first_ts"), F.max("ts_epoch").alias("last_ts"))
    return windows.window_flag_date(t.test_accounts, t.prior_scores, bounds, t.train_labels)


def window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length statistics of assigned windows per rule."""
    return windows.window_report(assign_windows(spark, data_dir))


def window_iou(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of predicted and flag-date windows per labelled mule."""
    t = _tables(spark, data_dir)
    predicted = windows.assign_windows(_window_inputs(spark, data_dir, t.train_labels))
    return windows.window_iou(predicted, t.train_labels)


def window_iou_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean overlap of assigned and labelled windows per fold and over all labelled mules."""
    t = _tables(spark, data_dir)
    return windows.window_iou_report(window_iou(spark, data_dir), t.train_labels, t.prior_scores)


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, predicted mules, windows given and score range of the scored test accounts."""
    t = _tables(spark, data_dir)
    w = assign_windows(spark, data_dir)
    low = (t.train_labels.where(F.col("is_mule") == 1).join(t.prior_scores, on="account_id")
           .where(F.col("score") < 0.05).count())
    return w.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_mule") >= windows.THRESHOLD, 1)).alias("predicted"),
        (F.count(F.when(F.col("is_mule") >= windows.THRESHOLD, 1)) / F.count(F.lit(1))).alias("predicted_share"),
        F.count(F.when(F.col("suspicious_start") != "", 1)).alias("with_window"),
        F.min("is_mule").alias("min_score"), F.max("is_mule").alias("max_score"),
        F.lit(low).cast("long").alias("low_confidence_positives"))


def score_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored windows as one CSV file with a header and read it back."""
    path = windows.write_scores_csv(assign_windows(spark, data_dir), scratch_path(spark, "scores-csv"))
    return windows.read_scores_csv(spark, path)


# --- model ------------------------------------------------------------------

def _feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from mulewatch.plans import model
    t = _tables(spark, data_dir)
    parsed = _parse(t.transactions)
    enriched = _enrich(parsed, t.transactions_additional)
    master = static.static_master(t)
    spine = master.select("account_id", "is_mule")
    txn = txf.txn_feature_table(enriched, parsed).drop("activity_span_days")
    temp = temporal.temporal_feature_table(parsed, t.accounts).select(
        "account_id", "dormancy_gap_days", "dormancy_fraction", "is_dormant_reactivated", "pre_mobile_txn_count",
        "post_mobile_txn_count", "post_mobile_txn_ratio", "post_mobile_amt_ratio", "mobile_spike",
        "peak_txn_count", "peak_amt")
    counts = enriched.groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count"))
    geo_t = geo.geo_feature_table(counts, geo.location_cells(t.transactions, t.transactions_additional)).select(
        "account_id", "n_geo_txns", "n_unique_locations", "location_entropy", "geo_txn_ratio")
    graph_t = gf.graph_account_features(parsed.select("account_id").distinct(), gf.flow_edges(t.transactions),
                                        t.train_labels).select(
        "account_id", "is_high_mule_comm", "community_mule_density", "avg_neighbor_pagerank", "in_degree",
        "out_degree")
    sal = salary.salary_feature_table(parsed).select("account_id", "salary_month_count", "salary_regularity",
                                                     "has_salary_pattern")
    codes = static.label_encode(master)
    return model.feature_matrix(spine, [master, txn, temp, geo_t, graph_t, sal], codes)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input: every feature table joined to the train/test spine, coded and filled."""
    return _feature_matrix(spark, data_dir)


def _cv_inputs(spark: SparkSession, data_dir: str):
    """Written rows to train and score on, and the names of their features."""
    from mulewatch.plans import model
    t = _tables(spark, data_dir)
    rows, names = model.model_inputs(_feature_matrix(spark, data_dir), labels.stratified_folds(t.train_labels),
                                     labels.label_weights(t.train_labels, t.prior_scores))
    return materialize(rows, "model-inputs"), names


def _log_aucs(scores: DataFrame, train_labels: DataFrame) -> None:
    from mulewatch.plans import model
    for row in model.fold_aucs(scores, train_labels).orderBy("fold").collect():
        LOG.warning("fold %s: AUC %s", row.fold, row.auc)


def train_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores for labelled accounts and fold-averaged scores for test accounts."""
    from mulewatch.plans import model
    scores, _ = model.train_cv(_cv_inputs(spark, data_dir)[0])
    _log_aucs(scores, _tables(spark, data_dir).train_labels)
    return scores.select("account_id", "score", "fold")


def blend_two_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of two tree learners with the weight that maximises out-of-fold AUC."""
    from mulewatch.plans import model
    inputs, _ = _cv_inputs(spark, data_dir)
    (first, _), (second, _) = model.train_learners(inputs, [model.TreeParams(), model.SECOND_LEARNER])
    blended, aucs = model.blend(first, second, _tables(spark, data_dir).train_labels)
    for row in aucs.orderBy("w").collect():
        LOG.warning("weight %s: AUC %s", row.w, row.auc)
    return blended


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by the fold models' averaged, normalised gain importance."""
    from mulewatch.plans import model
    inputs, names = _cv_inputs(spark, data_dir)
    return model.feature_importance(model.train_cv(inputs)[1], names)


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every test account the model flags, how much each feature pushed its raw score up or down."""
    from mulewatch.plans import model
    inputs, names = _cv_inputs(spark, data_dir)
    scores, models = model.train_cv(inputs)
    explained = materialize(model.explain_flagged(inputs, names, scores, models, windows.THRESHOLD), "explanations")
    for row in (explained.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean"))
                .orderBy(F.desc("mean"), "feature").collect()):
        LOG.warning("%s: mean absolute contribution %.6f", row.feature, row["mean"])
    return explained


def retrain_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """New models, each stopped at its best AUC on a held-out fold of the earlier run, against that run's scores."""
    from mulewatch.plans import model
    t = _tables(spark, data_dir)
    weights = labels.label_weights(t.train_labels, t.prior_scores).select(
        "account_id", F.col("class_weight").alias("row_weight"))
    folds = t.prior_scores.where("score is not null")
    rows, _ = model.model_inputs(_feature_matrix(spark, data_dir), folds, weights)
    scores, models = model.train_cv(materialize(rows, "model-inputs"), model.RETRAINING)
    return model.compare_runs(scores, models, folds, t.train_labels)


def final_scoring_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated cross-validated scores and suspicious windows per test account, also written as CSV."""
    from mulewatch.plans import model
    t = _tables(spark, data_dir)
    scores, _ = model.train_cv(_cv_inputs(spark, data_dir)[0])
    _log_aucs(scores, t.train_labels)
    calibrated = model.calibrate(scores, t.train_labels).select(
        "account_id", F.col("calibrated").alias("score"))
    inputs = windows.window_inputs(t.test_accounts, calibrated, *_window_parts(spark, data_dir))
    w = windows.assign_windows(inputs, threshold=windows.THRESHOLD)
    return windows.read_scores_csv(spark, windows.write_scores_csv(w, scratch_path(spark, "submission-csv")))


def _window_parts(spark: SparkSession, data_dir: str):
    t = _tables(spark, data_dir)
    parsed = _parse(t.transactions)
    bounds = parsed.groupBy("account_id").agg(F.min("ts_epoch").alias("first_ts"), F.max("ts_epoch").alias("last_ts"))
    temp = (temporal.dormancy_gap(parsed)
            .join(temporal.around_mobile_update(parsed, t.accounts), on="account_id", how="full")
            .join(temporal.peak_window(temporal.monthly_activity(parsed)), on="account_id", how="full"))
    return bounds, temp, temporal.mobile_update_times(t.accounts)


# --- compaction, upserts and streams ----------------------------------------

def compact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the transaction parts into one nullable-schema table (resumable)."""
    from mulewatch.sources.compact import compact
    ensure_utc(spark)
    return compact(spark, table_path(data_dir, "transactions"), _kept_folder(spark, data_dir, "transactions-full"))


def compact_transactions_additional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the side-table parts into one nullable-schema table (resumable)."""
    from mulewatch.sources.compact import compact
    ensure_utc(spark)
    return compact(spark, table_path(data_dir, "transactions_additional"),
                   _kept_folder(spark, data_dir, "side-full", "transactions_additional"))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose history the landed files changed, with refreshed features.

    The first files make up the state that the landed ones then change; runs
    over the same files find both done.
    """
    from mulewatch.plans import nightly
    ensure_utc(spark)
    folder = _kept_folder(spark, data_dir, "nightly")
    files = [[table_path(data_dir, f"{name}{landing}") for landing in ("", "_landing_2", "_landing_3")]
             for name in ("transactions", "transactions_additional")]
    nightly.take_in(spark, folder, *(f[:1] for f in files))
    return nightly.take_in(spark, folder, *files).select("account_id", "change", *nightly.FEATURES)


def transaction_dedup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arriving transaction files so each id appears once, the last arrival winning."""
    from mulewatch.sources.merge import merge_transactions
    t = _tables(spark, data_dir)
    files = sorted(t.transactions.inputFiles())
    batches = [(f, spark.read.schema(t.transactions.schema).parquet(f)) for f in files]
    return merge_transactions(spark, _kept_folder(spark, data_dir, "transactions-merged"), batches)


def _stream_glob(data_dir: str) -> str:
    """A glob naming the transaction files: a file stream source needs a folder or pattern."""
    return table_path(data_dir, "transactions")[:-1] + "[t]"


def counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account counters kept by a file stream over the transactions, read after the last file."""
    from mulewatch.streaming import accounts
    ensure_utc(spark)
    base = _kept_folder(spark, data_dir, "counters-stream")
    q = accounts.counters_stream(spark, _stream_glob(data_dir), f"{base}/out", f"{base}/checkpoint")
    accounts.run_to_end(q)
    return accounts.read_current(spark, f"{base}/out").select(*accounts.COUNTER_COLUMNS)


def dormancy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account last seen time and longest gap kept by a file stream, read after the last file."""
    from mulewatch.streaming import accounts
    ensure_utc(spark)
    base = _kept_folder(spark, data_dir, "dormancy-stream")
    q = accounts.dormancy_stream(spark, _stream_glob(data_dir), f"{base}/out", f"{base}/history",
                                 f"{base}/checkpoint")
    accounts.run_to_end(q)
    return accounts.read_current(spark, f"{base}/out").select("account_id", "last_seen_epoch", "max_gap_days")


def reactivation_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that woke up after more than 90 silent days, kept by a stream over all landed transaction files."""
    from mulewatch.streaming import alerts
    from mulewatch.streaming.accounts import run_to_end
    ensure_utc(spark)
    folder = _kept_folder(spark, data_dir, "reactivation-alerts")
    source = table_path(data_dir, "transactions{,_landing_2,_landing_3}")
    run_to_end(alerts.reactivation_stream(spark, source, f"{folder}/state", f"{folder}/checkpoint"))
    return alerts.current_alerts(spark, f"{folder}/state")


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity-based community of every graph node (final modularity is logged)."""
    parts, q = graph_ops.modularity_communities(gf.weighted(_edges(spark, data_dir)))
    LOG.warning("final modularity %.6f", q)
    return parts


def louvain_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of the money-flow graph, joined level by level until modularity no longer rises."""
    levels, qualities = graph_ops.community_levels(gf.weighted(_edges(spark, data_dir)))
    sizes = dict(levels.groupBy("level").agg(F.countDistinct("community_id")).collect())
    for level, q in enumerate(qualities, 1):
        LOG.warning("level %d: modularity %.6f, %d communities", level, q, sizes.get(level, 0))
    return levels


def bridge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose neighbours fall into two or more modularity communities."""
    edges = materialize(_edges(spark, data_dir), "flow-edges")
    parts, _ = graph_ops.modularity_communities(gf.weighted(edges))
    return gf.bridge_nodes(edges, parts)
