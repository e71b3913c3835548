"""Label profiling, label-derived weights, folds and samples.

These jobs describe the training labels and how accounts with and without
the mule label differ. Everything is an aggregate or a join over the label
and static tables; quantiles and positions use the skew-safe operators in
``mulewatch.operators.ordered`` so that no label group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mulewatch.functions import parse_event_time, right_closed_bucket
from mulewatch.operators.ordered import exact_quantiles_by, row_positions
from mulewatch.plans.sql_snippets import PARSED_SQL

KEY = "account_id"

# Categorical account attributes compared between mules and legitimate accounts.
CATEGORY_ATTRIBUTES = [
    "account_status", "product_family", "scheme_code", "rural_branch", "kyc_compliant", "nomination_flag",
    "cheque_allowed", "cheque_availed", "pan_available", "aadhaar_available", "passport_available",
    "mobile_banking_flag", "internet_banking_flag", "atm_card_flag", "demat_flag", "credit_card_flag",
    "fastag_flag", "gender", "joint_account_flag", "nri_flag", "branch_type", "was_frozen", "pin_mismatch",
]

# Right-closed bucket edges and labels per measure.
AGE_BUCKETS = {
    "days_since_mobile_update": ([0, 30, 90, 180, 365, 730, 99999],
                                 ["<30d", "30-90d", "90-180d", "180-365d", "1-2yr", ">2yr"]),
    "account_age_days": ([0, 90, 180, 365, 730, 1825, 99999], ["<3m", "3-6m", "6-12m", "1-2yr", "2-5yr", ">5yr"]),
    "days_since_kyc": ([0, 180, 365, 730, 1825, 99999], ["<6m", "6-12m", "1-2yr", "2-5yr", ">5yr"]),
}

# Round amounts whose exact occurrence is profiled.
ROUND_AMOUNTS = [1000.0, 2000.0, 5000.0, 10000.0, 25000.0, 50000.0, 100000.0]

DOUBTFUL_REASON = "Round Amount Pattern"
LOW_SCORE = 0.05
DOUBTFUL_WEIGHT = 0.3
HASH_SLICE = 2.0 ** 52


def _hash_slices(c: Column) -> Column:
    """Top bits of a 64-bit hash: about 4096 evenly filled, order-preserving slices."""
    return F.floor(c / F.lit(HASH_SLICE))


def label_summary(train_labels: DataFrame, test_accounts: DataFrame, top_branches: int = 20) -> DataFrame:
    """Totals, mule counts per alert reason, and the branches flagging most mules."""
    lab = train_labels
    mules = lab.where(F.col("is_mule") == 1)
    totals = [
        lab.agg(F.lit("total").alias("kind"), F.lit("train").alias("value"), F.count(F.lit(1)).alias("n"),
                F.lit(None).cast("double").alias("share")),
        test_accounts.agg(F.lit("total").alias("kind"), F.lit("test").alias("value"), F.count(F.lit(1)).alias("n"),
                          F.lit(None).cast("double").alias("share")),
        lab.agg(F.lit("total").alias("kind"), F.lit("mules").alias("value"),
                F.count(F.when(F.col("is_mule") == 1, 1)).alias("n"), F.avg("is_mule").alias("share")),
        lab.agg(F.lit("total").alias("kind"), F.lit("legit").alias("value"),
                F.count(F.when(F.col("is_mule") == 0, 1)).alias("n"), F.lit(None).cast("double").alias("share")),
    ]
    reason = mules.groupBy(F.col("alert_reason").alias("value")).agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("reason").alias("kind"), "value", "n")
    branch = (mules.where(F.col("flagged_by_branch").isNotNull())
              .groupBy(F.col("flagged_by_branch").alias("value")).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col("value").asc()).limit(top_branches)
              .select(F.lit("branch").alias("kind"), "value", "n"))
    mule_count = mules.count()
    share = F.col("n") / F.lit(mule_count) if mule_count else F.lit(None).cast("double")
    shares = reason.unionByName(branch).select("kind", "value", "n", share.alias("share"))
    out = totals[0]
    for part in totals[1:]:
        out = out.unionByName(part)
    return out.unionByName(shares)


def flag_dates_by_month(train_labels: DataFrame) -> DataFrame:
    """Mule flags per calendar month, from readable flag times."""
    ts = parse_event_time("mule_flag_date")
    return (train_labels.where((F.col("is_mule") == 1) & ts.isNotNull())
            .groupBy(F.trunc(F.to_date(ts), "month").alias("month")).agg(F.count(F.lit(1)).alias("n")))


def category_rates(master_train: DataFrame, attributes: list[str] | None = None, top: int = 9) -> DataFrame:
    """Mule rate per value of each categorical attribute, with the attribute's spread and rank."""
    attributes = [a for a in (attributes or CATEGORY_ATTRIBUTES) if a in master_train.columns]
    long = master_train.select("is_mule", *[F.col(a).cast("string").alias(a) for a in attributes]) \
        .unpivot("is_mule", attributes, "attribute", "value").where(F.col("value").isNotNull())
    per = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("total"),
                                                 F.sum("is_mule").cast("long").alias("mules"))
    per = per.withColumn("mule_rate", F.col("mules") / F.col("total"))
    spread = per.groupBy("attribute").agg((F.max("mule_rate") - F.min("mule_rate")).alias("spread"))
    # One row per attribute, so ranking them in one window is bounded by the attribute count.
    ranked = spread.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("spread").desc(), F.col("attribute").asc())).cast("int"))
    return (per.join(ranked, on="attribute").withColumn("top9", F.col("rank") <= top)
            .select("attribute", "value", "total", "mules", "mule_rate", "spread", "rank", "top9"))


def age_bucket_rates(master_train: DataFrame) -> DataFrame:
    """Row count and mule rate per right-closed bucket of three day measures."""
    parts = []
    for measure, (edges, labels) in AGE_BUCKETS.items():
        label, ordinal = right_closed_bucket(measure, edges, labels)
        parts.append(master_train.select(F.lit(measure).alias("measure"), label.alias("bucket"),
                                         ordinal.alias("ordinal"), "is_mule"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return (long.where(F.col("bucket").isNotNull())
            .groupBy("measure", "bucket", "ordinal")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("is_mule").alias("mule_rate"))
            .select("measure", "bucket", "ordinal", "count", "mule_rate"))


def winsorised_histogram(master_train: DataFrame, column: str = "avg_balance", bins: int = 40,
                         lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Density histogram per label of ``column`` clipped to its ``lower``/``upper`` quantiles."""
    vals = master_train.select("is_mule", F.col(column).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = exact_quantiles_by(vals, [], "_x", {"_lo": lower, "_hi": upper}).first()
    lo = bounds["_lo"] if bounds else None
    hi = bounds["_hi"] if bounds else None
    width = (hi - lo) / bins if lo is not None else None
    clipped = vals.select("is_mule", "_x", F.lit(lo).cast("double").alias("_lo"), F.lit(hi).cast("double").alias("_hi"),
                          F.lit(width).cast("double").alias("_w")) \
        .withColumn("_c", F.least(F.greatest(F.col("_x"), F.col("_lo")), F.col("_hi")))
    bin_ix = F.when(F.col("_w") > 0, F.least(F.floor((F.col("_c") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1))) \
        .otherwise(F.lit(0)).cast("int")
    counts = clipped.groupBy("is_mule", bin_ix.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    per_label = clipped.groupBy("is_mule").agg(F.count(F.lit(1)).alias("_N"), F.first("_lo").alias("_lo"),
                                               F.first("_w").alias("_w"))
    grid = per_label.select("is_mule", "_N", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    j = grid.join(counts, on=["is_mule", "bin"], how="left").na.fill({"n": 0})
    density = F.when(F.col("_w") > 0, F.col("n") / (F.col("_N") * F.col("_w")))
    return j.select("is_mule", "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"), "n",
                    density.alias("density"))


def labelled_rows(parsed: DataFrame, train_labels: DataFrame) -> DataFrame:
    """Parsed transactions of labelled accounts with their label."""
    return parsed.join(train_labels.select(KEY, "is_mule"), on=KEY, how="inner")


def describe_by_label(parsed: DataFrame, train_labels: DataFrame) -> DataFrame:
    """Count, mean, std, min, quartiles and max of signed amounts per label."""
    rows = labelled_rows(parsed, train_labels)
    basic = rows.groupBy("is_mule").agg(F.count("amount").alias("count"), F.avg("amount").alias("mean"),
                                        F.stddev_samp("amount").alias("std"), F.min("amount").alias("min"),
                                        F.max("amount").alias("max"))
    quart = exact_quantiles_by(rows, ["is_mule"], "amount", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return (basic.join(quart, on="is_mule", how="left")
            .select("is_mule", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def crosstab_share_by_label(parsed: DataFrame, train_labels: DataFrame) -> DataFrame:
    """Share of each channel, type and hour within mule and within legitimate rows."""
    rows = labelled_rows(parsed, train_labels).select(
        "is_mule", F.col("channel"), F.col("txn_type"), F.hour("ts").cast("string").alias("hour"))
    long = rows.unpivot("is_mule", ["channel", "txn_type", "hour"], "dimension", "value") \
        .where(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value", "is_mule").agg(F.count(F.lit(1)).alias("n"))
    label_totals = long.groupBy("dimension", "is_mule").agg(F.count(F.lit(1)).alias("_tot"))
    grid = (long.select("dimension", "value").distinct()
            .select("dimension", "value", F.explode(F.array(F.lit(0), F.lit(1))).alias("is_mule")))
    j = (grid.join(counts, on=["dimension", "value", "is_mule"], how="left")
         .join(label_totals, on=["dimension", "is_mule"], how="left").na.fill({"n": 0}))
    return j.select("dimension", "value", "is_mule", "n",
                    F.when(F.col("_tot") > 0, F.col("n") / F.col("_tot")).alias("share"))


def exact_amount_rates(spark: SparkSession, parsed: DataFrame, train_labels: DataFrame,
                       amounts: list[float] | None = None) -> DataFrame:
    """For listed amounts: rows with exactly that signed amount, their share and mule rate."""
    amounts = amounts or ROUND_AMOUNTS
    rows = labelled_rows(parsed, train_labels)
    hits = (rows.where(F.col("amount").isin(*amounts))
            .groupBy("amount").agg(F.count(F.lit(1)).alias("n"), F.avg("is_mule").alias("mule_rate")))
    total = rows.count()
    listed = spark.createDataFrame([(a,) for a in amounts], "amount double")
    j = listed.join(hits, on="amount", how="left").na.fill({"n": 0})
    share = F.col("n") / F.lit(total) if total else F.lit(None).cast("double")
    return j.select("amount", "n", share.alias("share"), "mule_rate")


def reason_profile(master_train: DataFrame) -> DataFrame:
    """Per alert reason among mules: count and means of four static measures."""
    m = master_train.where((F.col("is_mule") == 1) & F.col("alert_reason").isNotNull())
    return m.groupBy("alert_reason").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("account_age_days").alias("mean_account_age_days"),
        F.avg("days_since_mobile_update").alias("mean_days_since_mobile_update"),
        F.avg("avg_balance").alias("mean_avg_balance"),
        F.avg("high_collusion_branch").alias("collusion_branch_share"),
    )


def hard_positives(master_train: DataFrame) -> DataFrame:
    """Mules, the counts behind each static signal, and mules with none of them."""
    m = master_train.where(F.col("is_mule") == 1)
    mob, age = F.col("days_since_mobile_update"), F.col("account_age_days")
    return m.agg(
        F.count(F.lit(1)).alias("mules"),
        F.count(F.when(F.col("high_collusion_branch") == 1, 1)).alias("in_collusion_branch"),
        F.count(F.when(mob < 30, 1)).alias("mobile_lt_30"),
        F.count(F.when(mob < 90, 1)).alias("mobile_lt_90"),
        F.count(F.when(age < 180, 1)).alias("young_lt_180"),
        F.count(F.when(F.coalesce(F.col("kyc_compliant") != "Y", F.lit(True)), 1)).alias("not_kyc"),
        F.count(F.when((F.col("high_collusion_branch") == 0) & (mob >= 90) & (age >= 180), 1)).alias("no_signal"),
    )


def class_balance(train_labels: DataFrame) -> DataFrame:
    """Label counts, rate, the positive class weight and positives with reason or flag date."""
    pos = F.col("is_mule") == 1
    return train_labels.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(pos, 1)).alias("positives"),
        F.count(F.when(F.col("is_mule") == 0, 1)).alias("negatives"),
        F.count(F.when(pos & F.col("alert_reason").isNotNull(), 1)).alias("with_reason"),
        F.count(F.when(pos & parse_event_time("mule_flag_date").isNotNull(), 1)).alias("with_flag_date"),
    ).select(
        "accounts", "positives", "negatives", (F.col("positives") / F.col("accounts")).alias("positive_rate"),
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("scale_pos_weight"),
        "with_reason", "with_flag_date")


def label_weights(train_labels: DataFrame, prior_scores: DataFrame) -> DataFrame:
    """Down-weight doubtful positives and multiply by the positive class weight."""
    counts = train_labels.agg(F.count(F.when(F.col("is_mule") == 1, 1)).alias("p"),
                              F.count(F.when(F.col("is_mule") == 0, 1)).alias("n")).first()
    class_w = (counts["n"] / counts["p"]) if counts["p"] else None
    j = train_labels.join(prior_scores.select(KEY, "score"), on=KEY, how="left")
    pos = F.col("is_mule") == 1
    doubtful = pos & (F.coalesce(F.col("score") < LOW_SCORE, F.lit(False)) | F.col("alert_reason").isNull()
                      | (F.col("alert_reason") == DOUBTFUL_REASON))
    lw = F.when(doubtful, F.lit(DOUBTFUL_WEIGHT)).otherwise(F.lit(1.0))
    cw = F.when(F.lit(class_w).isNull(), F.lit(None).cast("double")) \
        .when(pos, F.lit(class_w)).otherwise(F.lit(1.0))
    return j.select(KEY, "is_mule", lw.alias("label_weight"), cw.cast("double").alias("class_weight"),
                    (lw * cw).cast("double").alias("row_weight"))


def stratified_folds(train_labels: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 per account; within each label, fold sizes differ by at most one.

    Accounts are ordered by a seeded 64-bit hash of their id within each label
    and dealt round-robin, so the assignment depends only on the ids and seed.
    """
    h = train_labels.select(KEY, "is_mule", F.xxhash64(F.col(KEY), F.lit(seed)).alias("_h"))
    pos = row_positions(h, ["is_mule"], "_h", tiebreak=[KEY], slice_fn=_hash_slices)
    return pos.select(KEY, "is_mule", (F.col("pos") % k).cast("int").alias("fold"))


def seeded_account_sample(train_labels: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Up to ``n`` labelled accounts per label, the same for the same seed."""
    h = train_labels.withColumn("_h", F.xxhash64(F.col(KEY), F.lit(seed)))
    pos = row_positions(h, ["is_mule"], "_h", tiebreak=[KEY], slice_fn=_hash_slices)
    return pos.where(F.col("pos") < n).select(*train_labels.columns)


def systematic_sample(transactions: DataFrame, n: int = 4) -> DataFrame:
    """Rows whose id number (the digits after ``TXN_``) is a multiple of ``n``."""
    digits = F.regexp_extract("transaction_id", r"^TXN_([0-9]+)$", 1)
    k = F.when(digits != "", digits.try_cast("decimal(38,0)"))
    return transactions.where(k.isNotNull() & (F.pmod(k, F.lit(n)) == 0))


def tag_transactions(parsed: DataFrame, train_labels: DataFrame) -> DataFrame:
    """Every transaction with a tag: 1 for a mule's, 0 for a legitimate account's, -1 where there is no label."""
    tags = train_labels.select(KEY, F.col("is_mule").alias("tag"))
    return parsed.join(tags, on=KEY, how="left").na.fill(-1, ["tag"])


def monthly_by_tag(tagged: DataFrame) -> DataFrame:
    """Activity of mules, legitimate and unlabelled accounts month by month.

    Rows are summed by account first, so that counting accounts needs no
    second copy of the rows.
    """
    amount, kind = F.col("abs_amt"), F.col("txn_type")
    ym = (F.year("ts") * 100 + F.month("ts")).alias("ym")
    each = tagged.groupBy("tag", ym, KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(kind == "C", amount)).alias("credit"),
        F.sum(F.when(kind == "D", amount)).alias("debit"), F.count(F.when((amount >= 45000) & (amount < 50000), 1)).alias("near"))
    return each.groupBy("tag", "ym").agg(
        F.sum("n").alias("txn_count"), F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("credit"), F.lit(0.0)).alias("credit_amt"),
        F.coalesce(F.sum("debit"), F.lit(0.0)).alias("debit_amt"), (F.sum("near") / F.sum("n")).alias("near_50k_share"))


MONTHLY_BY_TAG_SQL = f"""
select coalesce(is_mule, -1) as tag, year(ts) * 100 + month(ts) as ym, count(*) as txn_count,
  count(distinct p.account_id) as accounts, coalesce(sum(abs_amt) filter (txn_type = 'C'), 0) as credit_amt,
  coalesce(sum(abs_amt) filter (txn_type = 'D'), 0) as debit_amt,
  count(*) filter (abs_amt >= 45000 and abs_amt < 50000) / count(*) as near_50k_share
from ({PARSED_SQL}) p left join train_labels l on p.account_id = l.account_id group by 1, 2
"""
