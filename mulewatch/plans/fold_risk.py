"""Risk of an account from known mules around it, without the labels of its own fold.

A model that is trained on such features doesn't find the answer of a row, or
of its fold, in them. Accounts without a fold form one of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulewatch.operators.graph import neighbours, nodes_of
from mulewatch.session import in_buckets, materialize

KEY = "account_id"
#: Stands for "no fold".
NONE = -1


def _elsewhere(labels: DataFrame, keys: list[str], accounts: DataFrame) -> DataFrame:
    """For each row of ``accounts`` (account_id, fold, keys), rows and mules among ``labels`` of other folds."""
    by_fold = labels.groupBy(*keys, "fold").agg(F.count(F.lit(1)).alias("n"), F.sum("is_mule").alias("mules"))
    whole = by_fold.groupBy(*keys).agg(F.sum("n").alias("all_n"), F.sum("mules").alias("all_mules"))
    return accounts.join(whole, on=keys, how="left").join(by_fold, on=[*keys, "fold"], how="left").na.fill(
        0, ["n", "mules", "all_n", "all_mules"]).select(
        KEY, (F.col("all_n") - F.col("n")).alias("n"), (F.col("all_mules") - F.col("mules")).alias("mules"))


def mule_exposure(edges: DataFrame, mules: DataFrame, folds: list[int], rounds: int = 20, follow: float = 0.85) -> DataFrame:
    """``node``, fold and exposure: where money of the mules outside a fold gets to in ``rounds`` steps.

    Money starts in equal parts at the mules. In each step a share ``follow``
    moves on along the edges by weight, and the rest, with what no edge takes
    on, starts anew. All folds travel together, so a step reads the edges once.
    """
    edges = edges.where("weight > 0")
    strength = edges.groupBy("src").agg(F.sum("weight").alias("_s"))
    paths = in_buckets(edges.join(strength, on="src").select("src", "dst", (F.col("weight") / F.col("_s")).alias("_p")),
                       "src", "money-paths")
    return _spread(paths, mules, strength, folds, rounds, follow)


def _spread(paths: DataFrame, mules: DataFrame, strength: DataFrame, folds: list[int], rounds: int, follow: float) -> DataFrame:
    sizes = mules.groupBy("fold").count().collect()
    outside = {f: sum(r["count"] for r in sizes if r.fold != f) for f in folds}

    def per_fold(value) -> Column:
        return F.struct(*[value(i, f).alias(f"f{i}") for i, f in enumerate(folds)])

    def start(f: int) -> Column:
        return F.when(F.col("fold") != f, 1.0 / max(1, outside[f])).otherwise(0.0)

    nodes = paths.select(F.col("src").alias("node")).union(paths.select("dst")).union(mules.select("node")).distinct()
    x = materialize(nodes.join(mules, on="node", how="left").join(strength.select(F.col("src").alias("node"), "_s"), on="node", how="left")
                    .select("node", "fold", per_fold(lambda i, f: start(f)).alias("x"), F.col("_s").isNull().alias("ends")), "exposure")
    for _ in range(rounds):
        held = x.where("ends").agg(*[F.coalesce(F.sum(f"x.f{i}"), F.lit(0.0)) for i in range(len(folds))]).first()
        passed = paths.join(x.where("not ends").select(F.col("node").alias("src"), "x"), on="src").groupBy(F.col("dst").alias("node")).agg(
            *[F.sum(F.col("_p") * F.col(f"x.f{i}")).alias(f"_c{i}") for i in range(len(folds))])
        step = per_fold(lambda i, f: follow * (F.coalesce(f"_c{i}", F.lit(0.0)) + held[i] * start(f)) + (1 - follow) * start(f))
        x = materialize(x.join(passed, on="node", how="left").select("node", "fold", step.alias("x"), "ends"), "exposure")
    pairs = F.array(*[F.struct(F.lit(f).alias("fold"), F.col(f"x.f{i}").alias("exposure")) for i, f in enumerate(folds)])
    return x.select("node", F.inline(pairs))


def leak_free_features(train_labels: DataFrame, test_accounts: DataFrame, folds: DataFrame, accounts: DataFrame,
                       edges: DataFrame) -> DataFrame:
    """Per labelled or test account: mule rate of its branch, share of mules among its neighbours, and exposure.

    ``edges`` are (src, dst, weight). Each measure counts only labels of other folds.
    """
    fold = F.coalesce("fold", F.lit(NONE)).alias("fold")
    labelled = train_labels.select(KEY, "is_mule").join(folds.select(KEY, "fold"), on=KEY, how="left").select(KEY, "is_mule", fold)
    spine = materialize(train_labels.select(KEY).union(test_accounts.select(KEY)).distinct()
                        .join(folds.select(KEY, "fold"), on=KEY, how="left").select(KEY, fold), "fold-spine")
    branch = accounts.select(KEY, "branch_code")
    by_branch = _elsewhere(labelled.join(branch, on=KEY), ["branch_code"], spine.join(branch, on=KEY))

    near = neighbours(edges)
    counts = near.groupBy(F.col("node").alias(KEY)).agg(F.count(F.lit(1)).alias("neighbours"))
    near_labels = near.join(labelled.withColumnRenamed(KEY, "nbr"), on="nbr").withColumnRenamed("node", "_node")
    by_neighbour = _elsewhere(near_labels, ["_node"], spine.withColumn("_node", F.col(KEY)))

    mules = labelled.where("is_mule = 1").select(F.col(KEY).alias("node"), "fold").join(nodes_of(edges), on="node", how="left_semi")
    groups = sorted(r.fold for r in spine.select("fold").distinct().collect())
    exposure = mule_exposure(edges, mules, groups).withColumnRenamed("node", KEY)
    return (spine.join(by_branch.select(KEY, F.expr("mules / nullif(n, 0)").alias("branch_mule_rate")), on=KEY, how="left")
            .join(by_neighbour.select(KEY, "mules"), on=KEY, how="left").join(counts, on=KEY, how="left")
            .join(exposure, on=[KEY, "fold"], how="left")
            .select(KEY, F.when(F.col("fold") != NONE, F.col("fold")).alias("fold"), "branch_mule_rate",
                    F.coalesce(F.col("mules") / F.col("neighbours"), F.lit(0.0)).alias("neighbor_mule_ratio"),
                    F.coalesce("exposure", F.lit(0.0)).alias("mule_exposure")))
