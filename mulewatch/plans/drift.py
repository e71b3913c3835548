"""Whether the features of the accounts to score are still distributed like those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions import nan_to_null
from mulewatch.operators.ordered import running_totals
from mulewatch.plans.txn_features import RATIO_COLUMNS, TXN_RATIO_FEATURES_SQL
from mulewatch.session import materialize

KEY = "account_id"


def feature_drift(features: DataFrame, base: DataFrame, new: DataFrame, bins: int = 10) -> DataFrame:
    """Population stability index of every feature, for the ``new`` accounts against the ``base`` ones.

    The base values of a feature are cut into ``bins`` of equal size at exact
    order statistics (fewer where values tie), and nulls have a bin of their
    own; NaN counts as null. Half a row is added to each bin, so empty ones stay
    finite. 0 means the same distribution; above 0.25 is commonly taken as a
    shift that calls for new training.

    All features are handled at once, from one table of how often each value
    occurs on either side.
    """
    names = [c for c in features.columns if c != KEY]
    sides = base.select(KEY, F.lit(1).alias("_base"), F.lit(0).alias("_new")).unionByName(
        new.select(KEY, F.lit(0).alias("_base"), F.lit(1).alias("_new")))
    long = features.select(KEY, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in names]).join(sides, on=KEY).unpivot(
        ["_base", "_new"], names, "feature", "value")
    counts = materialize(long.groupBy("feature", "value").agg(F.sum("_base").alias("base"), F.sum("_new").alias("new")),
                         "feature-values")

    known = running_totals(counts.where("value is not null and base > 0"), ["feature"], "value", ["base"])
    ends = F.array(*[F.floor((F.col("base_total") * i + bins - 1) / bins) for i in range(1, bins)])
    at_end = F.exists(ends, lambda p: (p > F.col("base_cum") - F.col("base")) & (p <= F.col("base_cum")))
    edges = known.where(at_end).groupBy("feature").agg(F.collect_list("value").alias("edges"))
    every = features.sparkSession.createDataFrame([(n,) for n in names], "feature string").join(
        edges, on="feature", how="left").select("feature", F.coalesce("edges", F.array().cast("array<double>")).alias("edges"))

    place = F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter("edges", lambda e: e < F.col("value"))))
    filled = counts.join(every, on="feature").groupBy("feature", place.alias("bin")).agg(
        F.sum("base").alias("base"), F.sum("new").alias("new"))
    table = (every.select("feature", F.explode(F.sequence(F.lit(-1), F.size("edges"))).alias("bin"))
             .join(filled, on=["feature", "bin"], how="left").na.fill(0, ["base", "new"]))
    sizes = table.groupBy("feature").agg(F.sum("base").alias("n_base"), F.sum("new").alias("n_new"),
                                         F.count(F.lit(1)).alias("bins"))
    p, q = ((F.col(side) + 0.5) / (F.col(f"n_{side}") + 0.5 * F.col("bins")) for side in ("base", "new"))
    return (table.join(sizes, on="feature").groupBy("feature", "n_base", "n_new")
            .agg(F.sum((q - p) * F.log(q / p)).alias("psi")))


FEATURE_DRIFT_SQL = f"""
with f as ({TXN_RATIO_FEATURES_SQL}),
s as (select account_id, 1 as b from train_labels union all select account_id, 0 from test_accounts),
l as (select b, feature, v from (
        select b, {', '.join(f'cast({c} as double) as {c}' for c in RATIO_COLUMNS[1:])} from f join s using (account_id))
      unpivot include nulls (v for feature in ({', '.join(RATIO_COLUMNS[1:])}))),
r as (select feature, v, row_number() over (partition by feature order by v) as n, count(*) over (partition by feature) as m
      from l where b = 1 and v is not null),
e as (select distinct feature, v as edge from r, range(1, 10) t(i) where n = (i * m + 9) // 10),
k as (select l.feature, b, case when v is null then -1 else (select count(*) from e where e.feature = l.feature and edge < v) end as bin
      from l),
g as (select distinct feature, unnest(range(-1, (select count(*) from e where e.feature = x.feature) + 1)) as bin
      from (select distinct feature from l) x),
c as (select g.feature, g.bin, count(*) filter (b = 1) as nb, count(*) filter (b = 0) as nn
      from g left join k on k.feature = g.feature and k.bin = g.bin group by g.feature, g.bin),
p as (select *, (nb + 0.5) / (sum(nb) over w + 0.5 * count(*) over w) as p, (nn + 0.5) / (sum(nn) over w + 0.5 * count(*) over w) as q
      from c window w as (partition by feature))
select feature, cast(sum(nb) as bigint) as n_base, cast(sum(nn) as bigint) as n_new, sum((q - p) * ln(q / p)) as psi
from p group by feature
"""
