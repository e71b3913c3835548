"""Money-flow graph features per account.

Credits give an edge counterparty -> account, debits account -> counterparty;
edges are collapsed per (src, dst) with their total |amount| as weight. The
graph operators live in ``mulewatch.operators.graph``; this module builds
the edge table, attaches labels and fills the per-account feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.functions import flag, nan_to_null
from mulewatch.operators import graph as g
from mulewatch.operators.relational import one_row

KEY = "account_id"
HIGH_DENSITY = 0.05


def flow_edges(transactions: DataFrame) -> DataFrame:
    """One weighted edge per (payer, payee) pair from all transaction rows.

    ``total_weight`` sums |amount| (null and NaN skipped, 0 if none);
    ``edge_count`` counts the rows with an amount. Self loops stay.
    """
    amt = F.abs(nan_to_null("amount"))
    src = F.when(F.col("txn_type") == "C", F.col("counterparty_id")).when(F.col("txn_type") == "D", F.col(KEY))
    dst = F.when(F.col("txn_type") == "C", F.col(KEY)).when(F.col("txn_type") == "D", F.col("counterparty_id"))
    rows = (transactions.select(src.alias("src"), dst.alias("dst"), amt.alias("_a"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    return rows.groupBy("src", "dst").agg(F.coalesce(F.sum("_a"), F.lit(0.0)).alias("total_weight"),
                                          F.count("_a").alias("edge_count"))


def weighted(edges: DataFrame) -> DataFrame:
    """The edge table in the ``(src, dst, weight)`` shape the graph operators take."""
    return edges.select("src", "dst", F.col("total_weight").alias("weight"))


def node_degrees(edges: DataFrame) -> DataFrame:
    return g.degrees(weighted(edges))


def pagerank(edges: DataFrame, **kwargs) -> DataFrame:
    pr = g.pagerank(weighted(edges), **kwargs)
    return pr.select("node", "pagerank_score", F.log1p(F.col("pagerank_score") * 1e6).alias("pagerank_log"),
                     "converged")


def neighbor_label_share(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct neighbours (either direction, not self), known-mule neighbours and share."""
    mules = labels.where(F.col("is_mule") == 1).select(F.col(KEY).alias("nbr"), F.lit(1).alias("_m"))
    nb = g.neighbours(weighted(edges)).join(mules, on="nbr", how="left")
    per = nb.groupBy("node").agg(F.count(F.lit(1)).alias("neighbor_count"),
                                 F.count("_m").alias("neighbor_mule_count"))
    j = g.nodes_of(edges).join(per, on="node", how="left").na.fill({"neighbor_count": 0, "neighbor_mule_count": 0})
    ratio = F.when(F.col("neighbor_count") > 0, F.col("neighbor_mule_count") / F.col("neighbor_count")).otherwise(0.0)
    return j.select("node", "neighbor_count", "neighbor_mule_count", ratio.alias("neighbor_mule_ratio"))


def community_mule_density(partition: DataFrame, labels: DataFrame) -> DataFrame:
    """Mule share among labelled members of each community, attached to every member.

    ``partition`` has ``node`` and ``community_id``; the node's own label counts.
    """
    lab = labels.select(F.col(KEY).alias("node"), "is_mule")
    per = (partition.join(lab, on="node", how="left").groupBy("community_id")
           .agg(F.count("is_mule").alias("_labelled"), F.count(F.when(F.col("is_mule") == 1, 1)).alias("_mules")))
    density = F.when(F.col("_labelled") > 0, F.col("_mules") / F.col("_labelled")).otherwise(0.0)
    return (partition.join(per, on="community_id", how="left")
            .select("node", F.col("community_id").cast("string").alias("community_id"),
                    density.alias("community_mule_density"),
                    flag(density > HIGH_DENSITY).alias("is_high_mule_comm")))


def avg_neighbor_pagerank(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Mean PageRank over each node's distinct neighbours, 0 with none."""
    nb = g.neighbours(weighted(edges)).join(
        ranks.select(F.col("node").alias("nbr"), F.col("pagerank_score").alias("_pr")), on="nbr")
    per = nb.groupBy("node").agg(F.avg("_pr").alias("avg_neighbor_pagerank"))
    return (g.nodes_of(edges).join(per, on="node", how="left")
            .na.fill({"avg_neighbor_pagerank": 0.0}))


def bridge_nodes(edges: DataFrame, partition: DataFrame) -> DataFrame:
    """Number of distinct communities among each node's neighbours, and the bridge flag."""
    nb = g.neighbours(weighted(edges)).join(
        partition.select(F.col("node").alias("nbr"), F.col("community_id").alias("_c")), on="nbr")
    per = nb.groupBy("node").agg(F.count_distinct("_c").alias("neighbor_communities"))
    j = g.nodes_of(edges).join(per, on="node", how="left").na.fill({"neighbor_communities": 0})
    return j.select("node", "neighbor_communities", flag(F.col("neighbor_communities") >= 2).alias("is_bridge_node"))


GRAPH_FEATURE_COLUMNS = ["account_id", "pagerank_score", "pagerank_log", "in_degree", "out_degree", "in_strength",
                         "out_strength", "in_out_degree_ratio", "in_out_strength_ratio", "clustering_coeff",
                         "community_id", "community_mule_density", "is_high_mule_comm", "neighbor_mule_count",
                         "neighbor_mule_ratio", "avg_neighbor_pagerank", "degree_total", "strength_total"]


def graph_account_features(accounts: DataFrame, edges: DataFrame, labels: DataFrame,
                           partition: DataFrame | None = None) -> DataFrame:
    """Graph features for every account in ``accounts`` (one ``account_id`` column).

    Accounts outside the graph get 0 for every number and a null community.
    The partition defaults to connected components.
    """
    w = weighted(edges)
    if partition is None:
        partition = g.connected_components(w).select("node", F.col("component_id").alias("community_id"))
    ranks = pagerank(edges)
    per_node = (node_degrees(edges)
                .join(ranks.select("node", "pagerank_score", "pagerank_log"), on="node", how="left")
                .join(g.clustering(w), on="node", how="left")
                .join(community_mule_density(partition, labels), on="node", how="left")
                .join(neighbor_label_share(edges, labels).drop("neighbor_count"), on="node", how="left")
                .join(avg_neighbor_pagerank(edges, ranks), on="node", how="left"))
    j = accounts.select(KEY).join(per_node.withColumnRenamed("node", KEY), on=KEY, how="left")
    zeros = {c: 0 for c in ["in_degree", "out_degree", "is_high_mule_comm", "neighbor_mule_count"]}
    zeros.update({c: 0.0 for c in ["pagerank_score", "pagerank_log", "in_strength", "out_strength",
                                   "in_out_degree_ratio", "in_out_strength_ratio", "clustering_coeff",
                                   "community_mule_density", "neighbor_mule_ratio", "avg_neighbor_pagerank"]})
    j = j.na.fill(zeros)
    return (j.withColumn("degree_total", F.col("in_degree") + F.col("out_degree"))
            .withColumn("strength_total", F.col("in_strength") + F.col("out_strength"))
            .select(*GRAPH_FEATURE_COLUMNS))


def graph_report(edges: DataFrame, components: DataFrame, features: DataFrame, labels: DataFrame) -> DataFrame:
    """Graph size, component count and the mule rate inside high-mule communities."""
    parts = [
        g.nodes_of(edges).agg(F.count(F.lit(1)).alias("nodes")),
        edges.agg(F.count(F.lit(1)).alias("edges")),
        components.agg(F.count_distinct("component_id").alias("components")),
        (features.join(labels.select(KEY, "is_mule"), on=KEY, how="inner")
         .where(F.col("is_high_mule_comm") == 1)
         .agg(F.count(F.lit(1)).alias("high_comm_accounts"), F.avg("is_mule").alias("high_comm_mule_rate"))),
    ]
    return one_row(parts, ["nodes", "edges", "components", "high_comm_accounts", "high_comm_mule_rate"])


FLOW_EDGES_SQL = """
with r as (
  select case when txn_type = 'C' then counterparty_id when txn_type = 'D' then account_id end as src,
         case when txn_type = 'C' then account_id when txn_type = 'D' then counterparty_id end as dst,
         case when isnan(amount) then null else abs(amount) end as a
  from transactions)
select src, dst, coalesce(sum(a), 0) as total_weight, count(a) as edge_count
from r where src is not null and dst is not null group by src, dst
"""

NODE_DEGREES_SQL = f"""
with e as ({FLOW_EDGES_SQL}),
o as (select src as node, count(*) as out_degree, sum(total_weight) as out_strength from e group by src),
i as (select dst as node, count(*) as in_degree, sum(total_weight) as in_strength from e group by dst),
j as (select coalesce(i.node, o.node) as node, coalesce(in_degree, 0) as in_degree, coalesce(out_degree, 0) as out_degree,
        coalesce(in_strength, 0) as in_strength, coalesce(out_strength, 0) as out_strength
      from i full join o on i.node = o.node)
select *, in_degree / greatest(out_degree, 1) as in_out_degree_ratio,
  in_strength / greatest(out_strength, 1.0) as in_out_strength_ratio from j
"""

NEIGHBOURS_SQL = f"""
with e as ({FLOW_EDGES_SQL}),
p as (select distinct least(src, dst) as a, greatest(src, dst) as b from e where src <> dst)
select a as node, b as nbr from p union all select b, a from p
"""

NEIGHBOR_LABEL_SHARE_SQL = f"""
with e as ({FLOW_EDGES_SQL}), n as ({NEIGHBOURS_SQL}),
nodes as (select src as node from e union select dst from e),
c as (select n.node, count(*) as neighbor_count,
        count(case when l.is_mule = 1 then 1 end) as neighbor_mule_count
      from n left join train_labels l on l.account_id = n.nbr group by n.node)
select nodes.node, coalesce(neighbor_count, 0) as neighbor_count, coalesce(neighbor_mule_count, 0) as neighbor_mule_count,
  case when coalesce(neighbor_count, 0) > 0 then neighbor_mule_count / neighbor_count else 0 end as neighbor_mule_ratio
from nodes left join c using (node)
"""

CLUSTERING_COEFFICIENT_SQL = f"""
with e as ({FLOW_EDGES_SQL}), n as ({NEIGHBOURS_SQL}),
nodes as (select src as node from e union select dst from e),
k as (select node, count(*) as k from n group by node),
t as (select x.node, count(*) as tri from n x join n y on x.node = y.node and x.nbr < y.nbr
      join n z on z.node = x.nbr and z.nbr = y.nbr group by x.node)
select nodes.node, case when coalesce(k, 0) < 2 then 0.0 else 2.0 * coalesce(tri, 0) / (k * (k - 1)) end
  as clustering_coeff
from nodes left join k using (node) left join t using (node)
"""
