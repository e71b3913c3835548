"""Graph algorithms over edge DataFrames ``(src, dst, weight)``.

Everything is a DataFrame job: nothing is collected except one or two
numbers per iteration (convergence checks). Iterative algorithms cut their
lineage with reliable ``checkpoint()`` into the shared checkpoint folder, so
a lost executor costs one round, not the whole history.

Hubs are expected (merchants, a pooled settlement account): aggregations by
node use partial aggregation, and triangle counting orients every edge from
the lower-degree end to the higher-degree end, which bounds each node's
outgoing list by about sqrt(2m) (the node-iterator++ scheme of Suri and
Vassilvitskii), so a hub never has to enumerate its own neighbour pairs.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.session import materialize, shared_dir

log = logging.getLogger("mulewatch.graph")


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def nodes_of(edges: DataFrame) -> DataFrame:
    """Distinct node ids appearing as src or dst."""
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node")))
            .distinct())


def undirected_pairs(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Distinct unordered pairs ``(a, b)`` with ``a < b`` (self loops dropped).

    With ``weight`` the pair's weight is the sum over both directions.
    """
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    base = edges.where(F.col("src") != F.col("dst")).select(a.alias("a"), b.alias("b"),
                                                            *([F.col(weight).alias("w")] if weight else []))
    if weight:
        return base.groupBy("a", "b").agg(F.sum("w").alias("w"))
    return base.distinct()


def neighbours(edges: DataFrame) -> DataFrame:
    """Directed neighbour rows ``(node, nbr)``: both directions of every pair, no self."""
    pairs = undirected_pairs(edges)
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("nbr"))
            .union(pairs.select(F.col("b").alias("node"), F.col("a").alias("nbr"))))


def degrees(edges: DataFrame) -> DataFrame:
    """In/out degree (distinct edges) and in/out strength per node."""
    out_d = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"),
                                                          F.sum("weight").alias("out_strength"))
    in_d = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"),
                                                         F.sum("weight").alias("in_strength"))
    j = in_d.join(out_d, on="node", how="full").na.fill(
        {"in_degree": 0, "out_degree": 0, "in_strength": 0.0, "out_strength": 0.0})
    return j.select(
        "node", "in_degree", "out_degree", "in_strength", "out_strength",
        (F.col("in_degree") / F.greatest(F.col("out_degree"), F.lit(1))).alias("in_out_degree_ratio"),
        (F.col("in_strength") / F.greatest(F.col("out_strength"), F.lit(1.0))).alias("in_out_strength_ratio"),
    )


def pagerank(edges: DataFrame, alpha: float = 0.85, max_iter: int = 100, tol: float = 1e-6,
             num_partitions: int | None = None) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    Each round ``x'(v) = alpha * (sum_u x(u) w(u,v) / s(u) + D/N) + (1 - alpha)/N``
    with ``s`` the out-strength and ``D`` the rank held by nodes of zero
    out-strength. Stops when the L1 change is below ``N * tol`` or after
    ``max_iter`` rounds. Returns ``node, pagerank_score, converged``.

    The transition table is hash-partitioned by ``src`` once and
    checkpointed, and ranks are partitioned the same way each round, so a
    round shuffles only the rank vector and the per-destination sums.
    """
    spark = edges.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    strength = edges.groupBy("src").agg(F.sum("weight").alias("_s"))
    trans = (edges.join(strength, on="src")
             .where(F.col("_s") > 0)
             .select("src", "dst", (F.col("weight") / F.col("_s")).alias("_p"))
             .repartition(n_parts, "src"))
    trans = _checkpoint(trans)
    nodes = nodes_of(edges)
    ranks = (nodes.join(strength, on=F.col("node") == F.col("src"), how="left")
             .select("node", (F.coalesce(F.col("_s"), F.lit(0.0)) <= 0).alias("_dangling")))
    n = ranks.count()
    if n == 0:
        return spark.createDataFrame([], "node string, pagerank_score double, converged boolean")
    ranks = _checkpoint(ranks.withColumn("x", F.lit(1.0 / n)).repartition(n_parts, "node"))
    converged = False
    for _ in range(max_iter):
        dangling_mass = ranks.where("_dangling").agg(F.sum("x")).first()[0] or 0.0
        contrib = (trans.join(ranks.select(F.col("node").alias("src"), "x"), on="src")
                   .groupBy("dst").agg(F.sum(F.col("_p") * F.col("x")).alias("_c")))
        new = (ranks.join(contrib, on=F.col("node") == F.col("dst"), how="left")
               .select("node", "_dangling", F.col("x").alias("_old"),
                       (F.lit(alpha) * (F.coalesce(F.col("_c"), F.lit(0.0)) + F.lit(dangling_mass / n))
                        + F.lit((1 - alpha) / n)).alias("x")))
        new = _checkpoint(new.repartition(n_parts, "node"))
        err = new.agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
        if err < n * tol:
            converged = True
            break
    return ranks.select("node", F.col("x").alias("pagerank_score"), F.lit(converged).alias("converged"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each node of the undirected simple graph.

    Pairs are oriented from the endpoint with the smaller (degree, id) to the
    larger one; each triangle is then found exactly once as two oriented
    edges ``u->v``, ``u->w`` closed by ``v->w``, and credited to its three
    corners. Returns ``node, triangles`` for nodes in at least one triangle.
    """
    pairs = undirected_pairs(edges)
    deg = (pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node")))
           .groupBy("node").agg(F.count(F.lit(1)).alias("k")))
    ranked = (pairs.join(deg.select(F.col("node").alias("a"), F.col("k").alias("ka")), on="a")
              .join(deg.select(F.col("node").alias("b"), F.col("k").alias("kb")), on="b"))
    a_first = (F.col("ka") < F.col("kb")) | ((F.col("ka") == F.col("kb")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
                             F.when(a_first, F.col("kb")).otherwise(F.col("ka")).alias("kv"))
    # Order the two heads of a wedge by (degree, id) as well, so each wedge appears once.
    first = oriented.select("u", F.col("v").alias("v1"), F.col("kv").alias("k1"))
    second = oriented.select("u", F.col("v").alias("v2"), F.col("kv").alias("k2"))
    wedges = first.join(second, on="u").where(
        (F.col("k1") < F.col("k2")) | ((F.col("k1") == F.col("k2")) & (F.col("v1") < F.col("v2"))))
    closing = oriented.select(F.col("u").alias("v1"), F.col("v").alias("v2"))
    tri = wedges.join(closing, on=["v1", "v2"], how="left_semi")
    corners = tri.select(F.explode(F.array("u", "v1", "v2")).alias("node"))
    return corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))


def clustering(edges: DataFrame) -> DataFrame:
    """Local clustering coefficient ``2T / (k (k - 1))`` per node, 0 when k < 2."""
    nb = neighbours(edges).groupBy("node").agg(F.count(F.lit(1)).alias("k"))
    tri = triangle_counts(edges)
    j = (nodes_of(edges).join(nb, on="node", how="left").join(tri, on="node", how="left")
         .na.fill({"k": 0, "triangles": 0}))
    coeff = F.when(F.col("k") < 2, F.lit(0.0)).otherwise(
        2.0 * F.col("triangles") / (F.col("k") * (F.col("k") - 1)))
    return j.select("node", coeff.alias("clustering_coeff"))


def connected_components(edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """Weakly connected components labelled by their smallest node id.

    Min-label propagation over the undirected neighbour rows, each round
    followed by one pointer jump (a node adopts its label's label), which
    shortens long chains geometrically. Labels only decrease and stay inside
    the component, so at the fixed point every node carries the smallest id
    of its component. Returns ``node, component_id, component_size``, and
    raises if labels still change after ``max_iter`` rounds.
    """
    nb = _checkpoint(neighbours(edges))
    labels = _checkpoint(nodes_of(edges).select("node", F.col("node").alias("label")))
    for _ in range(max_iter):
        incoming = (nb.join(labels.select(F.col("node").alias("nbr"), F.col("label").alias("_l")), on="nbr")
                    .groupBy("node").agg(F.min("_l").alias("_m")))
        step = (labels.join(incoming, on="node", how="left")
                .select("node", F.col("label").alias("_old"),
                        F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label")))
        jumped = (step.join(step.select(F.col("node").alias("_ln"), F.col("label").alias("_ll")),
                            on=F.col("label") == F.col("_ln"), how="left")
                  .select("node", "_old", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label")))
                          .alias("label")))
        jumped = _checkpoint(jumped)
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds; raise max_iter")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="label").select("node", F.col("label").alias("component_id"), "component_size")


def _adjacency(edges: DataFrame) -> DataFrame:
    """Undirected weighted adjacency rows ``(node, nbr, w)``: both directions, no self loops."""
    pairs = undirected_pairs(edges, weight="weight")
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("nbr"), "w")
            .union(pairs.select(F.col("b").alias("node"), F.col("a").alias("nbr"), "w")))


def modularity(edges: DataFrame, partition: DataFrame) -> float:
    """Q = sum over communities of w_in/W - (d/2W)^2 on the undirected weighted view.

    ``partition`` has ``node`` and ``community_id``.
    """
    adj = _adjacency(edges)
    total = adj.agg(F.sum("w")).first()[0] or 0.0
    if total <= 0:
        return 0.0
    two_w = float(total)
    part = partition.select("node", F.col("community_id").cast("string").alias("_c"))
    inside = (adj.join(part, on="node")
              .join(part.select(F.col("node").alias("nbr"), F.col("_c").alias("_cn")), on="nbr")
              .where(F.col("_c") == F.col("_cn")).agg(F.sum("w")).first()[0] or 0.0)
    deg = adj.groupBy("node").agg(F.sum("w").alias("k")).join(part, on="node")
    sq = deg.groupBy("_c").agg(F.sum("k").alias("d")).agg(F.sum(F.pow(F.col("d") / two_w, 2))).first()[0] or 0.0
    return inside / two_w - sq


def _qualities(adj: DataFrame, comm: DataFrame, two_m: float, *labels: str) -> list[float]:
    """Modularity over the adjacency rows of each partition in ``comm`` (``node, k`` and ``labels``), in one job."""
    there = comm.select(F.col("node").alias("nbr"), *[F.col(c).alias(f"_{c}") for c in labels])
    inside = adj.join(comm.select("node", *labels), on="node").join(there, on="nbr").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col(c) == F.col(f"_{c}"), F.col("w"))), F.lit(0.0)) / F.lit(two_m)
        for c in labels]).alias("_q")).select(F.posexplode("_q"))
    squares = (comm.select("k", F.posexplode(F.array(*labels))).groupBy("pos", "col").agg(F.sum("k").alias("_t"))
               .groupBy("pos").agg(F.negative(F.sum((F.col("_t") / F.lit(two_m)) ** 2)).alias("col")))
    found = dict(inside.union(squares).groupBy("pos").agg(F.sum("col")).collect())
    return [found[i] for i in range(len(labels))]


def local_moving_communities(edges: DataFrame, start: DataFrame | None = None, max_rounds: int = 1000,
                             tol: float = 1e-6) -> tuple[DataFrame, float]:
    """Modularity communities by parallel local moves on the undirected weighted graph.

    Start from singletons, or from ``start`` (``node, community`` rows whose
    communities each lie inside one connected component). Each round every node finds its best gain from
    moving to a neighbouring community (ties to the smaller community id).
    Four sets of these moves are tried and the one with the highest modularity
    is kept: all; those to a smaller community id; those to a larger one, so
    that no two nodes swap places; and the conflict-free ones. A move is
    conflict-free if its gain is the largest among all moves touching its
    source or its target community (ties to the smaller node id). Those share
    no community, so their gains add up exactly and modularity rises in every
    round. Rounds stop when
    no node can gain more than ``tol`` by a single move, which is the local
    optimum. A node only ever joins a neighbour's community, so every
    community stays inside one connected component.

    Returns ``(node, community)`` rows (a member node id) and the modularity,
    and raises if nodes can still gain after ``max_rounds`` rounds.
    """
    adj = materialize(_adjacency(edges), "adjacency")
    strength = adj.groupBy("node").agg(F.sum("w").alias("k"))
    two_m = adj.agg(F.sum("w")).first()[0] or 0.0
    nodes = nodes_of(edges)
    if start is None:
        nodes = nodes.select("node", F.col("node").alias("c"))
    else:
        nodes = nodes.join(start.select("node", F.col("community").cast("string").alias("c")), on="node", how="left")
        nodes = nodes.select("node", F.coalesce("c", "node").alias("c"))
    comm = materialize(nodes.join(strength, on="node", how="left").na.fill({"k": 0.0})
                       .select("node", "c", "k"), "communities")
    if two_m <= 0:
        return comm.select("node", F.col("c").alias("community")), 0.0
    return _move_nodes(adj, comm, two_m, max_rounds, tol)


def _move_nodes(adj: DataFrame, comm: DataFrame, two_m: float, max_rounds: int, tol: float
                ) -> tuple[DataFrame, float]:
    """The rounds of local moves, from the communities ``comm`` (``node, c, k``).

    A node that stands for several has a row to itself in ``adj``, with the
    weight inside it (both directions); it moves along with the node.
    """
    m = two_m / 2.0
    between = adj.where("node != nbr")
    [q] = _qualities(adj, comm, two_m, "c")
    for round_no in range(max_rounds):
        tot = comm.groupBy("c").agg(F.sum("k").alias("tot"))
        links = (between.join(comm.select(F.col("node").alias("nbr"), F.col("c").alias("cn")), on="nbr")
                 .groupBy("node", "cn").agg(F.sum("w").alias("kin")))
        cur = comm.join(tot, on="c")
        own = (links.join(comm.select("node", "c"), on="node").where(F.col("cn") == F.col("c"))
               .select("node", F.col("kin").alias("k_own")))
        cand = (links.join(cur, on="node").where(F.col("cn") != F.col("c"))
                .join(tot.select(F.col("c").alias("cn"), F.col("tot").alias("tot_b")), on="cn")
                .join(own, on="node", how="left").na.fill({"k_own": 0.0}))
        gain = ((F.col("kin") - F.col("k_own")) / F.lit(m)
                - F.col("k") * (F.col("tot_b") - F.col("tot") + F.col("k")) / F.lit(2 * m * m))
        cand = (cand.select("node", F.col("c").alias("src"), F.col("cn").alias("dst"), gain.alias("g"))
                .where(F.col("g") > tol))
        # Best move per node: largest gain, then smallest target id.
        best = cand.groupBy("node").agg(
            F.min_by(F.struct("dst", "src", "g"), F.struct(F.negative("g"), F.col("dst"))).alias("_b"))
        moves = materialize(best.select("node", "_b.src", "_b.dst", "_b.g"), "community-moves")
        n_moves = moves.count()
        if n_moves == 0:
            break
        touch = (moves.select(F.col("src").alias("x"), "g", "node")
                 .union(moves.select(F.col("dst").alias("x"), "g", "node")))
        winner = touch.groupBy("x").agg(F.min_by("node", F.struct(F.negative("g"), F.col("node"))).alias("_w"))
        judged = (moves.join(winner.select(F.col("x").alias("src"), F.col("_w").alias("_ws")), on="src")
                  .join(winner.select(F.col("x").alias("dst"), F.col("_w").alias("_wd")), on="dst"))
        sets = {"all": F.lit(True), "down": F.col("dst") < F.col("src"), "up": F.col("dst") > F.col("src"),
                "free": (F.col("_ws") == F.col("node")) & (F.col("_wd") == F.col("node"))}
        tried = materialize(
            comm.join(judged.select("node", *[F.when(kept, F.col("dst")).alias(name) for name, kept in sets.items()]),
                      on="node", how="left")
            .select("node", "k", *[F.coalesce(name, "c").alias(name) for name in sets]), "communities")
        q, best_set = max(zip(_qualities(adj, tried, two_m, *sets), sets))
        comm = tried.select("node", F.col(best_set).alias("c"), "k")
        log.debug("local moves round %d: %d candidate moves, kept set: %s, modularity %.6f", round_no, n_moves, best_set, q)
    else:
        raise RuntimeError(f"nodes still gain by moving after {max_rounds} rounds; raise max_rounds")
    return comm.select("node", F.col("c").alias("community")), q


def modularity_communities(edges: DataFrame, tol: float = 1e-6) -> tuple[DataFrame, float]:
    """Local-move communities, never worse than the connected-components partition.

    Local moves run from singletons. When connected components score
    higher, local moves run again starting from the components, which can
    only raise modularity and ends at a local optimum as well.

    Returns ``(node, community_id bigint)`` rows and the final modularity.
    The label is a 64-bit hash of a member id; only the grouping matters.
    """
    edges = materialize(edges.select("src", "dst", "weight"), "flow-edges")
    found, q = local_moving_communities(edges, tol=tol)
    comps = connected_components(edges).select("node", F.col("component_id").alias("community"))
    q_comp = modularity(edges, comps.withColumnRenamed("community", "community_id"))
    if q_comp > q:
        found, q = local_moving_communities(edges, start=comps, tol=tol)
    return found.select("node", F.xxhash64("community").alias("community_id")), q


def community_levels(edges: DataFrame, max_rounds: int = 1000, tol: float = 1e-6) -> tuple[DataFrame, list[float]]:
    """Communities of communities: ``(node, level, community_id)`` rows and the modularity of each level.

    Level 1 are the modularity communities. For each next level the communities
    of the last one become the nodes of a smaller graph, whose edges carry the
    weight between them, and move as a whole by the same rounds. The last level
    is reached when no community gains by joining another. Every level holds all nodes.
    """
    edges = materialize(edges.select("src", "dst", "weight"), "flow-edges")
    found, q = modularity_communities(edges, tol)
    levels, qualities = [materialize(found, "community-level")], [q]
    adj = materialize(_adjacency(edges), "adjacency")
    two_m = adj.agg(F.sum("w")).first()[0] or 0.0
    joined = levels[0].select("node", F.col("community_id").alias("c"))
    while two_m > 0:
        adj = materialize(adj.join(joined, on="node").join(joined.select(F.col("node").alias("nbr"), F.col("c").alias("cn")), on="nbr")
                          .groupBy(F.col("c").alias("node"), F.col("cn").alias("nbr")).agg(F.sum("w").alias("w")), "adjacency")
        alone = adj.groupBy("node").agg(F.sum("w").alias("k")).select("node", F.col("node").alias("c"), "k")
        moved, q = _move_nodes(adj, materialize(alone, "communities"), two_m, max_rounds, tol)
        if q <= qualities[-1] + tol / 2:  # any move gains more than tol
            break
        joined = moved.select("node", F.col("community").alias("c"))
        levels.append(materialize(
            levels[-1].join(joined.withColumnRenamed("node", "community_id"), on="community_id", how="left")
            .select("node", F.coalesce("c", "community_id").alias("community_id")), "community-level"))
        qualities.append(q)
    every = [part.select("node", F.lit(i).alias("level"), "community_id") for i, part in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, every), qualities
