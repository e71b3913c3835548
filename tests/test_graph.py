"""Money-flow graph jobs: DuckDB statements, brute-force references and laws."""

import numpy as np
import pytest

from mulewatch import jobs
from mulewatch.operators import graph as g
from mulewatch.plans import graph_features as gf
from tests.oracle import assert_matches_sql, duck

CASES = [
    ("flow_edges", gf.FLOW_EDGES_SQL, ["src", "dst"]),
    ("node_degrees", gf.NODE_DEGREES_SQL, ["node"]),
    ("neighbor_label_share", gf.NEIGHBOR_LABEL_SHARE_SQL, ["node"]),
    ("clustering_coefficient", gf.CLUSTERING_COEFFICIENT_SQL, ["node"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql, key):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, sql, key)


def _power_iteration(edges, alpha=0.85, max_iter=100, tol=1e-6):
    nodes = sorted(set(edges["src"]) | set(edges["dst"]))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, w in zip(edges["src"], edges["total_weight"]):
        out[idx[s]] += w
    x = np.full(n, 1.0 / n)
    for _ in range(max_iter):
        new = np.zeros(n)
        for s, d, w in zip(edges["src"], edges["dst"], edges["total_weight"]):
            if out[idx[s]] > 0:
                new[idx[d]] += x[idx[s]] * w / out[idx[s]]
        dangling = x[out <= 0].sum()
        new = alpha * (new + dangling / n) + (1 - alpha) / n
        err = np.abs(new - x).sum()
        x = new
        if err < n * tol:
            break
    return dict(zip(nodes, x))


def test_pagerank_matches_power_iteration(spark, sf0001):
    got = {r["node"]: r["pagerank_score"] for r in jobs.pagerank(spark, sf0001).collect()}
    want = _power_iteration(duck(sf0001, gf.FLOW_EDGES_SQL))
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_pagerank_dangling_and_self_loop(spark):
    # Made-up edges: c has no out-edge (dangling), d has a self loop, e only zero weight.
    edges = spark.createDataFrame(
        [("a", "b", 2.0), ("b", "c", 1.0), ("a", "c", 1.0), ("d", "d", 3.0), ("d", "a", 1.0), ("e", "a", 0.0)],
        "src string, dst string, weight double")
    got = {r["node"]: r["pagerank_score"] for r in g.pagerank(edges).collect()}
    pdf = edges.toPandas().rename(columns={"weight": "total_weight"})
    want = _power_iteration(pdf)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12
    assert abs(sum(got.values()) - 1) < 1e-12


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark, odd):
    edges = duck(odd, gf.FLOW_EDGES_SQL)
    nodes = set(edges["src"]) | set(edges["dst"])
    want = _union_find(zip(edges["src"], edges["dst"]), nodes)
    got = {r["node"]: (r["component_id"], r["component_size"]) for r in jobs.connected_components(spark, odd).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(size == sizes[cid] for cid, size in got.values())


def test_components_on_a_long_chain_and_islands(spark):
    # Made-up chain with ids out of order plus two separate islands and a self loop.
    chain = [f"n{i:03d}" for i in [7, 3, 9, 1, 12, 5, 10, 2, 8, 11, 4, 6]]
    rows = [(a, b, 1.0) for a, b in zip(chain, chain[1:])] + [("x1", "x2", 1.0), ("y", "y", 1.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    got = {r["node"]: r["component_id"] for r in g.connected_components(edges).collect()}
    assert all(got[n] == "n001" for n in chain)
    assert got["x1"] == got["x2"] == "x1"
    assert got["y"] == "y"


def test_clustering_on_a_small_graph(spark):
    # Made-up triangle a-b-c with a pendant d on a; both directions and a self loop.
    rows = [("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "d", 1.0), ("c", "c", 1.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    got = {r["node"]: r["clustering_coeff"] for r in g.clustering(edges).collect()}
    assert got == {"a": pytest.approx(1 / 3), "b": 1.0, "c": 1.0, "d": 0.0}


def _modularity_laws(edge_rows, parts, bridges=None):
    """Check a partition against the brute-force modularity rules."""
    import collections
    w = collections.defaultdict(float)
    for s, d, x in edge_rows:
        if s != d:
            w[(min(s, d), max(s, d))] += x
    adj = collections.defaultdict(dict)
    for (a, b), x in w.items():
        adj[a][b] = adj[a].get(b, 0.0) + x
        adj[b][a] = adj[b].get(a, 0.0) + x
    k = {n: sum(v.values()) for n, v in adj.items()}
    m = sum(w.values())
    nodes = {s for s, _, _ in edge_rows} | {d for _, d, _ in edge_rows}
    assert set(parts) == nodes

    def quality(c):
        inside = sum(x for (a, b), x in w.items() if c[a] == c[b])
        tot = collections.defaultdict(float)
        for n, kk in k.items():
            tot[c[n]] += kk
        return inside / m - sum((t / (2 * m)) ** 2 for t in tot.values())

    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in w:
        root[find(a)] = find(b)
    comp = {n: find(n) for n in nodes}
    assert quality(parts) >= quality(comp) - 1e-9
    spans = collections.defaultdict(set)
    for n in nodes:
        spans[parts[n]].add(comp[n])
    assert all(len(v) == 1 for v in spans.values())
    tot = collections.defaultdict(float)
    for n, kk in k.items():
        tot[parts[n]] += kk
    for i in adj:
        a = parts[i]
        kin = collections.defaultdict(float)
        for j, x in adj[i].items():
            kin[parts[j]] += x
        for b in kin:
            if b != a:
                gain = (kin[b] - kin.get(a, 0.0)) / m - k[i] * (tot[b] - tot[a] + k[i]) / (2 * m * m)
                assert gain <= 1e-6
    if bridges is not None:
        for n in nodes:
            assert bridges[n] == len({parts[j] for j in adj.get(n, {})})


def test_modularity_on_two_cliques_and_an_island(spark):
    # Made-up edges: two triangles joined by one light edge, an isolated pair, a self loop.
    rows = [("a", "b", 5.0), ("b", "c", 5.0), ("a", "c", 5.0), ("x", "y", 5.0), ("y", "z", 5.0),
            ("x", "z", 5.0), ("c", "x", 0.5), ("p", "q", 1.0), ("q", "p", 2.0), ("a", "a", 9.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    parts, q = g.modularity_communities(edges)
    got = {r["node"]: r["community_id"] for r in parts.collect()}
    assert got["a"] == got["b"] == got["c"] != got["x"] == got["y"] == got["z"]
    assert got["p"] == got["q"]
    assert q > 0.3
    _modularity_laws(rows, got)


def test_modularity_and_bridges_on_odd_rows(spark, odd):
    edge_rows = [(r["src"], r["dst"], r["total_weight"]) for r in jobs.flow_edges(spark, odd).collect()]
    parts = {r["node"]: r["community_id"] for r in jobs.modularity_communities(spark, odd).collect()}
    bridges = {r["node"]: r["neighbor_communities"] for r in jobs.bridge_nodes(spark, odd).collect()}
    _modularity_laws(edge_rows, parts, bridges)


def test_communities_settle_in_few_rounds(spark, sf0001):
    edges = gf.weighted(jobs.flow_edges(spark, sf0001))
    _, q = g.local_moving_communities(edges, max_rounds=9)
    assert q > 0.6


def test_round_limits_raise_instead_of_returning_unfinished_labels(spark):
    chain = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}", 1.0) for i in range(20)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="max_iter"):
        g.connected_components(chain, max_iter=1)
    with pytest.raises(RuntimeError, match="max_rounds"):
        g.local_moving_communities(chain, max_rounds=1)


def _weights(rows):
    """Undirected weights by pair, self loops left out, and weighted degrees."""
    pairs, degree = {}, {}
    for a, b, w in rows:
        if a != b:
            pairs[min(a, b), max(a, b)] = pairs.get((min(a, b), max(a, b)), 0) + w
            degree[a], degree[b] = degree.get(a, 0) + w, degree.get(b, 0) + w
    return pairs, degree


def _quality(rows, part):
    pairs, degree = _weights(rows)
    whole, strength = sum(pairs.values()), {}
    for node, k in degree.items():
        strength[part[node]] = strength.get(part[node], 0) + k
    return (sum(w for (a, b), w in pairs.items() if part[a] == part[b]) / whole
            - sum((k / (2 * whole)) ** 2 for k in strength.values()))


def test_levels_join_whole_communities_until_no_join_gains(spark):
    # Eighteen rings of cliques: small ones gain by joining their neighbours at a later level.
    rows = [(f"c{c}n{i}", f"c{c}n{j}", 1.0) for c in range(18) for i in range(3) for j in range(i)]
    rows += [(f"c{c}n0", f"c{(c + 1) % 18}n1", 1.0) for c in range(18)]
    rows += [("lone", "lone", 4.0), ("x", "y", 1.0)]
    found, qualities = g.community_levels(spark.createDataFrame(rows, "src string, dst string, weight double"))
    levels = {}
    for r in found.collect():
        levels.setdefault(r.level, {})[r.node] = r.community_id
    assert sorted(levels) == list(range(1, len(qualities) + 1)) and len(levels) > 1
    assert all(len(part) == 18 * 3 + 3 for part in levels.values())
    exact = [_quality(rows, levels[n]) for n in sorted(levels)]
    assert exact == pytest.approx(qualities) and exact == sorted(exact) and len(set(exact)) == len(exact)
    for n in range(1, len(levels)):
        held = {(levels[n][v], levels[n + 1][v]) for v in levels[n]}
        assert len(held) == len({low for low, _ in held})
        for low, high in held:
            for other in {h for _, h in held} - {high}:
                moved = {v: other if levels[n][v] == low else c for v, c in levels[n + 1].items()}
                assert _quality(rows, moved) <= exact[n] + 1e-6
    last = levels[len(levels)]
    for one in set(last.values()):
        for two in set(last.values()) - {one}:
            assert _quality(rows, {v: one if c == two else c for v, c in last.items()}) <= exact[-1] + 1e-6


def test_levels_of_a_graph_without_pairs(spark):
    found, qualities = g.community_levels(spark.createDataFrame([("a", "a", 1.0)], "src string, dst string, weight double"))
    assert [(r.node, r.level) for r in found.collect()] == [("a", 1)] and qualities == [0.0]
