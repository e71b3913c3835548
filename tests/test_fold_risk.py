import random

import pytest

from mulewatch.plans import fold_risk
from mulewatch.plans.fold_risk import leak_free_features

NAMES = [f"N{i}" for i in range(24)]


def _inputs(seed=4):
    rng = random.Random(seed)
    edges = {(rng.choice(NAMES[:20]), rng.choice(NAMES[:20])): float(rng.randrange(4)) for _ in range(50)}
    labels = {n: int(rng.random() < 0.4) for n in NAMES[:18]}
    folds = {n: rng.choice([0, 1, 2]) for n in NAMES[:16]}
    branches = {n: rng.choice(["B1", "B2", "B3"]) for n in NAMES[:22]}
    return edges, labels, folds, branches


def _run(spark, edges, labels, folds, branches):
    def table(rows, schema):
        return spark.createDataFrame(list(rows), schema)
    found = leak_free_features(
        table(labels.items(), "account_id string, is_mule int"), table([(n,) for n in NAMES[18:]], "account_id string"),
        table(folds.items(), "account_id string, fold int"), table(branches.items(), "account_id string, branch_code string"),
        table([(*e, w) for e, w in edges.items()], "src string, dst string, weight double"))
    return {r.account_id: tuple(r)[1:] for r in found.collect()}


def _exposure(edges, start):
    nodes = {n for e in edges for n in e}
    out = {n: sum(w for (a, _), w in edges.items() if a == n) for n in nodes}
    x = dict(start)
    for _ in range(20):
        ends = sum(x[n] for n in nodes if out[n] == 0)
        new = {n: 0.85 * ends * start[n] + 0.15 * start[n] for n in nodes}
        for (a, b), w in edges.items():
            if w > 0:
                new[b] += 0.85 * x[a] * w / out[a]
        x = new
    return x


def test_equals_a_plain_version_that_hides_the_fold(spark):
    edges, labels, folds, branches = _inputs()
    got, nodes = _run(spark, edges, labels, folds, branches), {n for e in edges for n in e}
    assert set(got) == set(NAMES)
    for name in NAMES:
        seen = {n: y for n, y in labels.items() if folds.get(n) != folds.get(name)}
        near = {b if a == name else a for a, b in edges if name in (a, b) and a != b}
        peers = [y for n, y in seen.items() if branches.get(name) and branches.get(n) == branches[name]]
        mules = [n for n, y in seen.items() if y and n in nodes]
        spread = _exposure(edges, {n: (n in mules) / max(1, len(mules)) for n in nodes})
        fold, rate, ratio, exposure = got[name]
        assert fold == folds.get(name) and rate == (pytest.approx(sum(peers) / len(peers)) if peers else None)
        assert ratio == pytest.approx(sum(seen.get(n, 0) for n in near) / len(near) if near else 0)
        assert exposure == pytest.approx(spread.get(name, 0), abs=1e-12)


def test_labels_of_a_fold_don_t_reach_it(spark):
    edges, labels, folds, branches = _inputs(9)
    turned = {n: 1 - y if folds.get(n) == 1 else y for n, y in labels.items()}
    one, two = (_run(spark, edges, y, folds, branches) for y in (labels, turned))
    assert all(one[n] == two[n] for n in NAMES if folds.get(n) == 1) and one != two


def test_money_paths_stay_in_place_when_joined(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(fold_risk, "_spread", lambda paths, *_: taken.append(paths))
    edges = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 2.0), ("c", "a", 0.0)]
    fold_risk.mule_exposure(spark.createDataFrame(edges, "src string, dst string, weight double"), None, [])
    [paths] = taken
    assert sorted(map(tuple, paths.collect())) == [("a", "b", 0.25), ("a", "c", 0.75), ("b", "c", 1.0)]
    held = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "src string, x double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = paths.join(held, on="src")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert joined.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
