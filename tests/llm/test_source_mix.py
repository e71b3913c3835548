import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from mulewatch.llm.source_mix import apply_mix, fly, land, mix_sources


@settings(deadline=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(0, 50)), max_size=60), st.integers(0, 9))
def test_flight_keeps_both_totals(pairs, seed):
    p, size = np.array([x[0] for x in pairs]), np.array([x[1] for x in pairs])
    out = fly(p, size, np.random.default_rng(seed))
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert abs(out.sum() - p.sum()) < 1e-4 and abs((out * size).sum() - (p * size).sum()) < 1e-2
    assert set(land(out, size)) <= {0.0, 1.0}


def test_flight_is_unbiased():
    p, size = np.full(9, 0.3), np.arange(9)
    mean = np.mean([fly(p, size, np.random.default_rng(i)) for i in range(4000)], axis=0)
    assert np.abs(mean - p).max() < 0.04


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 40))), "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    return spark.createDataFrame([*rows, (3000, None, None), (3001, "a b", None), (3002, "a", "tiny")],
                                 "doc_id long, text string, source string")


def expected_targets(size: dict) -> dict:
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(size.values()), {}
    while True:
        free = {s: left * weight[s] / sum(weight[t] for t in names if t not in full) for s in names if s not in full}
        over = {s: 2.0 * size[s] for s, t in free.items() if t > 2 * size[s]}
        if not over:
            return full | free
        full |= over
        left -= sum(over.values())


def test_sources_meet_their_targets(docs):
    rows = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3003))
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        size[s], taken[s], target[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r.taken, r.target
        assert 0 <= r.taken <= 2 * r["size"] and r.taken == r.copies * r["size"]
    want = expected_targets(size)
    for s in size:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 40


def test_reruns_agree_and_apply(docs):
    first = {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(5)).collect()}
    mix = mix_sources(docs)
    assert first == {(r.doc_id, r.taken) for r in mix.collect()}
    assert apply_mix(docs, mix).count() == mix.selectExpr("sum(copies)").first()[0]
    assert mix_sources(docs.limit(0)).count() == 0
