import os
import random
from itertools import combinations
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from mulewatch.llm import shingle_join
from mulewatch.llm.shingle_join import drop_near_copies, first_reached, near_groups


def corpus() -> list[tuple[int | None, str | None, str]]:
    """Made-up texts: chains of small edits, shared passages, short and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(20, 300))]
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [" ".join([rng.choice(vocabulary) for _ in range(rng.randint(5, 30))] + passage) for _ in range(30)]
    texts += ["a b", "A\tb", "a b c", "a b c d", "a", "", None, " \n", "b a"]
    texts += [" ".join(f"x{i}" for i in range(11)), " ".join(f"x{i}" for i in range(12))]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def brute(rows, size, percent):
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    part = {i: i for i in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            part[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets.items())


@pytest.mark.parametrize(("size", "percent", "pivots", "run", "columns"), [(3, 90, 4, 1024, 8192), (5, 80, 1, 3, 50)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent, pivots, run, columns):
    for name, value in (("PIVOTS", pivots), ("RUN", run), ("COLUMNS", columns)):
        monkeypatch.setattr(shingle_join, name, value)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    want = brute(rows, size, percent)
    assert sorted(map(tuple, near_groups(docs, size, percent).collect())) == want
    assert len({x[2] for x in want}) < len(want) - 20
    if percent == 80:
        kept = drop_near_copies(docs, size, percent)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, least in want if i == least]


def test_chain_of_links_in_a_run():
    sets = [np.arange(i * 2, i * 2 + 20, dtype=np.uint64) for i in (3, 0, 2, 1, 40, 41)]
    assert first_reached(sets, 80).tolist() == [0, 0, 0, 0, 4, 4]
    assert first_reached(sets, 90).tolist() == [0, 1, 2, 3, 4, 5]


def test_empty_table_and_missing_ids(spark):
    assert near_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d")], "doc_id long, text string")
    assert {r.component_id for r in near_groups(docs).collect()} == {4}
    assert drop_near_copies(docs).count() == 3


def test_near_copies_without_ids(spark):
    words = [f"w{i}" for i in range(30)]
    one, two = " ".join(words), " ".join([*words, "x"])
    for ids, group in (((None, 7), 7), ((7, None), 7), ((None, None), None)):
        docs = spark.createDataFrame(list(zip(ids, (one, two))), "doc_id long, text string")
        assert [r.component_id for r in near_groups(docs).collect()] == [group, group]
    chain = [(None if k else 7, " ".join([*words, *"xyzuv"[:2 * k]])) for k in range(3)]  # the last two have no id
    docs = spark.createDataFrame(chain, "doc_id long, text string")
    assert [r.component_id for r in near_groups(docs).collect()] == [7, 7, 7]


def test_rows_that_share_an_id_are_dropped_by_their_own_text(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "x"])), (2, "a text of its own"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in drop_near_copies(docs).collect()} == {rows[0], *rows[2:]}


def test_packed_hashes_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 5000):
        found = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        packed = pa.scalar(shingle_join.pack(found), pa.binary())
        assert (shingle_join.unpack(packed) == found >> np.uint64(16)).all()


@pytest.mark.parametrize("percent", [80, 90])
def test_last_shingles_rule_out_no_link(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(12):
        base = np.unique(rng.integers(0, 1 << 64, rng.integers(5, 400), np.uint64))
        for lost in rng.uniform(0, 0.3, 5):
            sets.append(np.unique(np.r_[base[rng.random(len(base)) > lost], rng.integers(0, 1 << 64, 3, np.uint64)]))
    size = np.array([len(x) for x in sets])
    fits = shingle_join.may_link([shingle_join._last(x, percent) for x in sets], size, np.arange(len(sets)), percent)
    both = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    linked = (100 * both >= percent * (size[:, None] + size - both)) & ~np.eye(len(sets), dtype=bool)
    assert linked.any() and not (linked.any(axis=1) & ~fits).any() and not fits.all()


def test_shingles_of_texts_without_copies_are_not_written(spark, monkeypatch):
    written = []

    class Measured(shingle_join.Workspace):
        def write(self, df, name):
            table = super().write(df, name)
            written.extend(os.path.getsize(urlparse(f).path) for f in table.inputFiles())
            return table

    monkeypatch.setattr(shingle_join, "Workspace", Measured)
    rng = random.Random(5)
    texts = [" ".join(f"{rng.randrange(10 ** 6)}" for _ in range(240)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    assert {(r.doc_id, r.n_shingles) for r in near_groups(docs).collect()} == {(i, 238) for i in range(300)}
    assert sum(written) < sum(map(len, texts)) / 4
