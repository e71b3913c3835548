import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from mulewatch.llm.periodic_runs import collapse_runs, find_runs, lyndon_groups, repetitive_stretches

WORDS = st.one_of(st.lists(st.integers(0, 2), max_size=40), st.builds(
    lambda head, part, times, tail: head + part * times + tail, st.lists(st.integers(0, 4), max_size=8),
    st.lists(st.integers(0, 4), min_size=1, max_size=7), st.integers(1, 9), st.lists(st.integers(0, 4), max_size=8)))


def _brute_runs(words, least, repeats):
    out, n = set(), len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, period)):
                out.add((start, end - start, period))
            start = end - period + 1
    return out


@given(WORDS)
def test_lengths_reach_the_next_smaller_suffix(words):
    size, group = lyndon_groups(words)
    n = len(words)
    want = [next((j for j in range(i + 1, n) if words[j:] < words[i:]), n) - i for i in range(n)]
    assert size.tolist() == want
    parts = [tuple(words[i:i + k]) for i, k in enumerate(want)]
    assert all((group[i] == group[j]) == (parts[i] == parts[j]) for i in range(n) for j in range(i))


@settings(max_examples=600)
@given(WORDS, st.sampled_from([(6, 4), (2, 2), (5, 3)]))
def test_runs_equal_brute_force(words, limits):
    codes = np.array(words, np.uint64) * np.uint64(977)
    found = set()
    for low, high in repetitive_stretches(codes, np.array([0, len(words)]), *limits).tolist():
        found |= find_runs(codes, low, high, *limits)
    assert found == _brute_runs(words, *limits)


def test_collapses_tables(spark):
    tail = "buy now cheap " * 4000
    texts = ["a b a b a b a b a c", "no no no no no no", None, "", " \n", "one two three", "x " + tail, "é é é é é é é",
             "no no no no no no"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    got = {r.doc_id: r for r in collapse_runs(docs.repartition(2)).collect()}
    assert [tuple(r) for r in got[0].runs] == [(0, 9, 2)] and got[0].collapsed == "a b c"
    assert got[1].collapsed == got[8].collapsed == "no" and got[7].collapsed == "é"
    assert [got[i].collapsed for i in (2, 3, 4, 5)] == ["", "", "", "one two three"]
    assert got[6].collapsed == "x buy now cheap" and [tuple(r) for r in got[6].runs] == [(1, 12_000, 3)]
    assert [got[i].n_words for i in (2, 4, 6)] == [0, 0, 12_001]
    assert collapse_runs(docs.where(F.lit(False))).count() == 0
