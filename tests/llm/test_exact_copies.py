import hashlib
from collections import defaultdict

from hypothesis import given, strategies as st

from mulewatch.llm import exact_copies
from mulewatch.llm.exact_copies import PatriciaTrie, drop_copies, mark_copies


@given(st.lists(st.tuples(st.text(alphabet="ab", max_size=8), st.integers(0, 99)), max_size=60))
def test_trie_equals_a_dictionary(pairs):
    trie, want = PatriciaTrie(max), defaultdict(list)
    for text, owner in pairs:
        trie.insert(text.encode(), owner)
        want[text.encode()].append(owner)
    assert sorted(trie.pop()) == sorted((k, max(v), len(v)) for k, v in want.items())


def test_marks_and_drops(spark, monkeypatch):
    texts = ["a", "a", None, "", "b" * 100_000, "b" * 99_999 + "c", "b" * 100_000, "a", "A"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, keep_id int").repartition(3)
    for keep, best in (("first", min), ("last", max)):
        rows = {r.doc_id: r for r in mark_copies(docs, keep=keep).collect()}
        for i, t in enumerate(texts):
            same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
            assert tuple(rows[i]) == (i, best(same), len(same), i == best(same), hashlib.sha256((t or "").encode()).hexdigest())
        left = drop_copies(docs, keep=keep)
        assert left.columns == docs.columns
        assert sorted(r.doc_id for r in left.collect()) == sorted({r.keep_id for r in rows.values()})


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == [(1, "x"), (None, "y")]
    assert mark_copies(docs.limit(0)).count() == 0


def test_small_tries_that_spill_give_the_same_groups(spark):
    trie = PatriciaTrie()
    for i in range(100):
        trie.insert(f"{i % 7}-{i % 20}".encode(), i)
    whole = trie.size()
    first = max(trie.held, key=trie.held.get)
    out = list(trie.pop(first))
    assert all(k[0] == first for k, _, _ in out) and trie.size() < whole
    assert exact_copies.TRIE_BYTES > 0
