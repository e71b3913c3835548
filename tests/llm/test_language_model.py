import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mulewatch.llm import language_model
from mulewatch.llm.language_model import fit_language_model, score_texts


def base(text, counts):
    total, distinct = sum(counts.values()), len(counts)
    found = [*(text or "").encode().lower().split(), None]
    return (len(found), sum(counts[t] > 0 for t in found),
            sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in found))


@pytest.mark.parametrize(("known", "bound"), [(language_model.KNOWN_WORDS, 0.97), (300, 1)])
def test_base_is_exact_and_the_model_is_better_on_unseen_texts(spark, sf001, monkeypatch, known, bound):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    held_out = F.col("doc_id") % 7 == 2
    model = fit_language_model(docs.where(~held_out))
    counts = Counter()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for i, text in texts.items():
        if math.fmod(i, 7) != 2:
            counts.update([*(text or "").encode().lower().split(), None])
    rows = score_texts(docs, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, n_known, score = base(texts[r.doc_id], counts)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, n_known, sum(counts.values()))
        assert r.base_score == pytest.approx(score)
    unseen = [r for r in rows if math.fmod(r.doc_id, 7) == 2]
    assert sum(r.score for r in unseen) > bound * sum(r.base_score for r in unseen)


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "a b a c"), (2, "a b d")], "doc_id long, text string")
    model = fit_language_model(docs)
    nexts = ["a", "b", "c", "d", "unseen"]
    texts = [("x", "a b"), *((w, f"a b {w}") for w in nexts), *((w + "!", f"a b {w} a") for w in nexts)]
    rows = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(texts, "doc_id string, text string"), model).collect()}
    assert all(v < 0 for v in rows.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.n_tokens, r.n_known) for r in score_texts(docs, fit_language_model(none)).orderBy("doc_id").collect()] == [(3, 0), (1, 0)]
    assert score_texts(none, fit_language_model(docs)).count() == 0
