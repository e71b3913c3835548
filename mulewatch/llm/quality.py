"""Text quality classifier: naive Bayes weighted n-grams in a linear support vector machine.

A text's features are indicators of its hashed character n-grams and of how
often a word repeats the one before it. Each indicator is scaled by the log
of how much likelier it is in good texts than in bad ones; dual coordinate
descent then fits a linear hinge-loss model, and a logistic curve turns its
margin into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mulewatch.llm.arrow import slices, texts

BITS = 18
LONGEST = 4
#: Labelled texts that a fit uses at most, chosen by a hash of their id.
LABELLED_ROWS = 8000


def features(text: str, mark: np.ndarray) -> np.ndarray:
    """Distinct feature numbers of a text. ``mark`` is an all-false scratch array."""
    raw = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    gram = raw
    for n in range(1, LONGEST + 1):
        mark[((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
        if n < LONGEST:
            gram = (gram[:-1] << np.uint32(8)) | raw[n:]
    words = text.split()
    same = sum(a == b for a, b in zip(words, words[1:]))
    for k in range(1, 6):
        mark[k] |= same * 2 ** k > len(words)
    found = np.flatnonzero(mark)
    mark[found] = False
    return found


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        margin = self._margin(found)
        return 1 / (1 + math.exp(min(700.0, max(-700.0, -(self.slope * margin + self.offset)))))

    def _margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / math.sqrt(max(len(found), 1)) + self.bias


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 20, seed: int = 0) -> QualityModel:
    """Fit on feature lists and 0/1 labels; a fifth of the rows sets the logistic curve."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    tune, train = order[:len(rows) // 5], order[len(rows) // 5:]
    counts = np.ones((2, 1 << BITS))
    for i in train:
        counts[labels[i], rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = np.zeros(1 << BITS), 0.0
    dual = np.zeros(len(rows))
    share = np.bincount(labels[train], minlength=2) / max(len(train), 1)
    for _ in range(passes):
        for i in rng.permutation(train):
            y, x = 2 * labels[i] - 1, ratio[rows[i]] / math.sqrt(max(len(rows[i]), 1))
            most = cost * 0.5 / max(share[labels[i]], 1e-9)
            slack = 1 - y * (weights[rows[i]] @ x + bias)
            step = min(most, max(0.0, dual[i] + slack / (x @ x + 1))) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * y * x
                bias += step * y
    plain = QualityModel((weights * ratio).astype(np.float32), bias, 1.0, 0.0)
    curve = tune if len(tune) else order
    margin = np.array([plain._margin(rows[i]) for i in curve])
    target = np.where(labels[curve] == 1, 1 - 1e-3, 1e-3)
    slope, offset = 1.0, 0.0
    for _ in range(100):  # Newton steps on the logistic loss, held by a small penalty
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        v, e = p * (1 - p) + 1e-6, p - target
        gradient = np.array([e @ margin + 1e-2 * (slope - 1), e.sum() + 1e-2 * offset])
        hessian = np.array([[v @ margin ** 2 + 1e-2, v @ margin], [v @ margin, v.sum() + 1e-2]])
        change = np.clip(np.linalg.solve(hessian, gradient), -1, 1)
        slope, offset = slope - change[0], offset - change[1]
        if np.abs(change).max() < 1e-6:
            break
    return QualityModel(plain.weights, bias, float(slope), float(offset))


def constant_model(labels: np.ndarray) -> QualityModel:
    """A model for labels that tell nothing apart: it scores every text by their share of 1, and 0.5 without any."""
    share = min(max(float(labels.mean()), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    return QualityModel(np.zeros(1 << BITS, np.float32), 0.0, 1.0, math.log(share / (1 - share)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                text: str = "text", rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on the labelled documents, or on about ``rows`` of them if there are more.

    ``labels`` has the id and a 0/1 label; null labels are left out, and of
    repeated ids the smallest label counts. Where only one label occurs, or
    none, every text gets the same score.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("__id")).agg(F.min(label).cast("int").alias("__label")))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "__id").select("__id", "text", "__label")  # at most about ``rows`` small rows

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = np.zeros(1 << BITS, bool)
        for batch in slices(batches, "text"):
            found = [features(t, mark).astype(np.int32).tobytes() for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("__id"), batch.column("__label"), pa.array(found, pa.binary())],
                                             names=["id", "label", "found"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        y = np.array([x[1] for x in read], int)
        m = fit([np.frombuffer(x[2], np.int32) for x in read], y) if len(set(y)) == 2 else constant_model(y)
        yield pa.RecordBatch.from_pydict({"weights": [m.weights.tobytes()], "bias": [float(m.bias)],
                                          "slope": [m.slope], "shift": [m.offset]})

    model = (sample.mapInArrow(read, f"id {dict(docs.dtypes)[doc_id]}, label int, found binary").repartition(1)
             .mapInArrow(learn, "weights binary, bias double, slope double, shift double").first())
    if model is None:
        return constant_model(np.zeros(0))
    return QualityModel(np.frombuffer(model.weights, np.float32), model.bias, model.slope, model["shift"])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; higher means that label 1 is likelier.

    Null and empty texts are scored like any other. A column already named
    like ``score`` is replaced. Rows stay in their partitions (no shuffle).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = np.zeros(1 << BITS, bool)
        for batch in slices(batches, text):
            found = [shared.value.score(features(t, mark)) for t in texts(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.float64())],
                                             names=[*kept, score])

    return docs.select(*kept).mapInArrow(run, docs.select(*kept, F.lit(0.0).alias(score)).schema)
