"""A maximum-entropy language model with hashed features and a class-factored softmax.

A word's probability is that of its class after the words before it, times
its share of the class. Classes are groups of frequent words with similar
neighbours; all rarer words, and one place for unseen ones, share a last class.
The class is predicted from hashed features: each of the three words before
(two of them skip what lies between) and the last two together.

Word counts, neighbours and gradients all come from every training text.
Each round of training takes a part of the texts: every task starts from the
shared weights, makes gradient steps over its own texts, and the changes are
averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from mulewatch.llm.arrow import slices
from mulewatch.llm.hashing import LOWER, mix, split_words, text_bytes
from mulewatch.session import materialize

SLICE_BYTES = 1 << 19
#: Words that every task knows by count, words that have a class of their own kind, and neighbours they are grouped by.
KNOWN_WORDS, CLASS_WORDS, NEIGHBOURS = 1 << 18, 1 << 17, 32
#: Classes of frequent words; one more holds the rest, another the ends of texts.
CLASSES = 30
#: Neighbours that a word must have had to get one of these classes.
LEAST_SEEN = 4
#: Weight rows of each feature: frequent words have their own, others share by hash, the last is the text's start.
ROWS, OWN_ROWS = 4096, 3072
FEATURES = 4
#: Tokens of a gradient step, parts of the training texts, and the step size.
STEP_TOKENS, ROUNDS, RATE = 2048, 3, 0.04
#: Stands for the end of a text among the hashes of words.
END = np.uint64(0x5E0D0F7E87)
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Known words by hash: count, rank by count, and class; sorted by hash."""

    codes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Each code's index, or -1."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, -1)


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` holds every training word (code, n); the arrays score what tasks know by themselves."""

    counts: DataFrame
    words: Vocabulary
    weights: np.ndarray  # features x rows x classes
    bias: np.ndarray
    share: np.ndarray  # log10 of a known word's share of its class
    rest: float  # log10 of the rest class's total of count + 1


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lower-cased words and text ends, and where each text starts."""
    raw, at = text_bytes(column)
    words = split_words(LOWER[raw], at)
    texts = np.repeat(np.arange(len(at) - 1), np.diff(words.first))
    first = words.first + np.arange(len(at))
    out = np.full(int(first[-1]), END)
    out[np.arange(len(words.codes)) + texts] = words.codes
    return out, first


def _features(codes: np.ndarray, found: np.ndarray, first: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The weight rows (features x tokens) of what stands before each token."""
    place = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    rank = np.where(found >= 0, ranks[found], OWN_ROWS) if len(ranks) else np.full(len(codes), OWN_ROWS)
    row = np.where(rank < OWN_ROWS, rank, OWN_ROWS + (codes % np.uint64(ROWS - 1 - OWN_ROWS)).astype(np.int64))
    out = np.full((FEATURES, len(codes)), ROWS - 1)
    for back in (1, 2, 3):
        inside = place[back:] >= back
        out[back - 1, back:][inside] = row[:-back][inside]
    pair = mix(codes[1:-1] * np.uint64(3) + codes[:-2]) % np.uint64(ROWS - 1)
    inside = place[2:] >= 2
    out[3, 2:][inside] = pair[inside].astype(np.int64)
    return out


def _class_scores(rows: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Natural log of each class's probability (tokens x classes)."""
    score = weights[0].take(rows[0], axis=0)
    for feature in range(1, len(rows)):
        score += weights[feature].take(rows[feature], axis=0)
    score += bias
    score -= score.max(axis=1, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def _summed(rows: DataFrame) -> dict[int, np.ndarray]:
    """Sums of the arrays that tasks return as (part, values), one for each part."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("values")):
                values = np.frombuffer(values.as_buffer(), np.float32)
                sums[part] = sums[part] + values if part in sums else values.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())],
            names=["part", "values"])

    return {r.part: np.frombuffer(r["values"], np.float32)
            for r in rows.repartition("part").mapInArrow(add, "part int, values binary").collect()}


def _parts(values: list[np.ndarray]) -> pa.RecordBatch:
    """One row for ``_summed`` for each array."""
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(values)), pa.int32()), pa.array([v.astype(np.float32).tobytes() for v in values], pa.binary())],
        names=["part", "values"])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """code, n: how often each lower-cased word, and the end of a text, occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches, text, 4 * SLICE_BYTES):
            new, times = np.unique(tokens(batch.column(text))[0], return_counts=True)
            codes, inverse = np.unique(np.concatenate([codes, new]), return_inverse=True)
            n = np.bincount(inverse, np.concatenate([n, times])).astype(np.int64)
            if len(codes) >= COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], names=["code", "n"])
                codes, n = codes[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], names=["code", "n"])

    return docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _known(counts: DataFrame) -> Vocabulary:
    """The most frequent words, KNOWN_WORDS at most; which counts qualify follows from a table of count sizes."""
    size = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    room, least = KNOWN_WORDS, 1 << 30
    for row in sorted(sizes, reverse=True):
        room -= row.words
        if room < 0:
            break
        least = row["size"]
    rows = counts.where(size >= least).toPandas()
    order = np.argsort(rows["code"].to_numpy(np.int64).view(np.uint64))
    codes, n = rows["code"].to_numpy(np.int64).view(np.uint64)[order], rows["n"].to_numpy(np.int64)[order]
    ranks = np.empty(len(codes), np.int64)
    ranks[np.lexsort((codes, -n))] = np.arange(len(codes))
    return Vocabulary(codes, n, ranks, np.full(len(codes), CLASSES), sum(r.n for r in sizes), sum(r.words for r in sizes))


def _word_classes(docs: DataFrame, words: Vocabulary, text: str) -> np.ndarray:
    """Group frequent words by what stands beside them (k-means on the roots of neighbour shares)."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    n = min(CLASS_WORDS, len(words.codes))
    if not n:
        return words.classes

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = shared.value, np.zeros(NEIGHBOURS * n, np.int32)
        for batch in slices(batches, text, SLICE_BYTES):
            codes, _ = tokens(batch.column(text))
            found = known.find(codes)
            rank = np.where(found >= 0, known.ranks[found], n)
            for word, other in ((rank[1:], rank[:-1]), (rank[:-1], rank[1:])):
                both = (word < n) & (other < NEIGHBOURS)
                cell, times = np.unique(word[both] * NEIGHBOURS + other[both], return_counts=True)
                sums[cell] += times.astype(np.int32)
        yield _parts(np.array_split(sums, 16))

    found = _summed(_by_core(docs).mapInArrow(beside, "part int, values binary"))
    table = np.concatenate([found[k] for k in sorted(found)]).reshape(n, -1)
    seen = table.sum(axis=1) >= LEAST_SEEN
    table = np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))
    centres = table[:CLASSES].copy()  # the most frequent words
    weight = np.sqrt(np.sort(words.counts)[::-1][:n])
    for _ in range(25):
        nearest = np.argmax(table @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = np.average(table[nearest == k], axis=0, weights=weight[nearest == k])
    classes = np.full(len(words.codes), CLASSES)
    frequent = (words.ranks < n) & seen[np.minimum(words.ranks, n - 1)]
    classes[frequent] = nearest[words.ranks[frequent]]
    classes[words.codes == END] = CLASSES + 1
    return classes


def _by_core(docs: DataFrame) -> DataFrame:
    """No more partitions than tasks run at once, as each of them returns whole tables."""
    return docs.coalesce(max(1, docs.sparkSession.sparkContext.defaultParallelism))


def _train(docs: DataFrame, words: Vocabulary, bias: np.ndarray, text: str) -> np.ndarray:
    """Weights after a pass over all texts in ROUNDS parts."""
    context = docs.sparkSession.sparkContext
    weights = np.zeros((FEATURES, ROWS, len(bias)), np.float32)
    for turn in range(ROUNDS):
        shared = context.broadcast((words, weights, bias))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, start, bias = shared.value
            w, seen = start.copy(), np.full(start.shape[:2], 1e-2, np.float32)
            steps = 0
            for batch in slices(batches, text, SLICE_BYTES):
                codes, first = tokens(batch.column(text))
                found = known.find(codes)
                rows = _features(codes, found, first, known.ranks)
                target = np.where(found >= 0, known.classes[found], CLASSES) if len(known.codes) else np.full(len(codes), CLASSES)
                for low in range(0, len(codes), STEP_TOKENS):
                    part, y = rows[:, low:low + STEP_TOKENS], target[low:low + STEP_TOKENS]
                    error = np.exp(_class_scores(part, w, bias))
                    error[np.arange(len(y)), y] -= 1
                    for feature, row in enumerate(part):
                        order = np.argsort(row, kind="stable")
                        heads = np.flatnonzero(np.diff(row[order], prepend=-1))
                        gradient = np.add.reduceat(error[order], heads, axis=0)
                        touched = row[order[heads]]
                        seen[feature, touched] += (gradient ** 2).mean(axis=1)
                        w[feature, touched] -= RATE * gradient / np.sqrt(seen[feature, touched])[:, None]
                    steps += len(y)
            yield _parts([*(w - start) * np.float32(steps), np.array([steps])])

        part = docs.where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == turn)
        found = _summed(_by_core(part).mapInArrow(learn, "part int, values binary"))
        steps = float(found.pop(FEATURES, np.zeros(1))[0])
        if steps:
            weights = weights + np.concatenate([found[k] for k in sorted(found)]).reshape(weights.shape) / np.float32(steps)
    return weights


def fit_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Learn from all ``docs``. Null texts count as empty ones, which are only an end."""
    docs = docs.select(text)
    counts = materialize(count_words(docs, text), "word-counts")
    words = _known(counts)
    words = Vocabulary(words.codes, words.counts, words.ranks, _word_classes(docs, words, text), words.total, words.distinct)
    sums = np.bincount(words.classes, words.counts, CLASSES + 2)
    sums[CLASSES] = words.total - sums[:CLASSES].sum() - sums[CLASSES + 1]
    in_rest = words.distinct - int((words.classes != CLASSES).sum())
    rest = float(np.log10(sums[CLASSES] + in_rest + 1))
    share = np.where(words.classes == CLASSES, np.log10(words.counts + 1) - rest,
                     np.log10(words.counts / np.maximum(sums[words.classes], 1)))
    bias = np.log((sums + 0.5 * (sums > 0) + 1e-3) / (sums.sum() + 1)).astype(np.float32)
    weights = _train(docs, words, bias, text)
    return LanguageModel(counts, words, weights, bias, share, rest)


def score_texts(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for each row of ``docs``.

    Both scores are log10 probabilities of all words and the text's end.
    base_score takes each word's smoothed share of the training tokens, score
    is the model's. A null text is empty: its only token is the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.words, model.weights, model.bias, model.share, model.rest))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights, bias, share, rest = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text", SLICE_BYTES):
            codes, first = tokens(batch.column("text"))
            found = words.find(codes)
            rows, known = _features(codes, found, first, words.ranks), found >= 0
            target = np.where(known, words.classes[found], CLASSES) if len(words.codes) else np.full(len(codes), CLASSES)
            value = np.empty(len(codes))
            for low in range(0, len(codes), STEP_TOKENS):
                part = slice(low, low + STEP_TOKENS)
                y = target[part]
                value[part] = _class_scores(rows[:, part], weights, bias)[np.arange(len(y)), y] / np.log(10)
            value += np.where(known, share[found], -rest) if len(words.codes) else -rest
            base = np.where(known, np.log10(words.counts[found] + 1), 0) if len(words.codes) else np.zeros(len(codes))
            rare = np.flatnonzero(~known)
            ends = np.searchsorted(rare, first).astype(np.int32)
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), batch.column("doc_id"), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(known, first[:-1], dtype=np.int64)), pa.array(np.add.reduceat(base, first[:-1])),
                 pa.array(np.add.reduceat(value, first[:-1])),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(codes[rare].view(np.int64)))],
                names=["row", "doc_id", "n_tokens", "known", "base", "score", "rare"])
            row += n

    kind = dict(docs.dtypes)[doc_id]
    scored = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, f"row long, doc_id {kind}, n_tokens long, known long, base double, score double, rare array<long>"), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("code")).join(model.counts, "code")
            .groupBy("row").agg(F.count("*").alias("also"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    smooth = float(np.log10(model.words.total + model.words.distinct + 1))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("also", F.lit(0))).alias("n_known"),
        F.lit(model.words.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * smooth).alias("base_score"), (F.col("score") + more).alias("score"))
