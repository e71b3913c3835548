"""Hard negatives for contrastive training: near rows of another label, by exact integer scores.

Anchors are packed into blocks, and every block meets every row. Tasks
multiply tiles of anchors and rows by Strassen's method and keep only the best
few partners of each anchor, so lists from many tasks merge into the exact
answer. Two passes are made: one finds the positives, whose scores then bound
the window in which the other finds negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from mulewatch.session import materialize

#: Matrices with a side of at most this are multiplied directly.
LEAF = 32
#: Anchors in one block, which travels as one row.
BLOCK = 16_384
#: Anchors and rows whose scores a task holds at once.
TILE = 512, 4_096
#: Partners a task holds before it drops all but the best of each anchor, and hands those on if they are still many.
HELD = 1 << 20


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of int64 matrices with seven half-size products instead of eight."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return multiply(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n], out[:m, n:] = p1 + p4 - p5 + p7, p3 + p5
    out[m:, :n], out[m:, n:] = p2 + p4, p1 - p2 + p3 + p6
    return out


def to_matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components; short vectors end in zeros."""
    ends = vectors.offsets.to_numpy()
    sizes = np.diff(ends)
    values = np.floor(scale * vectors.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]].astype(np.float64))
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    if out.size and np.abs(values).max(initial=0) >= (1 << 31) / np.sqrt(out.shape[1]):
        raise ValueError("components are too large for exact 64-bit scores")
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


class Heaps:
    """The best partners of many keys: higher scores first, then smaller ids."""

    def __init__(self, most: int):
        self.most, self.parts, self.held = most, [], 0

    def add(self, keys: np.ndarray, ids: np.ndarray, scores: np.ndarray, fits: np.ndarray) -> None:
        """Offer row i of ``scores`` to ``keys[i]`` where it ``fits``."""
        if scores.shape[1] > self.most:
            least = np.where(fits, scores, np.iinfo(np.int64).min)
            cut = np.partition(least, -self.most, axis=1)[:, -self.most]
            fits = fits & (scores >= cut[:, None])
        row, column = np.nonzero(fits)
        self.parts.append((keys[row], scores[row, column], ids[column]))
        self.held += len(row)

    def shrink(self) -> None:
        self.parts = [self.best()]
        self.held = len(self.parts[0][0])

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, scores and ids of all that are still among the best."""
        if not self.parts:
            return (np.zeros(0, np.int64),) * 3
        keys, scores, ids = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((ids, -scores, keys))
        keys, scores, ids = keys[order], scores[order], ids[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        place = np.arange(len(keys)) - np.repeat(first, np.diff(np.r_[first, len(keys)]))
        kept = place < self.most
        return keys[kept], scores[kept], ids[kept]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one row that holds them all."""
    for batch in batches:
        for part in (batch.slice(at, TILE[1]) for at in range(0, batch.num_rows, TILE[1])):
            rows = pa.StructArray.from_arrays(part.columns, fields=list(part.schema))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)],
                                             names=["rows"])


def _search(rows: DataFrame, anchors: DataFrame, most: int, scale: int,
            offer: Callable[[Heaps, np.ndarray, pa.StructArray, pa.StructArray, np.ndarray, np.ndarray], None]
            ) -> DataFrame:
    """Compare every anchor with every row; key, partner and score of the best ``most`` of each key."""
    count = anchors.count()
    blocks = -(-count // BLOCK)
    packed = (anchors.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(max(blocks, 1))))
              .groupBy("block").agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors")))
    kind = rows.select(F.collect_list(F.struct("id", "label", "vector")).alias("rows")).schema["rows"].dataType
    tiles = rows.select("id", "label", "vector").mapInArrow(_tiles, f"rows {kind.simpleString()}")
    pairs = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)) if blocks else
                                                F.array().cast("array<int>"))).join(packed, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            keys, scores, ids = heaps.best()
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids), pa.array(scores)],
                                              names=["key", "partner", "score"])

        heaps = Heaps(most)
        for batch in batches:
            for i in range(batch.num_rows):
                tile, block = (batch.column(c).slice(i, 1).flatten() for c in ("rows", "anchors"))
                right = to_matrix(tile.field("vector"), scale)
                for at in range(0, len(block), TILE[0]):
                    some = block.slice(at, TILE[0])
                    some = pa.StructArray.from_arrays(some.flatten(), fields=list(some.type))
                    left = to_matrix(some.field("vector"), scale)
                    wide = max(left.shape[1], right.shape[1])
                    offer(heaps, some, tile, *(np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in (left, right)))
                    if heaps.held > HELD:
                        heaps.shrink()
                    if heaps.held > HELD // 2:
                        yield found()
                        heaps = Heaps(most)
        yield found()

    found = pairs.select("rows", "anchors").mapInArrow(search, "key long, partner long, score long")
    order = F.struct((-F.col("score")).alias("below"), F.col("partner").alias("partner"))
    return (found.groupBy("key").agg(F.slice(F.sort_array(F.collect_list(order)), 1, most).alias("best"))
            .select("key", F.posexplode("best").alias("place", "best"))
            .select("key", (F.col("place") + 1).alias("rank"), "best.partner", (-F.col("best.below")).alias("score")))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label",
                        vector: str = "embedding", positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the inner product of two vectors whose components are
    ``floor(scale * x)``; higher ones come first, then smaller ids. Each
    anchor has up to ``positives`` best other rows of its label, and for each
    of them up to ``negatives`` best rows of other labels whose score lies
    between ``window`` percent of the positive's. ``rank`` counts from 1.

    Rows with a null label, vector or component, or one that isn't finite,
    take no part. Shorter vectors count as ending in zeros. Where ids repeat,
    each row has its own place in the lists, but none is a partner of an
    anchor with its id. Without anchors or partners the result is empty.
    """
    low, high = window
    sound = ~F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    chosen = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & sound)
    names = [F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
             F.col(vector).alias("vector")]
    anchors = materialize(chosen.where(is_anchor).select(F.monotonically_increasing_id().alias("anchor"), *names),
                          "anchors")
    chosen = chosen.select(*names)

    def column(of: pa.StructArray, name: str) -> np.ndarray:
        return of.field(name).to_numpy(zero_copy_only=False)

    def offer_positives(heaps, some, tile, left, right) -> None:
        ours, theirs = column(some, "label"), column(tile, "label")
        for value in np.intersect1d(ours, theirs):
            a, b = np.flatnonzero(ours == value), np.flatnonzero(theirs == value)
            ids = column(tile, "id")[b]
            heaps.add(column(some, "anchor")[a], ids, multiply(left[a], right[b].T),
                      column(some, "id")[a][:, None] != ids)

    def offer_negatives(heaps, some, tile, left, right) -> None:
        scores, ids = multiply(left, right.T), column(tile, "id")
        other = (column(some, "label")[:, None] != column(tile, "label")) & (column(some, "id")[:, None] != ids)
        bounds = some.field("bounds")
        counts, flat = np.diff(bounds.offsets.to_numpy()), bounds.flatten().to_numpy()
        first = np.cumsum(counts) - counts
        for k in range(counts.max(initial=0)):
            has = np.flatnonzero(counts > k)
            bound, score = flat[first[has] + k][:, None], 100 * scores[has]
            heaps.add(column(some, "anchor")[has] * positives + k, ids, scores[has],
                      other[has] & (low * bound <= score) & (score <= high * bound))

    best = materialize(_search(chosen, anchors, positives, scale, offer_positives), "positives")
    bounds = best.groupBy(F.col("key").alias("anchor")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("bounds"))
    found = _search(chosen, anchors.join(bounds, "anchor"), negatives, scale, offer_negatives)
    pairs = best.join(anchors.select("anchor", "id"), best.key == anchors.anchor).select(
        (F.col("anchor") * positives + F.col("rank") - 1).alias("key"), F.col("id").alias("anchor_id"),
        F.col("partner").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.withColumnsRenamed({"partner": "negative_id", "score": "negative_score"}).join(pairs, "key").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
