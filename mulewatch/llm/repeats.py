"""Finding windows of text that occur earlier in a corpus.

A window is a fixed number of consecutive tokens (words or bytes) of one
document. Consecutive windows that share a minimiser travel together:

1. Every task reports the minimisers of its documents; those seen only once
   in the corpus are dropped, so texts without repeats cost no more than that.
2. Documents with shared minimisers pack each such run of windows into one
   string and send it to the minimiser's bucket. Of equal strings that a task
   has met, only the earliest has to ask.
3. In a bucket equal strings fall together, and the windows of the different
   strings that are left are compared exactly.

A minimiser with very many occurrences is dealt out window by window, so that
no bucket outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from mulewatch.llm.arrow import slices
from mulewatch.llm.hashing import (Runs, gram_codes, minimiser_runs, mix, rolling_codes, split_words,
                                   substring_codes, text_bytes)

#: Bytes of text that a task looks at together.
SLICE_BYTES = 1 << 19
#: Occurrences from which a minimiser's windows are dealt out one by one.
HOT = 200_000
#: Bytes of packed strings that a task remembers to answer later copies itself.
SEEN_BYTES = 32 << 20
#: Rows and bytes of complete buckets that are compared together.
BUCKET_ROWS, BUCKET_BYTES = 50_000, 8 << 20


@dataclass(frozen=True)
class Windows:
    """``size`` tokens, found by minimisers of ``gram`` tokens.

    ``classes(strings, counts, buckets)`` numbers all windows of the given
    strings, equal ones of a bucket alike. With ``within``, an earlier place
    in the same document counts as a repeat too.
    """

    size: int
    gram: int
    words: bool
    within: bool
    classes: Callable[[list[bytes], list[int], list[int]], np.ndarray]

    def runs(self, column: pa.Array) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The runs of a batch, the first token of each text, token starts and ends, and all bytes."""
        raw, at = text_bytes(column)
        if self.words:
            words = split_words(raw, at)
            return (minimiser_runs(gram_codes(words.codes, self.gram), words.first, self.size, self.gram),
                    words.first, words.start, words.end, raw)
        every = np.arange(len(raw) + 1)
        return minimiser_runs(rolling_codes(raw, self.gram), at, self.size, self.gram), at, every[:-1], every[1:], raw


def with_row_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """id (null ids come last), text, and one number for rows equal in both."""
    place = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    return docs.select(place.alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("id", "text"))


def _shared_grams(docs: DataFrame, windows: Windows) -> DataFrame:
    """row, grams and hot: the minimisers of a document that occur elsewhere, and the very frequent ones of them."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            runs, first, *_ = windows.runs(batch.column("text"))
            rows = batch.column("row").to_numpy()[np.searchsorted(first, runs.start, "right") - 1]
            order = np.lexsort((rows, runs.gram))
            gram, rows = runs.gram[order], rows[order]
            new_gram = np.r_[True, gram[1:] != gram[:-1]][:len(gram)]
            new_row = new_gram | np.r_[True, rows[1:] != rows[:-1]][:len(gram)]
            heads = np.flatnonzero(new_gram)
            places = np.diff(np.r_[heads, len(gram)])
            kept = np.cumsum(np.r_[0, new_row])
            ends = np.r_[kept[heads], kept[-1]].astype(np.int32)
            seen = places if windows.within else np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[heads].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(rows[new_row])),
                 pa.array(seen.astype(np.int32))], names=["gram", "rows", "seen"])

    total = F.sum("seen").over(Window.partitionBy("gram"))
    return (docs.select("row", "text").mapInArrow(report, "gram long, rows array<long>, seen int")
            .withColumn("total", total).where("total > 1")
            .select("gram", "total", F.explode("rows").alias("row"))
            .groupBy("row").agg(F.collect_set("gram").alias("grams"),
                                F.collect_set(F.when(F.col("total") > HOT, F.col("gram"))).alias("hot")))


def _pack(docs: DataFrame, windows: Windows) -> DataFrame:
    """A row for each run with a shared minimiser; without a string where an earlier copy is already known."""

    def member(column: pa.Array, runs: Runs, text: np.ndarray) -> np.ndarray:
        values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        sizes = np.diff(column.offsets.to_numpy())
        return np.isin(runs.gram ^ mix(text.astype(np.uint64)),
                       values ^ mix(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple] = {}
        held = 0
        for batch in slices(batches, "text", SLICE_BYTES):
            runs, first, start, end, raw = windows.runs(batch.column("text"))
            text = np.searchsorted(first, runs.start, "right") - 1
            chosen = member(batch.column("grams"), runs, text)
            hot = member(batch.column("hot"), runs, text)
            lone = chosen & hot
            runs = Runs(*(np.concatenate([x[chosen & ~hot], y]) for x, y in zip(
                (runs.start, runs.count, runs.gram), _one_by_one(runs, lone))))
            alone = int((~(hot[chosen])).sum())
            text = np.searchsorted(first, runs.start, "right") - 1
            last = runs.start + runs.count + windows.size - 2
            data = raw.tobytes()
            bucket = runs.gram.copy()
            if alone < len(bucket):
                # equal words between different white space must meet, so their codes decide
                low, high = runs.start[alone:], last[alone:] + 1
                bucket[alone:] = _window_codes(windows, raw, start, end, low, high)
            out: list[list] = []
            for key, id_, row, place, count, a, b in zip(
                    bucket.view(np.int64).tolist(), batch.column("id").to_numpy()[text].tolist(),
                    batch.column("row").to_numpy()[text].tolist(), (runs.start - first[text]).tolist(),
                    runs.count.tolist(), start[runs.start].tolist(), end[last].tolist()):
                string = b" ".join(data[a:b].split()) if windows.words else data[a:b]
                rank = (id_, row, place) if windows.within else (id_,)
                best = seen.get(string)
                if best is not None and best < rank:
                    before = out[-1] if out else None
                    if before and before[5] is None and before[2] == row and before[3] + before[4] == place:
                        before[4] += count  # goes on where the last known copy ends
                    else:
                        out.append([row, id_, row, place, count, None])
                    continue
                if best is None:
                    held += len(string) + 150
                    if held > SEEN_BYTES:
                        seen, held = {}, 0
                seen[string] = rank
                out.append([key, id_, row, place, count, string])
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, kinds)],
                names=["bucket", "id", "row", "start", "count", "packed"])

    return docs.select("id", "row", "text", "grams", "hot").mapInArrow(
        pack, "bucket long, id long, row long, start long, count int, packed binary")


def _one_by_one(runs: Runs, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    count = runs.count[which]
    begin = np.cumsum(count) - count
    start = np.repeat(runs.start[which] - begin, count) + np.arange(count.sum())
    return start, np.ones(len(start), count.dtype), np.repeat(runs.gram[which], count)


def _window_codes(windows: Windows, raw, start, end, low, high) -> np.ndarray:
    if not windows.words:
        return substring_codes(raw, low, high)
    codes = gram_codes(substring_codes(raw, start, end), windows.size)
    return codes[low]


def _compare(packed: DataFrame, windows: Windows) -> DataFrame:
    """row, start, count: runs of windows that occur earlier."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in slices(batches, "packed"):
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if (len(rows) >= BUCKET_ROWS or held >= BUCKET_BYTES) and row[0] != rows[-1][0]:
                    yield _repeated(rows, windows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[5] or b"")
        if rows:
            yield _repeated(rows, windows)

    return (packed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "row long, start long, count int"))


def _repeated(rows: list[tuple], windows: Windows) -> pa.RecordBatch:
    out: list[tuple[int, int, int]] = []
    best: dict[tuple[int, bytes], tuple] = {}
    ranks = [(r[1], r[2], r[3]) if windows.within else (r[1],) for r in rows]
    for (bucket, _, _, _, _, string), rank in zip(rows, ranks):
        if string is not None:
            known = best.get((bucket, string))
            if known is None or rank < known:
                best[bucket, string] = rank
    strings: dict[int, list[bytes]] = {}
    for bucket, string in best:
        strings.setdefault(bucket, []).append(string)
    asked = {(b, s): i for i, (b, s) in enumerate((b, s) for b, many in strings.items() if len(many) > 1 for s in many)}
    spans: dict[int, list[tuple[int, int]]] = {}
    counts = [0] * len(asked)
    for row in rows:
        i = asked.get((row[0], row[5]))
        if i is not None:
            counts[i] = row[4]
    if asked:
        classes = windows.classes([s for _, s in asked], counts, [b for b, _ in asked])
        order = {rank: i for i, rank in enumerate(sorted({best[x] for x in asked}))}
        rank = np.repeat([order[best[x]] for x in asked], counts)
        least = np.full(int(classes.max()) + 1, len(order))
        np.minimum.at(least, classes, rank)
        late = np.r_[False, rank > least[classes], False]
        first = np.cumsum([0, *counts])
        edge = np.zeros(len(late), bool)
        edge[first] = True
        begin = np.flatnonzero(late[1:-1] & (~late[:-2] | edge[:-2]))
        finish = np.flatnonzero(late[1:-1] & (~late[2:] | edge[1:-1])) + 1
        for i, a, b in zip((np.searchsorted(first, begin, "right") - 1).tolist(), begin.tolist(), finish.tolist()):
            spans.setdefault(i, []).append((a - int(first[i]), b - a))
    for (bucket, _, row, start, count, string), rank in zip(rows, ranks):
        if string is None or rank > best[bucket, string]:
            out.append((row, start, count))
        elif (bucket, string) in asked:
            out.extend((row, start + a, n) for a, n in spans.get(asked[bucket, string], ()))
    columns = zip(*out) if out else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))],
                                      names=["row", "start", "count"])


def earlier_windows(docs: DataFrame, windows: Windows) -> DataFrame:
    """``docs`` (from ``with_row_key``) with starts and counts of the runs of windows that occur earlier, or null."""
    shared = docs.join(_shared_grams(docs, windows), "row")
    late = (_compare(_pack(shared, windows), windows).distinct().groupBy("row")
            .agg(F.collect_list(F.struct("start", "count")).alias("late")))
    return docs.join(late, "row", "left").select(
        "id", "text", F.col("late.start").alias("starts"), F.col("late.count").alias("counts"))


def covered(starts: list[int] | None, counts: list[int] | None, size: int, length: int) -> np.ndarray:
    """Which of ``length`` tokens lie in a late window of ``size`` tokens."""
    steps = np.zeros(length + 1, np.int64)
    if starts:
        begin = np.asarray(starts)
        np.add.at(steps, begin, 1)
        np.add.at(steps, begin + np.asarray(counts) + size - 1, -1)
    return np.cumsum(steps[:-1]) > 0
