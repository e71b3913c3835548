"""Removing passages of words that an earlier document has too.

Windows of consecutive words are partitioned as super-k-mers: neighbours with
the same minimiser travel as one packed string to its bucket, where sorting
the windows brings equal ones together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mulewatch.llm.arrow import slices
from mulewatch.llm.hashing import text_bytes
from mulewatch.llm.repeats import Windows, covered, earlier_windows, with_row_key

#: Words of a minimiser.
GRAM = 4


def sorted_windows(size: int):
    """Numbers the windows of ``size`` words by their place in sorted order; equal ones get one number."""

    def classes(strings: list[bytes], counts: list[int], buckets: list[int]) -> np.ndarray:
        found = []
        for string, count, bucket in zip(strings, counts, buckets):
            words = string.split(b" ")
            found.extend((bucket, b" ".join(words[i:i + size])) for i in range(count))
        out, number, last = np.zeros(len(found), np.int64), -1, None
        for i in sorted(range(len(found)), key=found.__getitem__):
            if found[i] != last:
                number, last = number + 1, found[i]
            out[i] = number
        return out

    return classes


def remove_repeated_words(docs: DataFrame, size: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, kept, n_words and n_removed for each row of ``docs``.

    A word goes if it lies in ``size`` consecutive words of its document that
    also stand in a document with a smaller id; all are judged on the input.
    ``kept`` holds the other words, joined by one space. Null texts have no
    words. Rows with the same id never repeat each other, and rows without an
    id come after all others.
    """
    windows = Windows(size, min(GRAM, size), words=True, within=False, classes=sorted_windows(size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, at = text_bytes(batch.column("text"))
            data, kept, total, gone = raw.tobytes(), [], [], []
            for a, b, starts, counts in zip(at[:-1].tolist(), at[1:].tolist(), batch.column("starts").to_pylist(),
                                            batch.column("counts").to_pylist()):
                words = data[a:b].split()
                total.append(len(words))
                if starts:
                    late = covered(starts, counts, size, len(words))
                    words = [words[i] for i in np.flatnonzero(~late)]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                 pa.array(gone, pa.int64())], names=["id", "kept", "n_words", "n_removed"])

    found = earlier_windows(with_row_key(docs, doc_id, text), windows)
    return (found.mapInArrow(cut, "id long, kept string, n_words long, n_removed long")
            .withColumn("id", F.when(F.col("id") < (1 << 63) - 1, F.col("id"))).withColumnRenamed("id", "doc_id"))
