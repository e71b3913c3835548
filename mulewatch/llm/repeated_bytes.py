"""Removing byte strings that stand earlier in a corpus, by sorting suffixes.

The suffixes that can repeat meet in the bucket of their minimiser. There,
deep-shallow sorting orders them: a multikey quicksort looks at eight bytes
at a time and sets aside whatever is alone; groups that still agree at the
shallow depth have long common prefixes and are ordered by blind tries, which
store branching positions only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mulewatch.llm.arrow import slices
from mulewatch.llm.hashing import text_bytes
from mulewatch.llm.repeats import Windows, covered, earlier_windows, with_row_key

#: Bytes of a minimiser.
GRAM = 32
#: Bytes that the multikey quicksort looks at before tries take over.
SHALLOW = 64


def blind_trie(strings: list[bytes]) -> list[int]:
    """The index of the first equal string for each of some strings of one length."""
    root: list | int = 0
    same = [0] * len(strings)
    for i in range(1, len(strings)):
        string, node = strings[i], root
        while not isinstance(node, int):  # blind: bytes between the branches are not compared
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        found = strings[node]
        if found == string:
            same[i] = node
            continue
        differ = int.from_bytes(found, "big") ^ int.from_bytes(string, "big")
        at = len(string) - (differ.bit_length() + 7) // 8
        above, node = None, root
        while not isinstance(node, int) and node[0] < at:
            above, node = node, node[1][string[node[0]]]
        same[i] = i
        if not isinstance(node, int) and node[0] == at:
            node[1][string[at]] = i
            continue
        branch = [at, {found[at]: node, string[at]: i}]
        if above is None:
            root = branch
        else:
            above[1][string[above[0]]] = branch
    return same


def deep_shallow(size: int):
    """Numbers the substrings of ``size`` bytes; equal ones of a bucket get one number."""

    def classes(strings: list[bytes], counts: list[int], buckets: list[int]) -> np.ndarray:
        data = b"".join(strings) + bytes(8)
        counts_, lengths = np.asarray(counts), np.array([len(s) for s in strings])
        first = np.cumsum(counts_) - counts_
        at = np.repeat(np.cumsum(lengths) - lengths - first, counts_) + np.arange(counts_.sum())
        eight = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
        out = np.arange(len(at))  # the number of a class is one of its members
        left = np.arange(len(at))
        group = np.repeat(np.unique(buckets, return_inverse=True)[1], counts_)
        depth = 0
        while depth < min(SHALLOW, size - 7) and len(left):
            key = eight[at[left] + depth].astype(np.uint64)
            order = np.lexsort((key, group))
            left, group, key = left[order], group[order], key[order]
            new = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
            alone = new & np.r_[new[1:], True]
            left, group = left[~alone], np.cumsum(new)[~alone]
            depth += 8
        if len(left):
            edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
            places = at[left].tolist()
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                same = blind_trie([data[p + depth:p + size] for p in places[a:b]])
                out[left[a:b]] = left[a:b][same]
        return out

    return classes


def remove_repeated_bytes(docs: DataFrame, size: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, kept, n_bytes, n_removed and n_spans for each row of ``docs``.

    A byte of the UTF-8 text goes if it lies in ``size`` bytes of its
    document that also start earlier: in a document with a smaller id, or
    before in the same one; all are judged on the input. ``kept`` is binary,
    as a cut may split a character, and ``n_spans`` counts the runs of bytes
    removed. A null text is empty. Equal rows count as one document, other
    rows with a common id have a fixed order, and rows without an id come
    after all others.
    """
    windows = Windows(size, min(GRAM, size), words=False, within=True, classes=deep_shallow(size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, at = text_bytes(batch.column("text"))
            kept, gone, spans = [], [], []
            for a, b, starts, counts in zip(at[:-1].tolist(), at[1:].tolist(), batch.column("starts").to_pylist(),
                                            batch.column("counts").to_pylist()):
                part = raw[a:b]
                late = covered(starts, counts, size, b - a) if starts else np.zeros(0, bool)
                kept.append(part[~late].tobytes() if starts else part.tobytes())
                gone.append(int(late.sum()))
                spans.append(int((late[1:] & ~late[:-1]).sum()) + int(late[:1].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(np.diff(at)), pa.array(gone, pa.int64()),
                 pa.array(spans, pa.int64())], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = earlier_windows(with_row_key(docs, doc_id, text), windows)
    return (found.mapInArrow(cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumn("id", F.when(F.col("id") < (1 << 63) - 1, F.col("id"))).withColumnRenamed("id", "doc_id"))
