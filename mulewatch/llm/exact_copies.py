"""Exact duplicates, found by inserting whole texts into compressed radix tries.

Each task first folds the copies among its own rows, so a text that a third
of all rows share leaves a task once. The texts then travel to partitions
dealt by length and content hash, where tries compare them byte by byte; the
terminal node of a text knows how many copies it has and which one owns it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mulewatch.llm.arrow import BATCH_BYTES, slices

#: Text that a task's trie may hold before its largest subtree moves on to the shuffle.
TRIE_BYTES = 64 << 20


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label, self.owner, self.copies = label, owner, copies
        self.children: dict[int, _Node] = {}


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


class PatriciaTrie:
    """Byte strings with their number of copies and the best identifier among them."""

    def __init__(self, best=min):
        self.root, self.best = _Node(b""), best
        self.held: dict[int, int] = {}  # bytes by first byte of the text, -1 for the empty one

    def insert(self, key: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                rest = key[at:]
                node.children[key[at]] = _Node(rest, owner, copies)
                self.held[key[0]] = self.held.get(key[0], 0) + len(rest)
                return
            if not key.startswith(child.label, at):
                n = _shared(child.label, key[at:at + len(child.label)])
                top = _Node(child.label[:n])
                child.label = child.label[n:]
                top.children[child.label[0]] = child
                node.children[key[at]] = child = top
            at += len(child.label)
            node = child
        if node.copies and node.owner is not None and owner is not None:
            owner = self.best(node.owner, owner)
        node.owner = node.owner if owner is None else owner
        node.copies += copies

    def size(self) -> int:
        return sum(self.held.values())

    def pop(self, first: int | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Take out the texts that start with byte ``first``, or all."""
        if first is None:
            stack = [(b"", self.root)]
            self.root, self.held = _Node(b""), {}
        else:
            stack = [(b"", self.root.children.pop(first))]
            del self.held[first]
        while stack:
            before, node = stack.pop()
            key = before + node.label
            if node.copies:
                yield key, node.owner, node.copies
            stack.extend((key, child) for child in node.children.values())


def _rows(found: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for row in found:
        rows.append(row)
        held += len(row[0]) + 50
        if held >= BATCH_BYTES:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list) -> pa.RecordBatch:
    keys, owners, copies = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())],
        names=["content", "owner", "copies"])


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                keep: str = "first") -> DataFrame:
    """One row per different text: text_sha256, keep_id, group_size.

    ``keep`` is "first" or "last": the smallest or the largest id of equal
    texts owns them. A null text equals the empty one. A null id owns a text
    only if no copy has an id.
    """
    best = {"first": min, "last": max}[keep]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(best)
        for batch in slices(batches, "content"):
            for content, owner in zip(batch.column("content").to_pylist(), batch.column("owner").to_pylist()):
                trie.insert(content, owner)
            while trie.size() > TRIE_BYTES:
                yield from _rows(trie.pop(max(trie.held, key=trie.held.get)))
        yield from _rows(trie.pop())

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def owned() -> Iterator[tuple[bytes, int | None, int]]:
            trie, key = PatriciaTrie(best), None
            for batch in slices(batches, "content"):
                for size, digest, content, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
                    if key != (size, digest):  # rows come in order, so the last trie is complete
                        yield from trie.pop()
                        key = size, digest
                    trie.insert(content, owner, copies)
            yield from trie.pop()

        yield from _rows((hashlib.sha256(content).hexdigest().encode(), owner, copies)
                         for content, owner, copies in owned())

    schema = "content binary, owner long, copies long"
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    folded = (docs.select(content.alias("content"), F.col(doc_id).cast("long").alias("owner"))
              .mapInArrow(fold, schema))
    return (folded.select(F.length("content").alias("size"), F.xxhash64("content").alias("digest"),
                          "content", "owner", "copies")
            .repartition("size", "digest").sortWithinPartitions("size", "digest")
            .mapInArrow(own, schema)
            .select(F.col("content").cast("string").alias("text_sha256"),
                    F.col("owner").alias("keep_id"), F.col("copies").alias("group_size")))


def _digest(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                keep: str = "first") -> DataFrame:
    """Every row's doc_id with keep_id, group_size, kept and text_sha256.

    Rows that repeat the kept row's id as well as its text are all marked as
    kept; ``drop_copies`` leaves one of them.
    """
    groups = copy_groups(docs, doc_id, text, keep)
    rows = docs.select(F.col(doc_id).alias("doc_id"), _digest(text).alias("text_sha256"))
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                keep: str = "first") -> DataFrame:
    """``docs`` with one row for each different text, all columns kept."""
    groups = copy_groups(docs, doc_id, text, keep).select(
        F.col("text_sha256").alias("__digest"), F.col("keep_id").alias("__keep"))
    return (docs.withColumn("__digest", _digest(text)).join(groups, "__digest")
            .where(F.col(doc_id).eqNullSafe(F.col("__keep")))
            .dropDuplicates(["__digest"]).drop("__digest", "__keep"))
