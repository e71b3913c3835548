"""Runs: stretches of text that repeat the same few words over and over.

The first phase of Baier's suffix sorter puts positions into groups by the
longest Lyndon word that starts there. Run under the order of the words and
under its reverse, it gives a root of every run; neighbouring roots are equal
where their groups are, and common extensions at both ends complete the run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mulewatch.llm.arrow import slices
from mulewatch.llm.hashing import mix, split_words, text_bytes


def lyndon_groups(ranks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest Lyndon word at each position, and a group that only equal ones share.

    Groups are handled from the highest down. A position's nearest neighbour
    on the left that lies in a lower group grows by the words that follow it,
    and moves up among those it was equal to so far.
    """
    order = sorted(set(ranks))
    number = {rank: i for i, rank in enumerate(order)}
    group = [number[rank] for rank in ranks]
    members: list[list[int]] = [[] for _ in order]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(order)
    below, above = list(range(-1, len(order) - 1)), list(range(1, len(order) + 1))
    left = list(range(-1, len(ranks)))  # left[i + 1] == i while i is open, else some position before i

    g = len(order) - 1
    while g >= 0:
        now = [i for i in members[g] if group[i] == g]
        for i in now:
            left[i + 1] = i - 1
        grown: Counter[int] = Counter()
        for i in now:
            while left[i + 1] != i:  # climb to the next open position, halving the path
                left[i + 1] = i = left[left[i + 1] + 1]
                if i < 0:
                    break
            if i >= 0:
                grown[i] += 1
        parts = defaultdict(list)
        for i, times in grown.items():
            parts[-times, group[i]].append(i)
        for times, old in sorted(parts):
            new, up = len(members), above[old]
            moved = parts[times, old]
            members.append(moved)
            length.append(length[old] - times * length[g])
            below.append(old)
            above.append(up)
            above[old] = new
            if up < len(below):
                below[up] = new
            for i in moved:
                group[i] = new
        g = below[g]
    groups = np.array(group, np.int64)
    return np.array(length, np.int64)[groups], groups


def _common(codes: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on (``a < b``)."""
    n, step = 0, 16
    while b + n < len(codes):
        same = codes[b + n:b + n + step] == codes[a + n:a + n + step][:len(codes) - b - n]
        if not same.all():
            return n + int(same.argmin())
        n, step = n + len(same), 2 * step
    return n


def find_runs(codes: np.ndarray, low: int, high: int, least: int, repeats: int) -> set[tuple[int, int, int]]:
    """Start, length and period of the runs of ``codes`` that lie within ``low`` and ``high``."""
    runs, back = set(), codes[::-1]
    ranks = np.unique(codes[low:high], return_inverse=True)[1]
    for order in (ranks, -ranks):
        size, group = lyndon_groups(order.tolist())
        after = np.arange(len(size)) + size
        twice = after < len(size)
        twice[twice] = group[after[twice]] == group[twice]
        later = np.zeros(len(size), bool)
        later[after[twice]] = True
        for i in np.flatnonzero((twice if repeats > 2 else size > 0) & ~later).tolist():
            period, end = int(size[i]), int(after[i])
            while end < len(size) and group[end] == group[i]:
                end += period
            if end - i + 2 * period <= repeats * period:  # less than a period is missing at either end
                continue
            start, end = low + i, low + end
            start -= _common(back, len(codes) - start - period, len(codes) - start)
            end += _common(codes, end - period, end)
            if end - start >= max(least, repeats * period):
                runs.add((start, end - start, period))
    return runs


def _nearest(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Distance from each word to the nearest equal one of its text."""
    keys = codes ^ mix(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    gap = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), len(codes) + 1)
    near = np.empty(len(codes), np.int64)
    near[order] = np.minimum(np.r_[gap, len(codes) + 1], np.r_[len(codes) + 1, gap])
    return near


def repetitive_stretches(codes: np.ndarray, first: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """First and last word (exclusive) of all stretches that can hold a run.

    Every word of a run stands again within one period, so within the
    ``repeats``-th part of the stretch around it. Stretches are cut at words
    that don't, until none is left.
    """
    near = _nearest(codes, np.repeat(np.arange(len(first) - 1), np.diff(first)))
    low, high = first[:-1], first[1:]
    done = []
    while True:
        long = high - low >= least
        low, high = low[long], high[long]
        if not len(low):
            break
        size = high - low
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        fits = near[at] * repeats <= np.repeat(size, size)
        whole = np.logical_and.reduceat(fits, np.cumsum(size) - size)
        done.append(np.stack([low[whole], high[whole]], 1))
        fits &= ~np.repeat(whole, size)
        stretch = np.repeat(np.arange(len(size)), size)
        opens = fits & np.r_[True, ~fits[:-1] | (stretch[1:] != stretch[:-1])]
        closes = fits & np.r_[~fits[1:] | (stretch[1:] != stretch[:-1]), True]
        low, high = at[opens], at[closes] + 1
    return np.concatenate(done) if done else np.zeros((0, 2), np.int64)


def collapse_runs(docs: DataFrame, least: int = 6, repeats: int = 4, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """doc_id, n_words, runs and collapsed for each row of ``docs``.

    A run is a stretch of at least ``least`` words and ``repeats`` (2 or more)
    times its smallest period that can't be extended with that period; ``runs``
    lists start (word number from 0), length and period, in that order of
    sorting. ``collapsed`` is the text, its words joined by one space, without
    those words that any run holds after its first period. Null and empty
    texts have no words. Each row is judged alone, repeated ones too.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, at = text_bytes(batch.column("text"))
            words = split_words(raw, at)
            found = defaultdict(set)
            for low, high in repetitive_stretches(words.codes, words.first, least, repeats).tolist():
                row = int(np.searchsorted(words.first, low, "right")) - 1
                start, end = words.first[row:row + 2]
                found[row] |= find_runs(words.codes[start:end], low - start, high - start, least, repeats)
            data, kept, runs = raw.tobytes(), [], []
            for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                left = data[a:b].split()
                runs.append(sorted((s, p, n) for s, n, p in found.get(row, ())))
                if runs[-1]:
                    gone = np.zeros(len(left), bool)
                    for start, period, length in runs[-1]:
                        gone[start + period:start + length] = True
                    left = [left[i] for i in np.flatnonzero(~gone)]
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()),
                 pa.array([[dict(start=s, length=n, period=p) for s, p, n in found] for found in runs], kind),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                     "runs array<struct<start: long, length: long, period: long>>, collapsed string")
