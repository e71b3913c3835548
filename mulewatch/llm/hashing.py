"""Hashes of the words and byte strings of whole Arrow batches, without a loop over texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Maps A-Z to a-z and leaves the other bytes.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
_BASE = int(_RNG.integers(0, 1 << 62)) * 4 + 3
_POWERS: dict[int, np.ndarray] = {}
#: Positions that a minimiser search handles at once; the low bits of its keys hold them.
PIECE = 1 << 16
_AT = np.uint64((PIECE << 1) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, PIECE), base % (1 << 64), np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(factors)
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and the last ends; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    _, ends, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column) or ends is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def substring_codes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``raw[start:end]``."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(raw) + 1)
    return mix((sums[end] - sums[start]) * inverse[start])


@dataclass(frozen=True)
class Words:
    """The words of a batch: hash, byte range, and the first word of each text (and one past the last)."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(raw: np.ndarray, at: np.ndarray) -> Words:
    """Words are runs of bytes other than white space; none crosses texts."""
    word = ~SPACE[raw]
    if not word.any():
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64))
    before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    edges = at[(at > 0) & (at < len(raw))]
    before[edges] = False
    after[edges - 1] = False
    start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    return Words(substring_codes(raw, start, end), start, end, np.searchsorted(start, at))


def rolling_codes(raw: np.ndarray, size: int) -> np.ndarray:
    """``substring_codes`` of all substrings of ``size`` bytes."""
    inverse, powers = _powers(pow(_BASE, -1, 1 << 64), PIECE), _powers(_BASE, PIECE + size)
    out = np.empty(max(0, len(raw) - size + 1), np.uint64)
    for low in range(0, len(out), PIECE):
        part = _BYTE[raw[low:min(low + PIECE, len(out)) + size - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[:len(part)], out=sums[1:])
        codes = sums[size:] - sums[:-size]
        out[low:low + len(codes)] = mix(codes * inverse[:len(codes)])
    return out


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` codes."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += codes[k:k + n] * np.uint64(_powers(_BASE, size + 1)[k + 1])
    return mix(out)


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows with a common minimiser: first window, number of windows, minimiser."""

    start: np.ndarray
    count: np.ndarray
    gram: np.ndarray


def minimiser_runs(grams: np.ndarray, first: np.ndarray, window: int, size: int) -> Runs:
    """Group the windows of all texts by the smallest of their grams.

    ``grams`` holds the hash of the gram of ``size`` tokens at each token,
    ``first`` the first token of each text and the end of the last. A window
    is ``window`` tokens of one text. Equal windows choose equal grams.
    """
    wide = window - size + 1
    ends, found = first[1:], []
    for low in range(0, int(first[-1]), PIECE):
        part = grams[low:low + PIECE + wide - 1]
        if len(part) < wide:
            break
        least, span = (part & ~_AT) | np.arange(len(part), dtype=np.uint64), 1
        while span * 2 <= wide:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < wide:
            least = np.minimum(least[:len(least) - (wide - span)], least[wide - span:])
        fits = np.ones(len(least), bool)
        for end in ends[slice(*np.searchsorted(ends, [low + 1, low + len(least) + window]))] - low:
            fits[max(0, end - window + 1):end] = False
        windows = np.flatnonzero(fits)
        if not len(windows):
            continue
        at = (least[windows] & _AT).astype(np.int32)
        new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)])
        found.append((windows[new] + low, np.diff(np.r_[new, len(windows)]), part[at[new]]))
    if not found:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64))
    return Runs(*(np.concatenate(x) for x in zip(*found)))
