"""Exact subword encoding and decoding with a SentencePiece merge model.

A merge model joins, again and again, the adjacent pair whose union has the
best score. The same tokens can be found from left to right without a merge
queue: a token sequence is the merge result exactly when each adjacent pair
of tokens, merged anew on its own, stays as it is. The encoder takes the
longest vocabulary match at a position (found in a trie),
checks it against the token before it, falls back to shorter matches, and
steps back when none fits; a bit field of failed positions keeps it from
trying a dead end twice.

White space never stands behind another character inside a piece, so a text
splits into runs that encode on their own; recent runs are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from mulewatch.llm.arrow import slices, texts

SPACE = "▁"
#: Runs, and token pairs, that each Python worker remembers at most.
REMEMBERED_RUNS = 200_000
REMEMBERED_PAIRS = 400_000
#: Characters of the longest run that is remembered.
LONGEST_RUN = 64

NORMAL, USER_DEFINED, BYTE = 1, 4, 6


class Recent(dict):
    """Values that ``make`` gave for the keys used last, ``most`` at most.

    When half of them have come in, those not used since the last such time
    are forgotten. So frequent keys stay and memory holds few rare ones.
    """

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.half = make, most // 2
        self.before: dict = {}

    def __missing__(self, key):
        value = self.before.pop(key, None)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_RUN:
            if len(self) >= self.half:
                self.before = dict(self)
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """Encodes like the library does, without begin or end ids or sampling.

    Models that change characters before encoding, treat spaces as suffixes
    or hold user-defined pieces are refused, as their texts would need steps
    that this encoder does not have.
    """

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        normal = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or normal.precompiled_charsmap
                or normal.remove_extra_whitespaces or not normal.escape_whitespaces
                or not normal.add_dummy_prefix or proto.trainer_spec.treat_whitespace_as_suffix
                or any(p.type == USER_DEFINED for p in proto.pieces)):
            raise ValueError("not a plain merge model with identity normalisation")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        of_byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_ids = [of_byte.get(b) for b in range(256)]
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.characters = set(chain.from_iterable(self.ids))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("pieces with inner spaces are not supported")
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.ids:
            self.trie.add_word(piece)
        self.pieces = {p: p for p in self.ids}  # so that what is remembered shares its strings
        self.longest = max(map(len, self.ids))
        #: Newlines end a run where no piece holds one.
        self.runs = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if "\n" not in self.characters
                               else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.seen = Recent(self._run, REMEMBERED_RUNS)
        self.fits = Recent(self._fits, REMEMBERED_PAIRS)
        self.shorter: dict[str, str | None] = {}

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        runs = self.runs.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.seen.__getitem__, runs)), np.int32).tolist()

    def _run(self, run: str) -> bytes:
        """The run's ids as 32-bit numbers, which take less room than a tuple."""
        if self.characters.issuperset(run):
            return np.array([self.ids[p] for p in self._backtrack(run)], np.int32).tobytes()
        out: list[int] = []  # unknown characters never merge, so they cut the run
        known = ""
        for c in run:
            if c in self.characters:
                known += c
                continue
            if known:
                out.extend(map(self.ids.__getitem__, self._backtrack(known)))
                known = ""
            raw = [self.byte_ids[b] for b in c.encode("utf-8", "surrogatepass")]
            out.extend([self.unknown] if None in raw else raw)
        if known:
            out.extend(map(self.ids.__getitem__, self._backtrack(known)))
        return np.array(out, np.int32).tobytes()

    def _backtrack(self, run: str) -> list[str]:
        size = len(run)
        possible = bytearray(b"\1") * (size + 1)
        out: list[str] = []
        at, piece = 0, self._longest_at(run, 0)
        while at < size:
            end = at + len(piece)
            if possible[end] and (not out or self.fits[out[-1], piece]):
                out.append(piece)
                at = end
                piece = self._longest_at(run, at) if at < size else None
                continue
            piece = self._next_shorter(piece)
            while piece is None:
                possible[at] = 0
                last = out.pop()
                at -= len(last)
                piece = self._next_shorter(last)
        return out

    def _longest_at(self, run: str, at: int) -> str:
        start = run[at:at + self.longest]
        start = start[:self.trie.longest_prefix(start)]
        return self.pieces.get(start) or self._next_shorter(start)

    def _next_shorter(self, piece: str) -> str | None:
        """The longest piece that this text starts with, other than itself."""
        if piece not in self.shorter:
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1)
                                        if piece[:n] in self.ids), None)
        return self.shorter[piece]

    def _fits(self, pair: tuple[str, str]) -> bool:
        return self.merge("".join(pair)) == [*pair]

    def merge(self, text: str) -> list[str]:
        """The definition itself: join the best-scored pair, leftmost first, until none is left."""
        parts, score, none = list(text), self.scores.get, float("-inf")
        joined = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > none:
            i = joined.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], none)
        return parts


@lru_cache(maxsize=2)
def _load(model: bytes) -> tuple[PieceEncoder, sentencepiece.SentencePieceProcessor]:
    return PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids",
                  decoded: str = "decoded") -> DataFrame:
    """``docs`` without its text, with the text's token ids and their decoding.

    A null or empty text has no ids and decodes to the empty text. Columns
    already named like ``ids`` or ``decoded`` are replaced. Texts of any
    length are encoded whole; rows stay in their partitions (no shuffle).
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c not in (text, ids, decoded)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = _load(model.value)
        for batch in slices(batches, text):
            found, back = [], []
            for t in texts(batch.column(text)):
                tokens = encoder.encode(t)
                back.append(library.decode(tokens) if tokens else "")
                found.append(np.array(tokens, np.int32))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), lists, pa.array(back, pa.string())],
                names=[*kept, ids, decoded])

    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias(ids),
                         F.lit(None).cast("string").alias(decoded)).schema
    return docs.select(*kept, text).mapInArrow(run, schema)
