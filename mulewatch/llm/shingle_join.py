"""Groups of near-equal documents: an exact Jaccard join on word shingles.

Two sets that overlap enough must share shingles at the beginning of any
global order. Three orders filter the pairs before any two sets are compared:

1. by hash, ascending: the first tenth or so of each set travels, and
   overlapping sets share a known number of these shingles;
2. rare first, among those: that many of the most frequent can be left out,
   which is where passages that many documents quote end up, and a set with
   too many shingles of its own drops out;
3. by hash, descending: of the last shingles of a set, a partner lacks only a
   few, so short lists of them tell most candidates apart.

Equal sets are folded first. A list of documents with a common rare shingle
doesn't emit all its pairs: a few pivots are compared with the others, and
what has become one group needs no further comparison. Long lists that are
still apart travel in runs of sets, and a task compares two whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from mulewatch.llm.arrow import slices
from mulewatch.llm.hashing import LOWER, gram_codes, mix, split_words, text_bytes
from mulewatch.operators.graph import connected_components
from mulewatch.session import Workspace

SLICE_BYTES = 1 << 19
#: Shingles sent beyond the fewest possible, as a share of a set's size class.
SPARE = 0.1
#: Sets of fewer than 2^WHOLE shingles send all of them.
WHOLE = 8
#: Sets whose first shingles a task remembers to have sent.
REMEMBERED = 1_000_000
#: Pivots that each list's members are compared with.
PIVOTS = 4
#: Lists of at most this many sets are compared pair by pair, and a pair once however many lists it is in.
SHORT = 256
#: Sets on either side of a block of pairs that are compared together.
BLOCK = 64
#: Last shingles by which long lists are filtered, as a multiple of how many a partner can lack.
LAST = 2.5
#: Sets in a run of a long list, fewer where sets are large.
RUN = 1024
#: Shingles that a task compares a run by at a time.
COLUMNS = 8192


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` lower-cased words.

    A shorter text is one shingle; a text without words has none.
    """
    raw, at = text_bytes(column)
    words = split_words(LOWER[raw], at)
    grams = gram_codes(words.codes, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found = np.sort(grams[a:b - size + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        else:
            yield gram_codes(words.codes[a:b], b - a) if b > a else grams[:0]


def pack(found: np.ndarray) -> bytes:
    """The upper 48 bits of sorted hashes in little room: their steps, byte by byte."""
    steps = np.diff(found >> np.uint64(16), prepend=np.uint64(0))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def unpack(packed: pa.Scalar) -> np.ndarray:
    """What ``pack`` was given, cut to 48 bits."""
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(6, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :6] = planes.T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _set_key(found: np.ndarray) -> int:
    return int(mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(len(found))])).view(np.int64)[0])


def _missing(n: int, percent: int) -> int:
    """How many of a set's ``n`` shingles a partner can lack at most."""
    return n - (percent * n + 99) // 100


def _classes(found: np.ndarray, key: int, percent: int) -> Iterator[tuple[int, int]]:
    """The size classes in which a set can have partners, its own first, and the set's number in each."""
    n = len(found)
    for kind in range(n.bit_length(), (100 * n // percent).bit_length() + 1):
        yield kind, int(mix(np.array([key], np.int64).view(np.uint64) + np.uint64(kind)).view(np.int64)[0])


def _most_sent(n: int, kind: int, percent: int) -> int:
    """How many first shingles a set of ``n`` sends in a size class; smaller sets only equal each other and send none."""
    if (100 - percent) * n < percent:
        return 0
    return n if kind <= WHOLE else min(n, _missing(n, percent) + int(SPARE * (1 << (kind - 1))))


def _slots(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row per document, and one more where a partner can be of the next size class."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            rows = []
            for doc_id, row, found in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(),
                                          shingle_sets(batch.column("text"), size)):
                n, key = len(found), _set_key(found)
                rows += [(doc_id, row, n, key, slot, kind == n.bit_length(), _most_sent(n, kind, percent))
                         for kind, slot in _classes(found, key, percent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 5, pa.bool_(), pa.int64()))],
                names=["doc_id", "row", "n_shingles", "set_key", "slot", "own", "sent"])

    return docs.mapInArrow(
        read, "doc_id long, row long, n_shingles long, set_key long, slot long, own boolean, sent long")


def _tokens(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """slot and token: the first shingles of each set, read from the texts again.

    They take as much room as the texts, so they are shuffled but never written.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in slices(batches, "text", SLICE_BYTES):
            slots, tokens = [], [np.zeros(0, np.uint64)]
            for found in shingle_sets(batch.column("text"), size):
                for kind, slot in _classes(found, _set_key(found), percent):
                    most = _most_sent(len(found), kind, percent)
                    if most and slot not in sent:
                        if len(sent) >= REMEMBERED:
                            sent.clear()
                        sent.add(slot)
                        slots.append(np.full(most, slot, np.int64))
                        tokens.append(mix(found[:most] + np.uint64(kind)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *slots])),
                                              pa.array(np.concatenate(tokens).view(np.int64))], names=["slot", "token"])

    return docs.select("text").mapInArrow(read, "slot long, token long")


def _lists(slots: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """token, set_key, n_shingles, common, turn: sets that share one of their rarest first shingles.

    ``common`` is how many of a set's shingles others can have at most, known
    where whole sets were sent.
    """
    # A slot that several tasks sent is told apart where its shingles meet, so that whole prefixes never travel.
    tokens = tokens.repartition("token").dropDuplicates(["token", "slot"])
    shared = tokens.withColumn("sets", F.count("*").over(Window.partitionBy("token"))).where("sets > 1")
    of_slot = Window.partitionBy("slot")
    rare = (shared.withColumn("place", F.row_number().over(of_slot.orderBy("sets", "token")))
            .withColumn("shared", F.count("*").over(of_slot)))
    missing = F.col("n_shingles") - F.ceil(F.lit(percent) * F.col("n_shingles") / 100)
    sizes = slots.where("sent > 0").select("slot", "set_key", "n_shingles", "sent").dropDuplicates(["slot"])
    chosen = (rare.join(sizes, "slot").where(F.col("place") <= missing + 1 - (F.col("sent") - F.col("shared")))
              .select("token", "set_key", "n_shingles",
                      F.when(F.col("sent") == F.col("n_shingles"), F.col("shared")).otherwise(F.col("n_shingles")).alias("common")))
    of_token = Window.partitionBy("token")
    return (chosen.withColumn("turn", F.row_number().over(of_token.orderBy(F.xxhash64("set_key"), "set_key")))
            .withColumn("members", F.count("*").over(of_token)).where("members > 1"))


def _last(found: np.ndarray, percent: int) -> np.ndarray:
    """The shingles in the last part of all hashes, the same part for every set."""
    share = min(1.0, LAST * (100 - percent) / (100 + percent))
    return found[np.searchsorted(found, np.uint64((1 << 64) - 1 - int(share * ((1 << 64) - 1)))):]


def _sets(docs: DataFrame, rows: DataFrame, lists: DataFrame, size: int, percent: int) -> DataFrame:
    """set_key, size, packed shingles and the last of them for every set in ``lists``, from one document each."""
    chosen = (rows.join(lists.select("set_key").distinct(), "set_key", "left_semi")
              .groupBy("set_key").agg(F.min("row").alias("row")))

    def last(found: np.ndarray) -> np.ndarray:
        return _last(found, percent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # repeated rows leave a task once
        for batch in slices(batches, "text", SLICE_BYTES):
            found = {_set_key(x): x for x in shingle_sets(batch.column("text"), size)}
            new = [k for k in found if k not in sent]
            if len(sent) >= REMEMBERED:
                sent.clear()
            sent.update(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(new, pa.int64()), pa.array([len(found[k]) for k in new], pa.int64()),
                 *(pa.array([pack(part(found[k])) for k in new], pa.binary()) for part in (lambda x: x, last))],
                names=["set_key", "size", "shingles", "last"])

    return (docs.join(chosen.select("row").distinct(), "row", "left_semi").select("text")
            .mapInArrow(read, "set_key long, size long, shingles binary, last binary"))


def _packed(members: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """A row per block with all its sets."""
    return members.join(sets, "set_key").groupBy("block").agg(F.collect_list(F.struct("set_key", *columns)).alias("members"))


def _least_shared(a, b, percent: int):
    """How many shingles linked sets of sizes ``a`` and ``b`` have in common at least."""
    return -(-percent * (a + b) // (100 + percent))


def _agreeing(pairs: DataFrame, sets: DataFrame, column: str, percent: int) -> DataFrame:
    """The pairs of set keys (src, dst, block) that can be linked, judged by a column of their sets.

    Linked sets share a least number of shingles, so each lacks at most the
    rest of the other's, and no more than that of the last ones. A block's
    sets travel once, however many of its pairs they are in.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs_, members in zip(*(batch.column(c) for c in ("block", "pairs", "members"))):
                keys, sizes, found = members.values.flatten()
                of_key = {k: (n, unpack(x)) for k, n, x in zip(keys.to_pylist(), sizes.to_pylist(), found)}
                good = []
                for src, dst in zip(*(x.to_pylist() for x in pairs_.values.flatten())):
                    (m, a), (n, b) = of_key[src], of_key[dst]
                    least = _least_shared(m, n, percent) + max(len(a) - m, len(b) - n)
                    if least <= 0 or len(np.intersect1d(a, b, assume_unique=True)) >= least:
                        good.append((src, dst, block.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in good], pa.int64()) for i in range(3)],
                                                 names=["src", "dst", "block"])

    members = pairs.select("block", F.explode(F.array("src", "dst")).alias("set_key")).distinct()
    return (pairs.groupBy("block").agg(F.collect_list(F.struct("src", "dst")).alias("pairs"))
            .join(_packed(members, sets, "size", column), "block").select("block", "pairs", "members")
            .mapInArrow(check, "src long, dst long, block long"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The pairs (src, dst) whose sets overlap enough: whole sets travel only where their last shingles agree."""
    possible = work.write(_agreeing(pairs, sets, "last", percent), "shingle-possible")
    return work.write(_agreeing(possible, sets, "shingles", percent).select("src", "dst"), "shingle-links")


def _overlaps(found: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    size = np.array([len(x) for x in found])
    _, column, seen = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(found)), size), seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.diag(size - np.bincount(owner, minlength=len(found)))
    for start in range(0, int((seen > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(found), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += (has @ has.T).astype(np.int64)
    return both


def first_reached(found: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of shingles the place of the first set that a chain of links reaches."""
    size, both = np.array([len(x) for x in found]), _overlaps(found)
    linked = 100 * both >= percent * (size[:, None] + size - both)
    reached, before = np.arange(len(found)), None
    while before is None or (reached != before).any():
        before = reached
        reached = np.where(linked, reached, len(found)).min(axis=1)
        reached = reached[reached]
    return reached


def may_link(last: list[np.ndarray], size: np.ndarray, part: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set can be linked to one of another part, judged by the last shingles of both.

    The rule is that of ``_agreeing``.
    """
    both, own = _overlaps(last), np.array([len(x) for x in last])
    shared = _least_shared(size[:, None], size, percent)
    fits = (both >= shared + (own - size)[:, None]) & (both >= shared + (own - size)) & (part[:, None] != part)
    return fits.any(axis=1)


def _linked_runs(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) from each set to the first of its group, every two sets of each list compared.

    The last shingles travel first; whole sets follow only where those leave a link possible.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, members in zip(batch.column("block"), batch.column("members")):
                keys, last, size, part = members.values.flatten()
                fits = may_link([unpack(x) for x in last], size.to_numpy(), part.to_numpy(), percent)
                keys = keys.to_numpy()[fits]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), block.as_py()))],
                                                 names=["set_key", "block"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                keys, found = members.values.flatten()
                keys = keys.to_numpy()
                first = keys[first_reached([unpack(x) for x in found], percent)]
                yield pa.RecordBatch.from_arrays([pa.array(x[keys != first]) for x in (first, keys)], names=["src", "dst"])

    largest = F.max("n_shingles").over(Window.partitionBy("token"))
    width = F.when(largest < 1 << 11, RUN).when(largest < 1 << 15, RUN // 16).otherwise(RUN // 128)
    run, last = F.floor((F.col("turn") - 1) / F.col("width")), F.floor((F.col("members") - 1) / F.col("width"))
    others = F.when(last == 0, F.array(last)).otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), last), F.array(run)))
    members = (lists.withColumn("width", width)
               .select("token", "set_key", "part", run.alias("run"), F.explode(others).alias("other"))
               .select("set_key", "part",
                       F.xxhash64("token", F.least("run", "other"), F.greatest("run", "other")).alias("block")))
    possible = (_packed(members, sets, "last", "size", "part").select("block", "members")
                .mapInArrow(choose, "set_key long, block long"))
    return _packed(possible, sets, "shingles").select("members").mapInArrow(check, "src long, dst long").distinct()


def _pairs(pivots: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """pivot and set_key of a list's members after a pivot, if in another part and able to overlap enough.

    ``block`` names a square of a list's pairs: at most BLOCK pivots by BLOCK
    members, fewer where sets are large, so that its sets fit into one row.
    """
    pivots = pivots.select("token", F.col("set_key").alias("pivot"), F.col("n_shingles").alias("size"),
                           F.col("common").alias("pivot_common"), F.col("turn").alias("pivot_turn"), F.col("part").alias("pivot_part"))
    overlap, larger = F.least("common", "pivot_common"), F.greatest("n_shingles", "size")
    width = F.when(larger < 1 << 11, BLOCK).when(larger < 1 << 15, BLOCK // 8).otherwise(1)
    return (lists.join(pivots, "token").where("turn > pivot_turn and part != pivot_part")
            .where(100 * overlap >= percent * (F.col("n_shingles") + F.col("size") - overlap))
            .withColumn("block", F.xxhash64("token", width, F.floor(F.col("pivot_turn") / width), F.floor(F.col("turn") / width))))


def _apart(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists whose sets aren't all in one group yet, with each set's group as ``part``."""
    lists = (lists.drop("part").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("part", F.coalesce("component_id", "set_key")).drop("component_id"))
    apart = lists.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return lists.join(apart.select("token"), "token", "left_semi")


def _groups(lists: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """node (set key) and component_id of all linked sets.

    At first each set is only compared with one pivot of all its lists, which
    joins most of a large group, then with a few pivots of each list. What is
    still apart after that is compared in full: short lists pair by pair, long
    ones run by run.
    """
    lists = lists.withColumn("part", F.col("set_key"))
    pairs = _pairs(lists.where("turn = 1"), lists, percent)
    nearest = F.min_by(F.struct("pivot", "block", "members"), F.struct(F.xxhash64("pivot"), "pivot"))
    tried = work.write(_once(pairs.groupBy("set_key").agg(nearest.alias("nearest")).select("set_key", "nearest.*")), "shingle-pairs")
    links = _linked(tried, sets, percent, work)

    for least, most in ((1, PIVOTS), (PIVOTS + 1, SHORT)):
        lists = work.write(_apart(lists.where(F.col("members") > least), _components(links, work)), "shingle-open-lists")
        pivots = lists.where(F.col("turn").between(least, most) & ((F.col("members") <= SHORT) | (F.col("turn") <= PIVOTS)))
        pairs = work.write(_once(_pairs(pivots, lists, percent)).join(tried, ["src", "dst"], "left_anti"), "shingle-pairs")
        links, tried = links.unionByName(_linked(pairs, sets, percent, work)), tried.unionByName(pairs)
    lists = _apart(lists.where(F.col("members") > SHORT), _components(links, work))
    return _components(links.unionByName(work.write(_linked_runs(lists, sets, percent), "shingle-links")), work)


def _once(pairs: DataFrame) -> DataFrame:
    """src, dst and block of each pair, in the longest of its lists."""
    return (pairs.groupBy(F.least("set_key", "pivot").alias("src"), F.greatest("set_key", "pivot").alias("dst"))
            .agg(F.max_by("block", F.struct("members", "block")).alias("block")))


def _components(links: DataFrame, work: Workspace) -> DataFrame:
    return work.write(connected_components(links).select("node", "component_id"), "shingle-groups")


def _row_key(doc_id: str, text: str) -> Column:
    """A number for rows equal in id and text, never null."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit("")))


def near_groups(docs: DataFrame, size: int = 3, percent: int = 90, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs``.

    Rows are linked when their sets of ``size``-word shingles have at least
    ``percent`` % of their union in common; component_id is the smallest id
    that a chain of links reaches. Texts without words (null ones too) are
    linked with nothing. Rows without an id get the group's smallest id.
    """
    return _grouped_rows(docs, size, percent, doc_id, text).drop("row")


def _grouped_rows(docs: DataFrame, size: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """``near_groups`` with each row's key as ``row``."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       _row_key(doc_id, text).alias("row"))
    work = Workspace()
    slots = work.write(_slots(docs, size, percent), "shingle-slots")
    rows = slots.where("own").select("doc_id", "row", "n_shingles", "set_key")
    lists = work.write(_lists(slots, _tokens(docs, size, percent), percent), "shingle-lists")
    found = rows.withColumnRenamed("set_key", "part")
    if not lists.isEmpty():
        sets = work.write(_sets(docs, rows, lists, size, percent), "shingle-sets")
        groups = _groups(lists, sets, percent, work)
        work.remove(sets)
        found = (found.join(groups.withColumnRenamed("node", "part"), "part", "left")
                 .select("doc_id", "row", "n_shingles", F.coalesce("component_id", "part").alias("part")))
    rows = found
    least = rows.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(least, "part", "left")
            .select("doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with the rows of the smallest id of each group, all columns kept; rows without an id stay.

    Rows that share an id are judged by their own texts.
    """
    gone = (_grouped_rows(docs, size, percent, doc_id, text).where("component_id < doc_id")
            .select(F.col("doc_id").alias("__gone"), F.col("row").alias("__row")).distinct())
    same = (F.col(doc_id).cast("long") == F.col("__gone")) & (_row_key(doc_id, text) == F.col("__row"))
    return docs.join(gone, same, "left_anti")
