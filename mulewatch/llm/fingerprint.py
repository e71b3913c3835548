"""Fingerprints of texts that tell how much two versions differ.

A text's paragraphs, cut into pieces of a few words, are hashed to 64-bit
marks: 40 bits of hash and a 24-bit check of them. An invertible Bloom lookup
sketch adds each mark (by exclusive or) to one cell in each of three tables.
Subtracting the sketches of two versions cancels what they share. A cell left
with a single mark shows it by its check; taking that mark out of its other
cells frees further ones, until all differing marks are recovered. If this
gets stuck, the marks are dealt into as many sketches as their number asks
for, and any of those that gets stuck is made again with larger tables.

Everything is a built-in Spark expression, written as SQL text because the
steps nest; whole texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Words of a piece.
PIECE_WORDS = 16
#: Cells of each table, as powers of two: those of the fingerprint, then those of each retry.
WIDTHS = (3, 5, 7, 9)
#: Marks of both versions for each of the dealt sketches.
MARKS = 12
#: Most peeling rounds; one that finds no lone mark is the last.
ROUNDS = 30
CHECK = (1 << 24) - 1
#: Documents of a bucket share the order by id; more buckets than tasks keep each small.
BUCKETS_PER_TASK = 8


def marks(text: str) -> str:
    """The sorted distinct marks of a text; no piece crosses a line."""
    pieces = rf"regexp_extract_all({text}, r'[^ \t-\r]++(?:[ \t\x0B-\r]++[^ \t-\r]++){{0,{PIECE_WORDS - 1}}}+', 0)"
    return (f"sort_array(array_distinct(transform(transform({pieces}, piece -> xxhash64(piece)), "
            f"h -> (h & ~{CHECK}L) | (hash(shiftright(h, 24)) & {CHECK}L))))")


def added(of: str, to: str, table: int, width: int) -> str:
    """Cell ``to``, number i of a table, after adding (or taking out) those of some marks that belong to it."""
    return (f"aggregate({of}, {to}, (cell, m) -> "
            f"if((shiftright(m, {24 + width * (table + 1)}) & {(1 << width) - 1}L) = i, cell ^ m, cell))")


def tables(of: str, width: int) -> str:
    """A sketch: three tables of 2^width cells, each the exclusive or of its marks."""
    return f"array({', '.join(f'transform(sequence(0L, {(1 << width) - 1}L), i -> {added(of, "0L", t, width)})' for t in range(3))})"


def subtract(a: str, b: str) -> str:
    return f"zip_with({a}, {b}, (v, w) -> zip_with(v, w, (x, y) -> x ^ y))"


def peel(difference: str, width: int) -> str:
    """How many marks a subtracted sketch holds, or null if they can't be recovered."""
    lone = " || ".join(f"filter(state.cells[{t}], c -> c != 0 and (c & {CHECK}L) = (hash(shiftright(c, 24)) & {CHECK}L))"
                       for t in range(3))
    left = ", ".join(f"transform(state.cells[{t}], (c, i) -> {added('lone', 'c', t, width)})" for t in range(3))
    step = (f"transform(array(array_distinct({lone})), lone -> named_struct("
            f"'cells', array({left}), 'found', state.found + size(lone), 'live', size(lone) > 0))[0]")
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('cells', {difference}, 'found', 0L, 'live', true), "
            f"(state, turn) -> if(state.live, {step}, state), "
            f"state -> if(forall(state.cells, t -> forall(t, c -> c = 0)), state.found, cast(null as bigint)))")


def dealt(a: str, b: str) -> str:
    """The marks of both versions side by side, in 2^n parts by their leading bits."""
    bits = f"greatest(1, cast(ceil(log2((size({a}) + size({b}) + 1) / {MARKS})) as int))"

    def before(of: str) -> str:  # marks in earlier parts than ``part``, by halving steps
        steps = ", ".join(str(1 << n) for n in range(22, -1, -1))
        return (f"aggregate(array({steps}), 0, (low, n) -> if(low + n <= size({of}) and "
                f"shiftright({of}[low + n - 1], 64 - bits) + shiftleft(1L, bits - 1) < part, low + n, low))")

    cut = (f"transform(sequence(0, shiftleft(1, bits)), part -> "
           f"named_struct('a', {before(a)}, 'b', {before(b)}))")
    parts = (f"transform(sequence(0, size(ends) - 2), part -> named_struct("
             f"'a', slice({a}, ends[part].a + 1, ends[part + 1].a - ends[part].a), "
             f"'b', slice({b}, ends[part].b + 1, ends[part + 1].b - ends[part].b)))")
    return f"transform(transform(array({bits}), bits -> {cut}), ends -> {parts})[0]"


def differing(a: str, b: str, sketch_a: str, sketch_b: str) -> str:
    """How many marks only one of two versions has: from the sketches, or else from larger ones."""
    tries = [peel(subtract(tables("part.a", w), tables("part.b", w)), w) for w in WIDTHS]
    rest = "cast(size(array_except(part.a, part.b)) + size(array_except(part.b, part.a)) as bigint)"
    larger = f"aggregate({dealt(a, b)}, 0L, (total, part) -> total + coalesce({', '.join(tries)}, {rest}))"
    return f"coalesce({peel(subtract(sketch_a, sketch_b), WIDTHS[0])}, {larger})"


def likeness(a: str, b: str, sketch_a: str, sketch_b: str) -> str:
    """Shared marks as a share of all; two texts without marks are alike."""
    d, both = differing(a, b, sketch_a, sketch_b), f"(size({a}) + size({b}))"
    return f"transform(array({d}), d -> if({both} = 0, 1D, ({both} - d) / ({both} + d)))[0]"


def fingerprint(sketch: str, of: str) -> str:
    """The number of marks and the sketch's cells as text."""
    return f"concat(size({of}), ':', array_join(transform(flatten({sketch}), c -> lpad(hex(c), 16, '0')), ''))"


def with_next_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` (id, text, ...) with ``columns`` of the next row by id as next_...; the first follows the last.

    Ranges of ids form buckets, and each bucket also gets the first row of the
    next one, so no task sees more than a range.
    """
    spark = docs.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))) * BUCKETS_PER_TASK
    bounds = docs.agg(F.min("id"), F.percentile_approx("id", [i / n for i in range(1, n)], 10 * n)).first()
    starts = sorted({bounds[0], *(bounds[1] or [])} - {None}) or [0]  # ids that occur, one for each bucket
    steps = F.array(*(F.lit(1 << k) for k in range(len(starts).bit_length(), -1, -1)))
    first = F.array(*map(F.lit, starts)) if len(starts) < 50 else F.from_json(F.lit(str(starts)), "array<bigint>")
    own = F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        (low + step < len(starts)) & (F.get(first, low + step) <= F.col("id")), low + step).otherwise(low))
    guest = F.when(F.get(first, F.col("own")) == F.col("id"), F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))
    dealt_out = (docs.withColumn("own", own).withColumn("guest", F.explode(guest))
                 .withColumn("bucket", F.when(F.col("guest"), F.pmod(F.col("own") - 1, F.lit(len(starts))))
                             .otherwise(F.col("own"))))
    order = Window.partitionBy("bucket").orderBy("guest", "id", F.xxhash64("text"), "text")
    return dealt_out.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("not guest")


def compare_versions(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited version of it, and how alike they are.

    The edited version has the last quarter of the characters replaced by as
    many (or all) from the start of the next document by id; the first
    document follows the last. Returns doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited and
    to the next text, from 0 to 1). Null texts are empty, rows without an id
    come last, and rows with a common id follow each other.
    """
    last = (1 << 63) - 1
    rows = (docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(last)).alias("id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text")))
    quarter = "cast(floor(length(text) / 4) as int)"
    found = (with_next_text(rows, ["text"])
             .select("id", "text", "next_text", F.expr(
                 f"concat(left(text, length(text) - {quarter}), left(next_text, {quarter}))").alias("edited"))
             .select("id", "edited", F.expr("cast(length(text) as bigint)").alias("n_chars"),
                     F.expr(marks("text")).alias("own"), F.expr(marks("edited")).alias("new"),
                     F.expr(marks("next_text")).alias("next"))
             .select("*", *(F.expr(tables(c, WIDTHS[0])).alias(f"{c}_cells") for c in ("own", "new", "next"))))
    return found.select(
        F.when(F.col("id") < last, F.col("id")).alias("doc_id"), "n_chars", "edited",
        F.expr(fingerprint("own_cells", "own")).alias("fingerprint"),
        F.expr(fingerprint("new_cells", "new")).alias("edited_fingerprint"),
        F.expr(likeness("own", "new", "own_cells", "new_cells")).alias("near_edited"),
        F.expr(likeness("own", "next", "own_cells", "next_cells")).alias("near_next"))
