"""Order-dependent aggregates that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(value)`` sends every row of a key to one
task. When one account holds a third of all rows, that task does a third of
the work alone. The operators here cut each key into *slices* with a
deterministic, order-preserving expression of the ordering column (a quarter
of a year of a time, a log-scale bucket of an amount). Rows are then handled per
``(slice, key)``, which hash-partitions a hot key over many tasks. A small
per-slice summary, windowed over each key's slices in slice order, stitches
the pieces back together. Results are exact.

Because slices come from the data itself (not from sampled range bounds),
the same row always lands in the same slice, so summaries can be joined back
to rows safely, also when a task is retried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SliceFn = Callable[[Column], Column]

_SLICE = "_slice"
#: Long enough that most rows of an ordinary key share a slice, so that summaries stay few.
QUARTER = 90 * 86_400


def time_slice(seconds: int = QUARTER) -> SliceFn:
    """Slice epoch-second values into buckets of ``seconds``."""
    return lambda c: F.floor(c / F.lit(seconds))


def value_slice(per_e: int = 64) -> SliceFn:
    """Order-preserving log-scale buckets for any real value.

    ``sign(v) * floor(log1p(|v|) * per_e)``: about ``per_e`` buckets per
    factor e of magnitude, non-decreasing in ``v``.
    """
    return lambda c: (F.signum(c) * F.floor(F.log1p(F.abs(c)) * F.lit(per_e))).cast("long")


def exact_quantiles_by(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float],
                       slice_fn: SliceFn | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per key, linear interpolation between order statistics.

    ``probs`` maps output column names to probabilities in [0, 1]. For n
    non-null values the quantile q sits at 0-based position h = (n - 1) q and
    is ``v[floor h] + (h - floor h) (v[ceil h] - v[floor h])``. ``keys`` may be
    empty for one global result. Ties are first counted per ``(key, value)``
    (map-side combined); only the slices that hold a wanted position are
    ordered, so a huge key is never sorted as a whole.
    """
    keys = list(keys)
    slice_fn = slice_fn or value_slice()
    counts = (df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn(_SLICE, slice_fn(F.col("_v"))))

    per_slice = counts.groupBy(_SLICE, *keys).agg(F.sum("_c").alias("_sc"))
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    per_slice = (per_slice
                 .withColumn("_before", F.coalesce(F.sum("_sc").over(earlier), F.lit(0)))
                 .withColumn("_n", F.sum("_sc").over(Window.partitionBy(*keys))))

    positions = []
    for q in probs.values():
        h = (F.col("_n") - 1) * F.lit(float(q))
        positions.append((h, F.floor(h), F.ceil(h)))

    def holds(pos: Column) -> Column:
        return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_sc"))

    wanted = None
    for _, lo, hi in positions:
        cond = holds(lo) | holds(hi)
        wanted = cond if wanted is None else (wanted | cond)
    targets = per_slice.where(wanted).select(_SLICE, *keys, "_before", "_n")
    upto = Window.partitionBy(_SLICE, *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cand = (counts.join(targets, on=[_SLICE, *keys], how="inner")
            .withColumn("_end", F.col("_before") + F.sum("_c").over(upto)))

    def covers(pos: Column) -> Column:
        return (F.col("_end") - F.col("_c") <= pos) & (pos < F.col("_end"))

    aggs = [F.first("_n").alias("_n")]
    for i, (_, lo, hi) in enumerate(positions):
        aggs += [F.max(F.when(covers(lo), F.col("_v"))).alias(f"_lo{i}"),
                 F.max(F.when(covers(hi), F.col("_v"))).alias(f"_hi{i}")]
    picked = cand.groupBy(*keys).agg(*aggs)
    outs = []
    for i, name in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(probs[name]))
        frac = h - F.floor(h)
        outs.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    return picked.select(*keys, *outs)


def exact_median_by(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None,
                    slice_fn: SliceFn | None = None) -> DataFrame:
    """Exact median of ``value`` per key over non-null values (mean of the two middle ones)."""
    return exact_quantiles_by(df, keys, value, {alias or f"median_{value}": 0.5}, slice_fn)


def row_positions(df: DataFrame, keys: Sequence[str], order: str, tiebreak: Sequence[str] = (),
                  slice_fn: SliceFn | None = None) -> DataFrame:
    """0-based position of each row within its key along ``order`` (then ``tiebreak``).

    Adds ``pos`` and ``key_total``. Suited to uniformly spread orders such as
    a seeded hash, where slices of the order value split every key evenly.
    """
    frame = df.withColumn("_one", F.lit(1))
    out = running_totals(frame, keys, order, ["_one"], slice_fn=slice_fn, tiebreak=tiebreak)
    return (out.withColumn("pos", F.col("_one_cum") - 1).withColumnRenamed("_one_total", "key_total")
            .drop("_one", "_one_cum"))


def max_consecutive_gap(df: DataFrame, keys: Sequence[str], order: str, alias: str = "max_gap",
                        slice_fn: SliceFn | None = None) -> DataFrame:
    """Largest difference between consecutive ``order`` values within each key.

    Also returns ``first_value`` and ``last_value`` (smallest and largest
    ``order``). A key with one row, or with all values equal, has gap 0. Nulls
    in ``order`` are ignored. Arrival order does not matter. ``order`` is an
    epoch-seconds column unless ``slice_fn`` says otherwise.
    """
    keys = list(keys)
    slice_fn = slice_fn or time_slice()
    rows = (df.select(*keys, F.col(order).alias("_t")).where(F.col("_t").isNotNull())
            .withColumn(_SLICE, slice_fn(F.col("_t"))))
    in_slice = Window.partitionBy(_SLICE, *keys).orderBy("_t")
    per_slice = (rows
                 .withColumn("_gap", F.col("_t") - F.lag("_t").over(in_slice))
                 .groupBy(_SLICE, *keys)
                 .agg(F.max("_gap").alias("_inner_gap"), F.min("_t").alias("_lo"), F.max("_t").alias("_hi")))
    across = Window.partitionBy(*keys).orderBy(_SLICE)
    stitched = per_slice.withColumn("_edge_gap", F.col("_lo") - F.lag("_hi").over(across))
    return stitched.groupBy(*keys).agg(
        F.coalesce(F.greatest(F.max("_inner_gap"), F.max("_edge_gap")), F.lit(0)).alias(alias),
        F.min("_lo").alias("first_value"),
        F.max("_hi").alias("last_value"),
    )


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, alias: str,
               slice_fn: SliceFn | None = None) -> DataFrame:
    """For each row, the ``value`` of the latest row of its key at or before it.

    Rows with a null ``value`` are skipped as sources (an as-of lookup, such
    as the time of the last credit before each debit). Rows are placed in
    ``order``, whose first column is sliced by ``slice_fn`` (epoch seconds by
    default); put a tie-breaking column last in ``order`` when ties matter.
    Null when nothing precedes.
    """
    keys, order = list(keys), list(order)
    slice_fn = slice_fn or time_slice()
    sliced = df.withColumn(_SLICE, slice_fn(F.col(order[0])))
    upto = Window.partitionBy(_SLICE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local_last", F.last(value, ignorenulls=True).over(upto))
    src_order = F.when(F.col(value).isNotNull(), F.struct(*[F.col(o) for o in order]))
    per_slice = sliced.groupBy(_SLICE, *keys).agg(F.max_by(value, src_order).alias("_slice_last"))
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.withColumn("_carry_in", F.last("_slice_last", ignorenulls=True).over(earlier))
    return (local.join(per_slice.select(_SLICE, *keys, "_carry_in"), on=[_SLICE, *keys], how="inner")
                 .withColumn(alias, F.coalesce(F.col("_local_last"), F.col("_carry_in")))
                 .drop(_SLICE, "_local_last", "_carry_in"))


def running_totals(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                   descending: bool = False, slice_fn: SliceFn | None = None,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Cumulative sums of ``values`` within each key, along ``order``.

    Expects ``(keys, order, tiebreak)`` to be unique (aggregate ties first). Adds
    ``<v>_cum`` (including the row itself) and ``<v>_total`` for every value
    column. With ``descending`` the sums run from the largest ``order`` down.
    ``keys`` may be empty for one global order; the rows are still spread
    over slices of ``order``.
    """
    keys, values = list(keys), list(values)
    slice_fn = slice_fn or value_slice()
    sign = -1 if descending else 1
    frame = (df.withColumn("_o", F.col(order) * F.lit(sign))
             .withColumn(_SLICE, slice_fn(F.col("_o"))))
    in_slice = (Window.partitionBy(_SLICE, *keys).orderBy("_o", *tiebreak)
                .rowsBetween(Window.unboundedPreceding, 0))
    local = frame
    for v in values:
        local = local.withColumn(f"_loc_{v}", F.sum(v).over(in_slice))

    per_slice = frame.groupBy(_SLICE, *keys).agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    for v in values:
        per_slice = (per_slice
                     .withColumn(f"_before_{v}", F.coalesce(F.sum(f"_s_{v}").over(earlier), F.lit(0)))
                     .withColumn(f"{v}_total", F.sum(f"_s_{v}").over(whole)))
    per_slice = per_slice.drop(*[f"_s_{v}" for v in values])

    out = local.join(per_slice, on=[_SLICE, *keys], how="inner")
    for v in values:
        out = out.withColumn(f"{v}_cum", F.col(f"_before_{v}") + F.col(f"_loc_{v}"))
    drop = [_SLICE, "_o"] + [f"_loc_{v}" for v in values] + [f"_before_{v}" for v in values]
    return out.drop(*drop)


def average_ranks(df: DataFrame, keys: Sequence[str], value: str, counts: Sequence[str],
                  slice_fn: SliceFn | None = None) -> DataFrame:
    """Average ascending ranks of distinct values carrying per-value counts.

    ``df`` has one row per (keys, value) and count columns (such as the
    positives and negatives holding that value). Adds ``n_tied`` (the sum of
    the counts), ``rank_avg`` (the average 1-based rank the tied rows share)
    and ``n_total`` per key.
    """
    counts = list(counts)
    tied = F.col(counts[0])
    for c in counts[1:]:
        tied = tied + F.col(c)
    frame = df.withColumn("n_tied", tied)
    tot = running_totals(frame, keys, value, ["n_tied"], slice_fn=slice_fn)
    return (tot.withColumn("rank_avg", F.col("n_tied_cum") - F.col("n_tied") + (F.col("n_tied") + 1) / 2.0)
               .withColumnRenamed("n_tied_total", "n_total")
               .drop("n_tied_cum"))
