"""Mixing sources to target weights by balanced sampling with the cube method.

A source whose target is r times its size contributes every document
floor(r) times and a sample of its documents once more. The sample starts as
equal fractional inclusion probabilities. Three documents at a time, the
probabilities move along the direction that changes neither the expected
number of documents nor the expected number of words, until one of them
becomes 0 or 1. At most two documents per chunk stay undecided; they meet in
the next round, and only the last two of a source are rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from mulewatch.session import materialize

#: Documents that one flight decides together.
CHUNK_ROWS = 128
EDGE = 1e-9


def fly(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``p`` until at most two entries lie strictly between 0 and 1.

    The sums of ``p`` and of ``p * size`` stay the same, and each entry keeps
    its expected value.
    """
    p = p.astype(float).copy()
    waiting = [i for i in range(len(p)) if EDGE < p[i] < 1 - EDGE][::-1]
    active: list[int] = []
    while len(active) + len(waiting) >= 3:
        while len(active) < 3:
            active.append(waiting.pop())
        a, b, c = active
        u = np.array([size[c] - size[b], size[a] - size[c], size[b] - size[a]], float)
        if not u.any():
            u = np.array([1.0, -1.0, 0.0])
        u /= np.abs(u).max()
        now, moves = p[active], u != 0
        up = np.where(u > 0, 1 - now, now)[moves] / np.abs(u[moves])
        down = np.where(u > 0, now, 1 - now)[moves] / np.abs(u[moves])
        ahead, back = up.min(), down.min()
        p[active] = now + u * (ahead if rng.random() * (ahead + back) < back else -back)
        active = [i for i in active if EDGE < p[i] < 1 - EDGE]
    decided = (p <= EDGE) | (p >= 1 - EDGE)
    p[decided] = np.round(p[decided])
    return p


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last entries so that the words come nearest to their expected sum."""
    p = p.copy()
    open_ = np.flatnonzero((p > 0) & (p < 1))
    if len(open_):
        options = (np.arange(2 ** len(open_))[:, None] >> np.arange(len(open_))) & 1
        words = np.abs((options - p[open_]) @ size[open_].astype(float))
        documents = np.abs((options - p[open_]).sum(axis=1))
        p[open_] = options[np.lexsort((documents, words))[0]]
    return p


def _decider(seed: int, turn: int):
    """Decides one chunk of a source in round ``turn``, the same way on every run."""

    def decide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, turn, *map(int, key)])
        rows = rows.sort_values(["doc_id", "size", "p"], ignore_index=True)
        rows = rows.iloc[rng.permutation(len(rows))].reset_index(drop=True)
        size = rows["size"].to_numpy()
        p = fly(rows["p"].to_numpy(), size, rng)
        rows["p"] = land(p, size) if rows["open_rows"].iloc[0] <= CHUNK_ROWS else p
        return rows.drop(columns="chunk")

    return decide


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that each source should give: source, source_size, rows, target.

    Sources in code point order (null last) take the weights in turn and
    share ``share`` times all words by weight. None gets more than ``most``
    times its size; what is left over is shared among the others in the same
    way. The table has a row per source, and all steps are aggregations.
    """
    spark = sizes.sparkSession
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                     F.count("*").alias("rows")), "mix-sources")
    ranked = (totals.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
              .map(lambda x: (x[0][0], x[0][1], x[0][2], x[1], float(weights[x[1] % len(weights)]))))
    sources = materialize(spark.createDataFrame(
        ranked, "source string, source_size long, rows long, source_no long, weight double"), "mix-weights")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = None, F.lit(False)
    while True:
        capped, weight = sources.agg(F.sum(F.when(full, F.col("source_size"))),
                                     F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            break
        now = (total - most * (capped or 0)) / weight
        if level is not None and now <= level:
            break
        level = now
        full = F.col("weight") * F.lit(level) >= F.lit(most) * F.col("source_size")
    target = F.when(full, F.lit(most) * F.col("source_size")).otherwise(F.col("weight") * F.lit(level or 0.0))
    return sources.withColumn("target", target.cast("double")).drop("weight")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target (words wanted of its
    source), taken (words taken, repeats counted) and copies. ``share`` must
    not exceed ``most``. A null text has no words; a null source is a source
    of its own. The same rows give the same mix on every run.
    """
    if share > most:
        raise ValueError("the sources cannot give that many words")
    words = F.size(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    sizes = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                    F.col(source).cast("string").alias("source"),
                                    words.cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = (sizes.alias("d").join(targets.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("doc_id", "size", "source_size", "target", "source_no",
                     F.col("rows").alias("open_rows"), F.floor(ratio + EDGE).alias("whole"),
                     F.greatest(F.lit(0.0), ratio - F.floor(ratio + EDGE)).alias("p")))
    schema = drawn.schema.simpleString()[7:-1].replace(":", " ")
    done, turn = [], 0
    while True:
        chunks = F.ceil(F.col("open_rows") / CHUNK_ROWS)
        chunk = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + turn)), chunks)

        flown = materialize(drawn.withColumn("chunk", chunk).groupBy("source_no", "chunk")
                            .applyInPandas(_decider(seed, turn), schema), f"mix-round-{turn}")
        undecided = (F.col("p") > 0) & (F.col("p") < 1)
        done.append(flown.where(~undecided))
        rest = flown.where(undecided).drop("open_rows")
        counts = rest.groupBy("source_no").agg(F.count("*").alias("open_rows"))
        if rest.isEmpty():
            break
        drawn = rest.join(counts, "source_no").select(*flown.columns)
        turn += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    copies = F.col("whole") + F.col("p").cast("long")
    return out.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def apply_mix(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    Rows with a common id are all taken as often as the one taken most; rows
    without an id count as having a common one.
    """
    copies = (mix.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
              .where("__copies > 0"))
    return (docs.join(copies, F.col(doc_id).eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
            .drop("__id", "__copies", "__copy"))
