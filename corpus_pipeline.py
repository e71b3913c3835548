"""From raw documents to token ids for training: filter, deduplicate, mix, encode.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mulewatch.llm.exact_copies import drop_copies
from mulewatch.llm.piece_encoding import encode_pieces
from mulewatch.llm.quality import fit_quality, score_quality
from mulewatch.llm.shingle_join import drop_near_copies
from mulewatch.llm.source_mix import apply_mix, mix_sources
from mulewatch.session import materialize

#: Quality score from which a document stays.
LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier, learnt from the labelled documents, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model, score="__score").where(f"__score >= {LEAST_QUALITY}").drop("__score")


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of exact copies."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each group that shares 80% of its 5-word shingles."""
    return drop_near_copies(docs, size=5, percent=80)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share of words."""
    return apply_mix(docs, mix_sources(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids and what they decode to."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_by_source),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
