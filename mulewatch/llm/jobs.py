"""One entry per corpus job: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` and works on all their
rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mulewatch.llm.exact_copies import mark_copies
from mulewatch.llm.fingerprint import compare_versions
from mulewatch.llm.language_model import fit_language_model, score_texts
from mulewatch.llm.main_text import extract_main_text
from mulewatch.llm.piece_encoding import encode_pieces
from mulewatch.llm.quality import fit_quality, score_quality
from mulewatch.llm.repeated_bytes import remove_repeated_bytes
from mulewatch.llm.repeated_words import remove_repeated_words
from mulewatch.llm.shingle_join import near_groups
from mulewatch.llm.source_mix import mix_sources


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(doc_id: str, by: int) -> Column:
    """Checksum of the id's text, modulo ``by``: a stable split into folds."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % by


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    found = compare_versions(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: 90% of all 3-word shingles shared."""
    return near_groups(_table(spark, data_dir, "documents"), size=3, percent=90)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    found = remove_repeated_words(_table(spark, data_dir, "documents"), size=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier in the corpus."""
    found = remove_repeated_bytes(_table(spark, data_dir, "documents"), size=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 7) == 2
    return score_texts(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of each document."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the last of its exact copies."""
    return mark_copies(_table(spark, data_dir, "documents"), keep="last")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 0
    model = fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
