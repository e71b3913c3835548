"""Compaction of many Parquet parts into one consolidated table, resumable.

Parts are listed through Spark (``inputFiles``), so any file system Spark
reads works. They are processed in batches; each batch is written to its own
attempt folder and marked committed by Spark's ``_SUCCESS`` file. A rerun
skips committed batches, so no part is written twice, and never deletes
anything: an interrupted attempt is simply ignored and a fresh attempt
folder is used. When every batch is committed and the row count matches the
input, a completion marker makes later runs skip the whole job.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def file_state(spark: SparkSession, path: str) -> str:
    """Path, length and time of a file: changes whenever the file does."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    return f"{path} {status.getLen()} {status.getModificationTime()}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it exists, so markers are written once)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small marker file through the file system (Spark's readers skip ``_`` names)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def _conformed(spark: SparkSession, files: list[str], schema: StructType) -> DataFrame:
    """All rows of the files, with each column cast to its type in ``schema``, null where a file lacks it.

    Files of one layout are scanned together. A value that the type can't hold
    raises, since values must not change.
    """
    alike: dict[str, list[str]] = {}
    for file in files:
        alike.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    parts = [spark.read.parquet(*same) for same in alike.values()]
    return reduce(DataFrame.unionByName, [
        part.select(*[(F.col(c.name) if c.name in part.columns else F.lit(None)).cast(c.dataType).alias(c.name)
                      for c in schema]) for part in parts])


def compact(spark: SparkSession, pattern: str, out: str, files_per_batch: int = 64,
            files_per_output: int = 4) -> DataFrame:
    """Consolidate every Parquet part matching ``pattern`` into ``out``.

    All columns become nullable with the first part's types; columns missing
    from a part are null there. Repeated rows stay. Raises if the written row
    count differs from the input's.
    """
    done_marker = f"{out}/_COMPLETE"
    if path_exists(spark, done_marker):
        return read_compacted(spark, out)
    files = sorted(spark.read.parquet(pattern).inputFiles())
    schema = nullable(spark.read.parquet(files[0]).schema)
    batches = [files[i:i + files_per_batch] for i in range(0, len(files), files_per_batch)]
    expected = 0
    for i, batch in enumerate(batches):
        part = _conformed(spark, batch, schema)
        n_in = part.count()
        expected += n_in
        batch_dir = f"{out}/batch-{i:05d}"
        if _committed_attempt(spark, batch_dir) is not None:
            continue
        attempt = f"{batch_dir}/attempt-{uuid.uuid4().hex[:12]}"
        part.coalesce(files_per_output).write.mode("errorifexists").parquet(attempt)
    written = read_compacted(spark, out, len(batches)).count()
    if written != expected:
        raise RuntimeError(f"row count mismatch after compaction: wrote {written}, read {expected}")
    write_text(spark, done_marker, json.dumps({"rows": written, "parts": len(files), "batches": len(batches)}))
    return read_compacted(spark, out)


def _committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    for attempt in list_dirs(spark, batch_dir):
        if path_exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
    return None


def read_compacted(spark: SparkSession, out: str, n_batches: int | None = None) -> DataFrame:
    """The consolidated table: the first committed attempt of every batch."""
    batch_dirs = [d for d in list_dirs(spark, out) if d.rsplit("/", 1)[-1].startswith("batch-")]
    if n_batches is not None:
        batch_dirs = batch_dirs[:n_batches]
    attempts = [a for a in (_committed_attempt(spark, d) for d in batch_dirs) if a is not None]
    return spark.read.parquet(*attempts)
