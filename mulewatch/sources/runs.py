"""State that grows by runs: each writes only what changed, and counts once its manifest is there.

A state folder has one subfolder per run. The current state of a table is its
first run's part with the later parts laid over it by key. A run that was
stopped has no manifest and is ignored.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.sources.compact import list_dirs, path_exists, read_text, write_text
from mulewatch.sources.merge import latest_per_key


class Runs:
    """The committed runs of a state folder, and the tables that they add up to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.paths = [d for d in list_dirs(spark, folder) if path_exists(spark, f"{d}/_MANIFEST")]
        self.inputs = {name for d in self.paths for name in json.loads(read_text(spark, f"{d}/_MANIFEST"))["inputs"]}

    def part(self, table: str) -> DataFrame:
        """What the last run wrote of a table."""
        return self.spark.read.parquet(f"{self.paths[-1]}/{table}")

    def current(self, table: str, key: str, *more: str) -> DataFrame | None:
        """The last row of each key over all runs, and over the parts at ``more``, which are newer still."""
        first, *later = [*(f"{d}/{table}" for d in self.paths), *more] or [None]
        if first is None:
            return None
        rows = self.spark.read.parquet(first)
        if not later:
            return rows
        newer = latest_per_key(reduce(DataFrame.unionByName, [
            self.spark.read.parquet(path).withColumn("_run", F.lit(i)) for i, path in enumerate(later)]), key, ["_run"])
        return rows.join(newer.select(key), on=key, how="left_anti").unionByName(newer)

    def new_path(self) -> str:
        return f"{self.folder}/run-{len(self.paths):05d}-{uuid.uuid4().hex[:8]}"

    def commit(self, path: str, inputs: Sequence[str]) -> None:
        """Make the run at ``path`` count, and remember what it took in."""
        write_text(self.spark, f"{path}/_MANIFEST", json.dumps({"inputs": list(inputs)}))
