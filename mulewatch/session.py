"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC times, adaptive execution with skew
#: handling, and ANSI arithmetic (division by zero raises, so ratios are
#: written with explicit smoothing or try_divide).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "mulewatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All times in this library are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can
    reach. Only a local-mode session without the setting gets a fresh
    private folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    path = tempfile.mkdtemp(prefix="mulewatch-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


#: Lets Spark delete the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write and read back; what was shuffled on the way is freed, since nothing reads it again."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Like a reliable checkpoint this cuts the lineage, and it also resets
    the optimizer's size estimate to the real file size, which keeps
    iterative jobs from compounding join estimates round after round.
    """
    return _write(df, scratch_path(df.sparkSession, name))


def in_buckets(df: DataFrame, key: str, name: str) -> DataFrame:
    """``materialize`` in buckets by the hash of ``key``: each later join on it shuffles the other side alone."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    table, buckets = os.path.basename(path).replace("-", "_"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # its files stay, and ``found`` knows their buckets
    return found


def by_account(df: DataFrame, name: str) -> DataFrame:
    """``materialize`` with the rows of an account side by side.

    What is then added up per account is nearly done before it is shuffled. A
    huge account is split by time, so no task gets all of it.
    """
    return materialize(df.repartitionByRange("account_id", "ts_epoch"), name)


class Workspace:
    """Tables that a job writes on its way and removes once no later step reads them."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``materialize`` that remembers the table."""
        path = scratch_path(df.sparkSession, name)
        self._tables.append((_write(df, path), path))
        return self._tables[-1][0]

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace wrote."""
        for table, path in [t for t in self._tables if any(t[0] is x for x in tables)]:
            sc = table.sparkSession.sparkContext
            where = sc._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(sc._jsc.hadoopConfiguration()).delete(where, True)
        self._tables = [t for t in self._tables if not any(t[0] is x for x in tables)]
