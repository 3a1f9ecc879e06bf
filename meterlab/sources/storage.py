"""Stored tables and session views.

Jobs that keep results write them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a subfolder named after the input they were computed from, so a
rerun on the same input replaces its tables and runs on different inputs never collide.
Written tables are read back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WORK_SUBDIR = "meterlab"
#: Shuffled data that one task gathers to write. It is compressed: readings take about 25 times as much memory.
TASK_SIZE = "16m"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir`` or ``setCheckpointDir``.

    On a cluster this must be a shared file system, so the library never invents one there
    and raises instead. A single-machine session (``local`` master) without the setting gets
    a temporary folder, since its executors share the machine's disk, and keeps it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not context.getCheckpointDir() and not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that store tables or checkpoint state"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="meterlab-"))
    # Spark checkpoints into a new subfolder for every session; the folder above it stays the same.
    return (root or context.getCheckpointDir().rsplit("/", 1)[0]).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Save ``df`` to the checkpoint folder now and return a frame reading it back.

    This cuts the lineage: later steps read the saved rows instead of recomputing the
    upstream scans and shuffles, and a lost executor only costs the saved partitions.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, source_root: str) -> str:
    """Folder for the tables and stream checkpoints computed from the tables at ``source_root``."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{tag}"


def stored_path(spark: SparkSession, source_root: str, name: str) -> str:
    return f"{work_dir(spark, source_root)}/tables/{name}"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let a rebalanced write give each task about ``TASK_SIZE``, and restore the session's setting after it.

    A task that writes partition folders first sorts all its rows, so its share must not grow with the table.
    """
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, TASK_SIZE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    find_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it by default) and return the stored table.

    With ``find_by`` files carry a Bloom filter of that column, so that a search for one value skips
    the parts of files that don't have it, wherever the value lies between others.
    """
    writer = df.write.mode(mode)
    if find_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{find_by}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_by_meter(df: DataFrame, path: str, name: str) -> DataFrame:
    """Store ``df`` in one file per group of meters (``lclid``), as table ``name`` of the session.

    Tables stored this way under the same setting of shuffle partitions have the same groups, so a join
    on the meter moves no rows. Files carry a filter of their meters, for searches. Every run writes a
    new folder under ``path``.
    """
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out like the groups, each task writes one file.
    writer = df.repartition(groups, "lclid").write.mode("overwrite").bucketBy(groups, "lclid").sortBy("lclid")
    writer.option("parquet.bloom.filter.enabled#lclid", "true").option("path", f"{path}/{uuid.uuid4().hex}").saveAsTable(name)
    return df.sparkSession.table(name)


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """``df`` to write, and a report to ask for afterwards: ``column_name, n_rows, n_null``.

    The counts are gathered while the rows are written, without another scan.
    """
    seen = Observation(name)
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(df.columns)]
    watched = df.observe(seen, F.count(F.lit(1)).alias("n_rows"), *nulls)

    def report() -> DataFrame:
        found = seen.get
        rows = [(c, found["n_rows"], found[f"null_{i}"]) for i, c in enumerate(df.columns)]
        return df.sparkSession.createDataFrame(rows, "column_name string, n_rows long, n_null long")

    return watched, report


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result for SQL and charting, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df


def query_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a published view back."""
    return spark.table(name)
