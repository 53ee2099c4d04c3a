"""Where jobs write their tables, and the writers they share.

Tables go under the shared folder named by the session's
``spark.checkpoint.dir`` (the same reliable storage ``checkpoint()`` uses),
so every executor can read what another wrote and a lost executor loses
nothing.  Only a local-mode session without that setting (a test run) gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a fresh temp folder only in local mode."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="ohlcflow-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def table_path(spark: SparkSession, dataset: str, name: str) -> str:
    """Folder of table ``name`` derived from the input folder ``dataset``.

    The input folder is hashed into the path so that runs over different
    inputs never share output tables.  A URI is hashed as given, a local path
    in its absolute form.
    """
    name_of = dataset.rstrip("/") if "://" in dataset else os.path.abspath(dataset)
    tag = hashlib.sha1(name_of.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/ohlcflow/{tag}/{name}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to all shuffle partitions.

    Adaptive execution joins partitions of few bytes, which would leave rows
    that cost much work each, or a folder each, to one or two tasks.  The hash
    keeps Spark from leaving out this exchange after one by the same keys.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*keys))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", is_clustered: bool = False) -> None:
    """Write Parquet, clustered so that each partition value lands in few files.

    With ``is_clustered`` the rows of each partition value lie together already.
    """
    writer_df = df.repartition(*partition_by) if partition_by and not is_clustered else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], spread_by: list[Column] | None = None,
                         is_clustered: bool = False) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    One task writes a partition, or one for every value of ``spread_by`` in it.
    With ``is_clustered`` the rows lie as they are to be written.
    """
    ((df if is_clustered else df.repartition(*partition_by, *(spread_by or []))).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a first write to ``path`` has ended; a write that was stopped leaves no such mark."""
    return path_exists(spark, f"{path}/_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path`` with its declared schema; no rows if none was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_in_table(df: DataFrame, path: str, partition_by: list[str], is_clustered: bool = False) -> None:
    """Write ``df`` as the whole table if none is committed, else over the partitions that it holds.

    ``df`` may read a committed table: its partitions are replaced only once all
    new ones are written.
    """
    if is_committed(df.sparkSession, path):
        overwrite_partitions(df, path, partition_by, is_clustered=is_clustered)
    else:
        write_table(df, path, partition_by, is_clustered=is_clustered)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def new_run_dir(spark: SparkSession, dataset: str, name: str) -> str:
    """A folder that no earlier run used, for outputs that must start empty."""
    import uuid

    return table_path(spark, dataset, f"{name}/run-{uuid.uuid4().hex[:12]}")
