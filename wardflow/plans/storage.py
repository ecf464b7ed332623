"""Where jobs keep their output, and how a table is published.

A table is a folder of versions, and each write of a version is a new
attempt folder inside it: ``<table>/v=<version>/attempt=<time-ordered id>``.
An attempt becomes visible only once Spark's committer has written
``_SUCCESS`` in it, so readers never see a half-written table.  Readers take
the attempt committed last, whatever its version is called.  Nothing is
overwritten or deleted: a restart of a version simply adds an attempt with
the same rows, and cleaning up old versions is left to the owner of the
folder.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
FOLDER_COLUMN = "_folder"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting is required.  A local-mode session without it
    (a laptop or a test) gets a fresh folder of its own, recorded in the
    session so that later jobs reuse it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="wardflow-")
        spark.conf.set(CHECKPOINT_CONF, path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    return f"{shared_dir(spark)}/wardflow/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """A step's rows written to the shared folder and read back, which also cuts their lineage."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _safe_version(version: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.\-]+", version):
        raise ValueError(f"version {version!r} must be letters, digits, '.', '_' or '-'")
    return version


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={_safe_version(version)}"


def new_attempt_name() -> str:
    """A folder name that sorts by creation time and never repeats."""
    return f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Committed attempt folders directly under ``folder``, oldest first (full paths)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if (status.isDirectory() and name.startswith("attempt=")
                and fs.exists(path_cls(status.getPath(), "_SUCCESS"))):
            found.append(name)
    return [f"{folder.rstrip('/')}/{n}" for n in sorted(found)]


def committed_versions(spark: SparkSession, root: str, table: str) -> list[str]:
    """Versions of a table with at least one committed attempt, the one written last at the end."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{table}")
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if attempts := committed_attempts(spark, status.getPath().toString()):
                # Attempt names sort by creation time; version names need not.
                found.append((attempts[-1].rsplit("/", 1)[-1], name[2:]))
    return [version for _, version in sorted(found)]


def write_table(df: DataFrame, root: str, table: str, version: str,
                partition_by: str | None = None) -> str:
    """Write one attempt of a table version into a new folder and return its path.

    ``partition_by`` lays the files out in one folder per value of a column.
    The folders are named by a copy of it, so the column itself keeps empty text
    apart from NULL; readers of one value filter on the folder too (``in_folder``).
    """
    path = f"{version_path(root, table, version)}/{new_attempt_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = (df.withColumn(FOLDER_COLUMN, F.col(partition_by)).write.mode("errorifexists")
                  .partitionBy(FOLDER_COLUMN))
    writer.parquet(path)
    return path


def in_folder(df: DataFrame, value: str) -> DataFrame:
    """Leave out the other folders of a partitioned table; any other table stays as it is.

    Spark then deals out the files of this folder alone, evenly over its tasks.
    """
    return df.where(F.col(FOLDER_COLUMN).cast("string") == value) if FOLDER_COLUMN in df.columns else df


def table_path(spark: SparkSession, root: str, table: str, version: str | None = None) -> str:
    """Path of the newest committed attempt of the given (or newest) committed version."""
    versions = committed_versions(spark, root, table)
    if not versions:
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    if version is None:
        version = versions[-1]
    elif version not in versions:
        raise FileNotFoundError(f"version {version} of {table} is not committed")
    return committed_attempts(spark, version_path(root, table, version))[-1]


def read_table(spark: SparkSession, root: str, table: str, version: str | None = None,
               keep_folder: bool = False) -> DataFrame:
    """The given committed version of a table, or the one committed last.

    ``keep_folder`` keeps the column that names a partitioned table's folders.
    """
    rows = spark.read.parquet(table_path(spark, root, table, version))
    return rows if keep_folder else rows.drop(FOLDER_COLUMN)


def row_count(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet folder (answered from file footers)."""
    return spark.read.parquet(path).count()


def register_views(spark: SparkSession, root: str, tables: list[str],
                   version: str | None = None) -> None:
    """Expose stored tables to SQL as temporary views named after the tables."""
    for t in tables:
        read_table(spark, root, t, version).createOrReplaceTempView(t)
