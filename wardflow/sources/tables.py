"""Readers for the raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A table's path for streaming reads.

    A stream lists folders only; a pattern finds the table whether it is one
    file or a folder of part files.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def read_raw(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one raw table with its declared schema (no inference pass).

    ``partitions`` deals the rows out anew, for tables whose files have fewer
    splits than the cluster has cores.
    """
    rows = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return rows.repartition(partitions) if partitions else rows


def read_all(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_raw(spark, data_dir, n) for n in names}
