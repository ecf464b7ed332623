"""Arrow helpers the text operators share: bounded slices, words, stored steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.storage import new_run_dir

SLICE_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time; by default a batch has 10,000 rows, however long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to a new folder that every executor reaches, and read them back.

    Later steps then start from files, so a lost executor costs no earlier work.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` lacks: ``name``, or that with underscores after it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """The words of several texts: ``codes`` index ``vocabulary``; text i has codes[starts[i]:starts[i + 1]]."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def words(texts: pa.Array) -> Words:
    """Words are runs of characters other than space and U+0009 to U+000D; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)))
    coded = flat.filter(full).dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, before[offsets - offsets[0]])


def binaries(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values that share one buffer: value i is data[starts[i]:starts[i + 1]]."""
    ends = (np.asarray(starts, dtype=np.int64) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                 [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
