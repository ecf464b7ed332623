"""Whiten embeddings: centre, rotate and scale them so that their components are uncorrelated.

Embeddings come as integers on a fixed grid, so equal ones are equal exactly.
Each distinct vector is stored once with its number of copies, which is its
weight in the covariance; it is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.texts import stored

#: A vector with more than this share of all rows is joined by broadcast, so at most 1 / HOT vectors are.
HOT = 0.001
#: Variance below this share of the total is rounding.
FLAT = 1e-12
RESULT = ("vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _key(vector: str) -> list[Column]:
    """128 bits that stand for a vector in joins."""
    return [F.xxhash64(vector).alias("key_a"), F.xxhash64(F.lit(1), vector).alias("key_b")]


def _sums(distinct: DataFrame, size: int) -> list[int]:
    """The exact sum of each dimension over all rows."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * size
        for batch in batches:
            x, copies = _matrix(batch.column("vector")), batch.column("copies").to_numpy()[:, None]
            # 32-bit halves of the values, so that no sum of a batch overflows.
            high, low = ((x >> 32) * copies).sum(axis=0), ((x & 0xFFFFFFFF) * copies).sum(axis=0)
            total = [t + (int(h) << 32) + int(b) for t, h, b in zip(total, high, low)]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(map(str, total))], ["at", "total"])

    rows = distinct.select("vector", "copies").mapInArrow(summed, "at int, total string")
    return [int(r["total"]) for r in rows.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
            .orderBy("at").collect()]


def _products(distinct: DataFrame, mean: np.ndarray, project: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the projected vectors, each weighted by its copies and centred before multiplying."""
    size = project.shape[1]

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = (_matrix(batch.column("vector")) - mean) @ project
            total += x.T @ (x * batch.column("copies").to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["at", "line"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, line in zip(batch.column("at").to_pylist(), _matrix(batch.column("line"))):
                lines[at] = lines.get(at, 0) + line
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), pa.array(list(lines.values()), pa.list_(pa.float64()))], ["at", "line"])

    shape = "at int, line array<double>"
    parts = distinct.select("vector", "copies").mapInArrow(multiplied, shape)
    return np.array([r["line"] for r in parts.repartition("at").mapInArrow(added, shape).orderBy("at").collect()]) / n


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Per row: its whitened vector, strongest component first, and how far it lies from the mean.

    ``vectors`` needs vec_id and ``vector`` (array of long); other columns are
    ignored.  Rows whose vector is null, empty or holds a null are left out, and
    so are those of another length than most rows have (of equally common lengths
    the greatest counts).  Repeated rows stay and weigh as often as they occur.
    An empty table gives an empty result.

    n: rows the covariance is taken over.  deviation: the sum over dimensions of
    (n * value - sum)^2, exact; null if it exceeds a long.  explained: each
    component's share of the total variance.  identity_error: the greatest
    difference of the whitened rows' covariance from the identity.  A component
    without variance is 0 in every row and not counted in identity_error.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(
        "size(vector) > 0 and not exists(vector, v -> v is null)")
    distinct = stored(rows.groupBy("vector").agg(F.count("*").alias("copies")), "distinct-vectors")
    common = distinct.groupBy(F.size("vector").alias("size")).agg(F.sum("copies").alias("n")).orderBy(
        F.desc("n"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    size, n = common["size"], common["n"]
    distinct = distinct.where(F.size("vector") == size)
    sums = _sums(distinct, size)
    mean = np.array([s / n for s in sums])
    covariance = _products(distinct, mean, np.eye(size), n)
    variance, axes = np.linalg.eigh(covariance)
    variance, axes, total = variance[::-1][:components], axes[:, ::-1][:, :components], float(np.trace(covariance))
    varied = variance > FLAT * total
    explained = np.where(varied, variance / (total or 1), 0.0).tolist()
    project = np.where(varied, axes / np.sqrt(np.where(varied, variance, 1)), 0)
    identity = _products(distinct, mean, project, n) - np.diag(varied.astype(float))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        narrow = max(map(abs, sums)) < 1 << 62
        for batch in batches:
            x = _matrix(batch.column("vector"))
            centred = x - mean
            exact = narrow & ((centred**2).sum(axis=1) * n**2 < 4e18) & (np.abs(x).max(axis=1) * float(n) < 4e18)
            apart = n * x - np.array(sums if narrow else [0] * size)
            deviation = (apart * apart).sum(axis=1).tolist()
            for i in np.flatnonzero(~exact):
                square = sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums))
                deviation[i] = square if square < 1 << 63 else None
            yield pa.RecordBatch.from_arrays(
                [batch.column("vector"), batch.column("copies"), pa.array(deviation, pa.int64()),
                 pa.array(list(centred @ project), pa.list_(pa.float64()))], ["vector", "copies", "deviation", "whitened"])

    done = stored(distinct.mapInArrow(whitened, "vector array<long>, copies long, deviation long, whitened array<double>").select(
        *_key("vector"), "copies", "deviation", "whitened"), "whitened-vectors")
    keyed = rows.where(F.size("vector") == size).select("vec_id", *_key("vector"))
    hot, key = F.broadcast(done.where(F.col("copies") > HOT * n)), ["key_a", "key_b"]
    joined = keyed.join(hot, key).unionByName(
        keyed.join(hot.select(key), key, "left_anti").join(done.where(F.col("copies") <= HOT * n), key))
    return joined.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(float(np.abs(identity).max())).alias("identity_error"))
