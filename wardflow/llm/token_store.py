"""A file format for token ids with random access: directly addressable codes.

Every id is cut into bytes.  The lowest bytes of all ids form level 0; a
bitmap marks the ids that have more bytes, those lie in level 1, and so on.
Next to each bitmap a rank directory holds the number of marks before every
64th id, so any single id is found by a few lookups without decoding others.

A stored row is a segment of whole documents: its codes, the documents'
identifiers and where each starts.  Spark writes and reads the rows as
Parquet files, one per range of document identifiers, in ascending order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.encoding import encoder
from wardflow.llm.texts import binaries, slices

SEGMENT = ("part int, segment int, part_start long, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
           "codes array<binary>, marks array<binary>, ranks array<binary>")
#: Places by which a segment is looked up.
BLOCK = 1 << 20
Levels = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def pack(ids: np.ndarray) -> Levels:
    """Per level: the bytes, the bitmap of ids that go on (64-bit words), and the marks before each word."""
    levels = []
    while len(ids):
        more = ids > 255
        bits = np.zeros(-(-len(ids) // 64) * 8, np.uint8)
        packed = np.packbits(more, bitorder="little")
        bits[:len(packed)] = packed
        marks = bits.view("<u8")
        counts = np.bitwise_count(marks)
        levels.append((ids.astype(np.uint8), marks, (np.cumsum(counts, dtype=np.uint64) - counts).astype("<u4")))
        ids = ids[more] >> 8
    return levels


def unpack(levels: Levels) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for codes, marks, _ in reversed(levels):
        higher, ids = ids, codes.astype(np.uint32)
        more = np.unpackbits(marks.view(np.uint8), count=len(ids), bitorder="little").astype(bool)
        ids[more] |= higher << 8
    return ids


def lookup(levels: Levels, at: np.ndarray) -> np.ndarray:
    """The ids at some places of a segment, found without decoding the others."""
    at = np.asarray(at, dtype=np.int64)
    ids, rows = np.zeros(len(at), np.uint32), np.arange(len(at))
    for level, (codes, marks, ranks) in enumerate(levels):
        ids[rows] |= codes[at].astype(np.uint32) << np.uint32(8 * level)
        word, bit = marks[at >> 6], (at & 63).astype(np.uint64)
        goes_on = (word >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        at = (ranks[at >> 6].astype(np.int64) + below)[goes_on]
        rows = rows[goes_on]
        if not len(rows):
            break
    return ids


def _levels(row: dict) -> Levels:
    return [(np.frombuffer(c, np.uint8), np.frombuffer(m, "<u8"), np.frombuffer(r, "<u4"))
            for c, m, r in zip(row["codes"], row["marks"], row["ranks"])]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order as segments.

    ``docs`` needs the columns doc_id and text; others are ignored.  A null or
    empty text has the end id alone.  Null identifiers come first; rows with
    equal identifiers stay separate documents, in the order of a hash of their
    text.  An empty table gives an empty set of files.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer).encode
        for n, batch in enumerate(slices(batches)):
            ids, starts = encode(batch.column("text"), end_id)
            levels = pack(ids)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "segment": n, "part_start": start, "n_tokens": len(ids),
                "doc_ids": batch.column("doc_id").to_pylist(), "doc_starts": starts[:-1].tolist(),
                "codes": [c.tobytes() for c, _, _ in levels], "marks": [m.tobytes() for _, m, _ in levels],
                "ranks": [r.tobytes() for _, _, r in levels]}], schema=arrow)
            start += len(ids)

    arrow = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
        *((name, pa.list_(pa.binary())) for name in ("codes", "marks", "ranks"))])
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("tie"))
               .repartitionByRange(width, "doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    ordered.select("doc_id", "text").mapInArrow(segments, SEGMENT).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments with ``start``, the number of ids in all segments before."""
    rows = spark.read.schema(SEGMENT).parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row a file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset"))
    return rows.join(offsets, "part").withColumn("start", F.col("part_offset") + F.col("part_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it) and its ids as little-endian 32-bit integers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                starts = np.array([*row["doc_starts"], row["n_tokens"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts[:-1] + row["start"]),
                     binaries(unpack(_levels(row)).astype("<u4"), starts)], ["doc_id", "start", "ids"])

    return read_segments(spark, path).drop("part_offset").mapInArrow(documents, "doc_id long, start long, ids binary")


def tokens_at(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The id at each place (column ``place``, counted from 0 over all documents); places outside are left out.

    A place asked for several times comes as often.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.array(row["places"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at), pa.array(lookup(_levels(row), at - row["start"]).astype(np.int64))], ["place", "id"])

    rows, stop = read_segments(spark, path), F.col("start") + F.col("n_tokens")
    # Segments are found by the blocks of places they reach into.
    spans = rows.select("part", "segment", "start", stop.alias("stop"), F.explode(F.sequence(
        F.expr(f"start div {BLOCK}"), F.floor((stop - 1) / BLOCK))).alias("block"))
    wanted = (places.select("place", F.expr(f"place div {BLOCK}").alias("block")).join(spans, "block")
              .where("place >= start and place < stop").groupBy("part", "segment").agg(F.collect_list("place").alias("places")))
    return (rows.join(wanted, ["part", "segment"]).select("start", "codes", "marks", "ranks", "places")
            .mapInArrow(found, "place long, id long"))
