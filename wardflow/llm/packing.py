"""Pack tokenised documents into sequences of fixed length: concatenate and cut.

The first pass encodes the texts and adds up the ids of each partition.  A
prefix sum over these totals gives every document its place in the row of
all ids; the second pass cuts that row at multiples of the sequence length.
Only the last sequence is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.encoding import encoder
from wardflow.llm.texts import binaries, slices, stored

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def encoded(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Each document's ids (little-endian, 16 bits where all fit) and its place in its partition."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, wide = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        kind = "<u2" if max(end_id, wide.tokenizer.get_vocab_size() - 1) < 1 << 16 else "<u4"
        for batch in slices(batches):
            ids, starts = wide.encode(batch.column("text"), end_id)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int32)), batch.column("doc_id"), pa.array(starts[:-1] + start),
                 pa.array(np.full(n, int(kind[2]), np.int32)), binaries(ids.astype(kind), starts)],
                ["part", "doc_id", "part_start", "width", "ids"])
            start += len(ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "part int, doc_id long, part_start long, width int, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` ids.

    ``docs`` needs doc_id and text; other columns are ignored.  Every id lies
    in exactly one piece, and pieces fill each sequence without a gap; ``ids``
    holds little-endian 32-bit integers.  A null or empty text is the end id
    alone.  Repeated rows are packed as often as they occur; null identifiers
    are kept.  An empty table gives no pieces.
    """
    rows = stored(encoded(docs, tokenizer, end_id), "packing")
    totals = rows.groupBy("part").agg(F.sum(F.length("ids") / F.col("width")).cast("long").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset"))
    placed = rows.join(offsets, "part").select(
        "doc_id", (F.col("part_offset") + F.col("part_start")).alias("place"), "width", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            width = batch.column("width")[0].as_py()
            sizes = np.array([len(x) // width for x in batch.column("ids").to_pylist()], dtype=np.int64)
            place = batch.column("place").to_numpy()
            first = place // length
            n = (place + sizes - 1) // length - first + 1  # a document has at least its end id
            row = np.repeat(np.arange(len(n)), n)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            begin = np.maximum(place[row], sequence * length)
            size = np.minimum((place + sizes)[row], (sequence + 1) * length) - begin
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), f"<u{width}").astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(begin - place[row]), pa.array(size),
                 binaries(ids, np.concatenate(([0], np.cumsum(size)))), pa.array(sizes[row]), pa.array(sequence),
                 pa.array(begin - sequence * length)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, PIECE)
