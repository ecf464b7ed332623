"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has a bit for each bit of a 64-bit hash, set if it is set in over
half of the text's word shingles.  Two fingerprints link if few bits differ.

To find the links, fingerprints are dealt into cells: cut into ``distance + 3``
blocks, two linked ones agree in three blocks at least, so each choice of three
blocks is a cell.  In a cell, every fingerprint has a table of its distances to
reference fingerprints.  By the triangle inequality no coordinate of two linked
ones differs by more than ``distance``; pairs that break this are discarded, and
the exact distance settles the rest.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardflow.llm.texts import free_name, slices, stored
from wardflow.operators.components import components

SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2 ** 64, 24, dtype=np.uint64)
#: Cells with more fingerprints are cut into blocks, and each pair of blocks is a task's work of its own.
CELL_ROWS = 2048
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits; A-Z count as a-z; a text of fewer words than a shingle is one shingle; no words give 0."""
    found = (text or "").encode().translate(LOWER).split()
    if not found:
        return 0
    digest, hashes = xxhash.xxh64_intdigest, []
    ones, n = np.zeros(64, np.int64), max(1, len(found) - shingle + 1)
    for at in range(0, n, 1 << 16):
        part = found[at:at + (1 << 16) + shingle - 1]
        hashes = [digest(b" ".join(s), SEED) for s in zip(*(part[i:] for i in range(shingle)))] or [
            digest(b" ".join(part), SEED)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint of each whole text, as a signed 64-bit integer."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        hashed, StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())]))


def masks(distance: int) -> list[int]:
    """The bits of each choice of three blocks, as signed integers."""
    edges = np.linspace(0, 64, distance + 4).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    found = [a | b | c for a, b, c in itertools.combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def linked(cells: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join up the near fingerprints of each cell; rows lie sorted by cell.

    A link between two that are joined already is not given again, so a cell
    of n fingerprints has fewer than n links.
    """
    tables = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(prints))
    for gap in range(1, len(prints)):
        first = np.flatnonzero(cells[gap:] == cells[:-gap])
        if not len(first):
            return
        for pivot in range(tables.shape[1]):  # the largest difference of coordinates, one after another
            first = first[np.abs(tables[first + gap, pivot] - tables[first, pivot]) <= distance]
        first = first[np.bitwise_count(prints[first] ^ prints[first + gap]) <= distance]
        for i in first[root[first] != root[first + gap]].tolist():
            a, b = i, i + gap
            while root[a] != a:
                root[a] = a = root[root[a]]
            while root[b] != b:
                root[b] = b = root[root[b]]
            if a != b:
                root[max(a, b)] = min(a, b)
                yield i, i + gap


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits, directly or by others."""
    kinds = F.array(*(F.struct(F.lit(i).alias("kind"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(masks(distance))))
    cells = prints.select("fingerprint", F.explode(kinds).alias("cell")).select("fingerprint", "cell.*")
    hot = (cells.groupBy("kind", "bits").count().where(F.col("count") > CELL_ROWS)
           .select("kind", "bits", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks")))
    # Block i of a large cell meets every other block j in the pair (smaller, larger).
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda j: F.least(own, j).cast("long") * F.col("blocks") + F.greatest(own, j)))
    dealt = (cells.join(stored(hot, "large-cells"), ["kind", "bits"], "left")
             .select("fingerprint", "kind", "bits", F.explode(pairs).alias("pair"))
             .select("fingerprint", F.xxhash64("kind", "bits", "pair").alias("cell")))

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 2), np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                rows, held = held, held[:0]
            else:
                rows = np.concatenate((held, np.stack([c.to_numpy() for c in batch.columns], axis=1)))
                cut = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0  # its last cell may go on
                rows, held = rows[:cut], rows[cut:]
            if len(rows) > 1:
                found = np.array(list(linked(rows[:, 0], rows[:, 1].copy().view(np.uint64), distance)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(rows[found[:, i], 1]) for i in (0, 1)], ["a", "b"])

    return dealt.repartition("cell").sortWithinPartitions("cell").select("cell", "fingerprint").mapInArrow(
        near, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per document: doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id reachable over links.

    ``docs`` needs doc_id and text; other columns are ignored.  Null, empty and
    wordless texts have the fingerprint 0, which links like any other.  Repeated
    rows are returned as often as they occur.  Identifiers may be of any type with
    an order; null ones count only where a component has no other.  An empty
    table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(links(prints.select("fingerprint"), distance))
    named = stored(prints.join(roots, F.col("node") == F.col("fingerprint"), "left")
                   .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(named.join(least, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; all columns stay.

    Rows with equal identifiers are told apart by their text, and rows equal in
    both count as copies.
    """
    key, name = F.struct("doc_id", F.xxhash64("text").alias("hash")), free_name(docs, "first_of_group")
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, distance)
    first = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(name))
    # Both steps work on the same key, so the texts are shuffled once.
    return (docs.withColumn(name, key).join(first, name, "left_semi")
            .dropDuplicates([name]).select(*docs.columns))
