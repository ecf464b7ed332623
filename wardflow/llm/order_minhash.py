"""Document fingerprints that follow edit distance: order MinHash.

A text's k-mers are numbered by occurrence, so repeats count, and hashed into
bins.  Each bin selects its smallest hashes, puts these k-mers back in text order
and hashes the row of them.  Two texts agree in a bin only if they share the
selected k-mers in the same order, so moved passages lower the likeness as
well as changed ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.texts import slices

K = 8  # bytes of UTF-8
BINS = 64
SELECTED = 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signature(text: str) -> np.ndarray:
    """One 16-bit value a bin; 0 marks a bin without k-mers, so an empty text is all zeros."""
    data, out = text.encode(), np.zeros(BINS, np.uint16)
    if not data:
        return out
    data = data.ljust(K, b"\0")
    kmers = np.ndarray((len(data) - K + 1,), "<u8", data, strides=(1,)).copy()
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    at = np.arange(len(ranked))
    occurrence = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    hashes = _mixed(ranked ^ (occurrence * FACTOR))
    small = np.argsort(hashes)  # the highest bits are the bin
    bins = (hashes[small] >> np.uint64(64 - 6)).astype(np.int64)
    first = np.searchsorted(bins, np.arange(BINS + 1))
    row = first[:-1, None] + np.arange(SELECTED)
    there = row < first[1:, None]
    chosen = small[np.minimum(row, len(small) - 1)]
    place = np.where(there, order[chosen], len(data))  # missing ones come last
    turn = np.argsort(place, axis=1, kind="stable")
    value = np.zeros(BINS, np.uint64)
    for i in range(SELECTED):
        pick = turn[:, i]
        kept = np.where(there[np.arange(BINS), pick], hashes[chosen[np.arange(BINS), pick]], np.uint64(i))
        value = _mixed(value * FACTOR + kept)
    return np.where(there[:, 0], np.maximum(value >> np.uint64(48), 1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of text in common: 1 for equal texts (two empty ones too), 0 without agreement.

    The share of filled bins that agree is the chance that all selected k-mers
    are common; its root is the overlap of the k-mer sets, from which the common
    part of two texts of one length follows.
    """
    filled = (a | b) > 0
    overlap = float((a == b)[filled].mean()) ** (1 / SELECTED) if filled.any() else 1.0
    return 2 * overlap / (1 + overlap)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the first as many characters of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _parts(docs: DataFrame, count: int) -> tuple[Column, Column]:
    """The part of a doc_id, and the part in which it follows the smallest one.

    Parts end at identifiers that occur, so only these documents are needed twice.
    """
    shares = [i / count for i in range(1, count)]
    found = docs.agg(F.max("doc_id").alias("most"), F.percentile_approx("doc_id", shares or [0.5], 10 * count + 1000).alias("ends")).first()
    ends = sorted({*(found["ends"] or [] if shares else []), found["most"]} - {None})
    if not ends:  # no identifiers at all
        return F.lit(0), F.lit(0)
    steps = [1 << i for i in reversed(range(len(ends).bit_length()))]
    padded = F.array(*(F.lit(e).cast("long") for e in ends + [2 ** 63 - 1] * (2 * steps[0] - len(ends))))
    part = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(padded, at + step - 1) < F.col("doc_id"), at + step).otherwise(at))  # ends below the identifier
    part = F.coalesce(part, F.lit(0))
    return part, F.when(F.get(padded, part) == F.col("doc_id"), (part + 1) % max(len(ends), 1))


def compare(docs: DataFrame) -> DataFrame:
    """Fingerprints of each whole text and of its edited text, and how alike they are.

    ``docs`` needs doc_id and text; other columns are ignored.  The next document
    is the one with the next smaller doc_id; after the last comes the first.
    Equal identifiers follow each other by a hash of their text, null ones come
    last.  A null text is empty.  A single document is its own next one.  An
    empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part, also = _parts(rows, count)
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("extra")),
                                     F.when(also.isNotNull(), F.struct(also.alias("part"), F.lit(True).alias("extra")))))
    dealt = (rows.select("doc_id", "text", F.explode(places).alias("place"))
             .repartitionById(count, F.col("place.part"))
             .sortWithinPartitions("place.extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
             .select("doc_id", "text", "place.extra"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names = None, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        for batch in slices(batches):
            found = []
            for doc_id, text, extra in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[3]:
                    break
                own = signature(text)
                if held:
                    changed = edited(held[1], text)
                    other = signature(changed)
                    found.append((held[0], len(held[1]), hashlib.sha256(changed.encode()).hexdigest(), held[2].tobytes().hex(),
                                  other.tobytes().hex(), likeness(held[2], other), likeness(held[2], own)))
                held = (doc_id, text, own, extra)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 7, arrow)], names)

    arrow = pa.schema([("", t) for t in (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())])
    return dealt.mapInArrow(compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")
