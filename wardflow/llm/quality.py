"""Document quality by a factorisation machine over hashed words, structure and metadata.

Besides a weight, every feature has a short vector; the product of two
features' vectors is the weight of their meeting in one text.  The sum over all
pairs is half of (sum of vectors) squared minus the sum of their squares, so a
score takes time in proportion to the features, not to their pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardflow.llm.texts import slices, words

WORD_BUCKETS = 2048
SHARES = (r"[#*$%&|<>]", r"\p{Lu}", r"\p{N}", r"[.,;:!?]", r"\n", r"[\x20\x09-\x0D]")
STEPS = 8  # each share falls into one of these steps
SIZE_STEPS = 24
#: One feature a step: the shares, words a line, letters a word, distinct words; sizes of text and metadata.
STRUCTURE = (len(SHARES) + 3) * STEPS
WIDTH = WORD_BUCKETS + STRUCTURE + 2 * SIZE_STEPS
TRAINING_ROWS = 6000


def _step(values: np.ndarray, edges: tuple[float, ...]) -> np.ndarray:
    return np.searchsorted(np.array(edges), values, side="right")


def features(texts: pa.Array, size: pa.Array) -> np.ndarray:
    """A row per text: hashed word shares on the unit sphere, then ones for structure and metadata.

    ``size`` is the metadata column; null has a step of its own.
    """
    texts, n = pc.fill_null(texts, ""), len(texts)
    found = words(texts)
    buckets = np.array([zlib.crc32(w.lower().encode()) % WORD_BUCKETS for w in found.vocabulary.to_pylist()], np.int64)
    cells = found.rows * WORD_BUCKETS + (buckets[found.codes] if len(buckets) else 0)
    counts = np.sqrt(np.bincount(cells, minlength=n * WORD_BUCKETS).reshape(n, WORD_BUCKETS), dtype=np.float32)
    out = np.zeros((n, WIDTH), np.float32)
    out[:, :WORD_BUCKETS] = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    chars = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    number = np.maximum(found.counts, 1)
    hits = [pc.count_substring_regex(texts, p).to_numpy(zero_copy_only=False) for p in SHARES]
    letters = chars - hits[-1]
    pairs = np.unique(found.rows * np.int64(len(found.vocabulary) + 1) + found.codes) // (len(found.vocabulary) + 1)
    steps = [_step(h / chars, (1e-9, .005, .02, .05, .1, .2, .5)) for h in hits]
    steps += [_step(number / (hits[4] + 1), (2, 5, 10, 20, 40, 80, 160)), _step(letters / number, (2, 3, 4, 5, 7, 9, 12)),
              _step(np.bincount(pairs, minlength=n) / number, (.1, .2, .35, .5, .65, .8, .95))]
    rows = np.arange(n)
    for i, s in enumerate(steps):
        out[rows, WORD_BUCKETS + i * STEPS + s] = 0.5
    at = WORD_BUCKETS + STRUCTURE
    out[rows, at + np.minimum(np.log2(chars).astype(int), SIZE_STEPS - 1)] = 0.5
    given = pc.fill_null(size, -1).to_numpy(zero_copy_only=False)
    out[rows, at + SIZE_STEPS + np.where(given < 0, SIZE_STEPS - 1, np.minimum(
        np.log2(np.maximum(given, 1)).astype(int), SIZE_STEPS - 2))] = 0.5
    return out


@dataclass
class Machine:
    """``weights`` and ``vectors`` per feature, and a constant."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.vectors) ** 2 - (x * x) @ (self.vectors ** 2)
        return self.bias + x @ self.weights + 0.5 * pairs.sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30).astype(np.float64)))


def train(x: np.ndarray, y: np.ndarray, rank: int = 6, rounds: int = 25, rate: float = 0.1, decay: float = 1e-5,
          seed: int = 5) -> Machine:
    """Fit by adaptive gradient steps on the log loss; both labels weigh the same in total.

    With one label only, or none, the scores are constant: near that label, or a half.
    """
    rng = np.random.default_rng(seed)
    model = Machine(0.0, np.zeros(x.shape[1], np.float32), rng.normal(0, 0.05, (x.shape[1], rank)).astype(np.float32))
    share = float(np.mean(y)) if len(y) else 0.5
    if share in (0.0, 1.0) or not len(y):
        return Machine(8 * share - 4 if len(y) else 0.0, model.weights, model.vectors * 0)
    balance = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    seen = [np.full_like(model.weights, 1e-6), np.full_like(model.vectors, 1e-6), 1e-6]
    for _ in range(rounds):
        order = rng.permutation(len(y))
        for at in range(0, len(y), 128):
            rows = order[at:at + 128]
            b = x[rows]
            wrong = ((model.score(b) - y[rows]) * balance[rows] / len(rows)).astype(np.float32)
            summed = b @ model.vectors
            dv = b.T @ (wrong[:, None] * summed) - ((b * b).T @ wrong)[:, None] * model.vectors + decay * model.vectors
            dw, db = b.T @ wrong + decay * model.weights, float(wrong.sum())
            seen = [seen[0] + dw * dw, seen[1] + dv * dv, seen[2] + db * db]
            model.weights -= rate * dw / np.sqrt(seen[0])
            model.vectors -= 0.3 * rate * dv / np.sqrt(seen[1])
            model.bias -= rate * db / seen[2] ** 0.5
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> Machine:
    """Learn from at most ``max_rows`` labelled documents, those with the smallest hash of their id.

    ``labels`` has doc_id and the label column (0 or 1; null rows are skipped).
    The bound keeps the training set within the driver's memory at any corpus
    size; scoring covers every document.
    """
    marked = (labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            x = features(batch.column("text"), batch.column("n_chars"))
            for i, y in enumerate(batch.column("y").to_pylist()):
                at = np.flatnonzero(x[i])
                yield pa.RecordBatch.from_pydict({"y": [y], "at": [at.astype("<u2").tobytes()], "x": [x[i, at].astype("<f4").tobytes()]},
                                                 schema=pa.schema([("y", pa.int32()), ("at", pa.binary()), ("x", pa.binary())]))

    picked = _columns(docs).join(F.broadcast(marked), "doc_id")  # max_rows short rows
    found = picked.select("text", "n_chars", "y").mapInArrow(rows, "y int, at binary, x binary").orderBy("y", "x").collect()
    x = np.zeros((len(found), WIDTH), np.float32)
    for i, r in enumerate(found):
        x[i, np.frombuffer(r["at"], "<u2")] = np.frombuffer(r["x"], "<f4")
    return train(x, np.array([r["y"] for r in found], np.float32))


def _columns(docs: DataFrame) -> DataFrame:
    size = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select("doc_id", F.col("text").cast("string"), size.alias("n_chars"))


def score(docs: DataFrame, model: Machine, column: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` with the model's probability of label 1 for each whole text.

    ``docs`` needs text, and may have n_chars.  Null texts score as empty ones.
    Equal rows have equal scores.  A column with the result's name is replaced.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size: WIDTH rows
    sized = "n_chars" in docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                size = part.column("n_chars").cast(pa.int64()) if sized else pa.nulls(part.num_rows, pa.int64())
                found = shared.value.score(features(part.column("text"), size))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(column, DoubleType())]))
