"""Toxic documents by compression distance.

Two zstandard dictionaries are built from labelled text: one of the windows
that toxic documents use far more often than others, one of the commonest
windows of ordinary documents.  A window that the toxic dictionary compresses
much better than the ordinary one counts as a hit; thresholds for a window and
for a document are calibrated on labelled documents that built neither.

A window is a word or a phrase of up to three words, so threats and insults made
of ordinary words count too.  It is written several times: zstandard stores very short inputs
as they are, and the repeats cost next to nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardflow.llm.texts import Words, slices, stored, words

REPEATS = 4
EDGES = re.compile(r"^\W+|\W+$")
#: Most windows in a dictionary, and most documents that calibrate the thresholds.
DICTIONARY_WINDOWS = 4000
CALIBRATION_ROWS = 4000
#: Most labelled documents to learn from: their identifiers go to every task.
TRAINING_ROWS = 20000
#: Least evidence (log likelihood ratio) that a window belongs to toxic text.
EVIDENCE = 10.0
GAINS = range(2, 9)
PHRASES = (2, 3)  # words
KEPT = 300_000


def window(word: str) -> bytes:
    return b" " + b" ".join([word.encode()] * REPEATS) + b" "


def plain(word: str) -> str:
    """Lower case, without signs at either end."""
    return EDGES.sub("", word.lower())


class Distance:
    """Bytes that the toxic dictionary saves on a window, against the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        options = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=18, hash_log=17, search_log=8, min_match=3, target_length=256,
            strategy=zstandard.STRATEGY_BTULTRA2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_checksum=False, write_content_size=False, write_dict_id=False)
        self.toxic, self.ordinary = (self._compressor(d, options) for d in (toxic, ordinary))
        self.known: dict[str, int] = {}

    @staticmethod
    def _compressor(content: bytes, options: zstandard.ZstdCompressionParameters) -> zstandard.ZstdCompressor:
        # The last bytes of a dictionary are never referred to, so they hold no window.
        trained = zstandard.ZstdCompressionDict(content + bytes(32), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(compression_params=options)
        return zstandard.ZstdCompressor(dict_data=trained, compression_params=options)

    def gain(self, word: str) -> int:
        """The same for every spelling with the same plain form."""
        if (found := self.known.get(word)) is None:
            text = window(plain(word))
            found = len(self.ordinary.compress(text)) - len(self.toxic.compress(text)) if len(text) > REPEATS + 1 else 0
            if len(self.known) >= KEPT:
                self.known.clear()
            self.known[word] = found
        return found


@lru_cache(maxsize=1)
def distance(toxic: bytes, ordinary: bytes) -> Distance:
    """One a Python worker."""
    return Distance(toxic, ordinary)


def phrases(found: Words, plains: pa.Array, length: int, usable: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Where each phrase of ``length`` usable words of one text starts, and the phrase."""
    codes, rows, n = found.codes, found.rows, max(len(found.codes) - length + 1, 0)
    good = rows[:n] == rows[length - 1:length - 1 + n]
    for i in range(length):
        good &= usable[codes[i:i + n]]
    at = np.flatnonzero(good)
    return at, pc.binary_join_element_wise(*(plains.take(pa.array(codes[at + i])) for i in range(length)), " ")


def hits(texts: pa.Array, toxic: bytes, ordinary: bytes, parts: frozenset[str] = frozenset()) -> np.ndarray:
    """Per text: its words, then the windows that gain at least 2, 3, ... 8 bytes."""
    found = words(texts)
    gain = distance(toxic, ordinary).gain
    gains = np.array([gain(w) for w in found.vocabulary.to_pylist()], np.int64)[found.codes] if len(found.codes) else found.codes
    marks = [(gains >= g).astype(np.int64) for g in GAINS]
    if parts and len(found.codes):  # a phrase with a word that no toxic phrase has is no hit
        plains = pa.array([plain(w) for w in found.vocabulary.to_pylist()], pa.string())
        usable = np.array([w in parts for w in plains.to_pylist()])
        for length in PHRASES:
            at, texts_at = phrases(found, plains, length, usable)
            coded = texts_at.dictionary_encode()
            more = np.array([gain(w) for w in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
            for mark, g in zip(marks, GAINS):
                mark[at] += more >= g
    total = [np.concatenate(([0], np.cumsum(m))) for m in marks]
    return np.stack([found.counts, *(t[found.starts[1:]] - t[found.starts[:-1]] for t in total)], axis=1)


@dataclass
class Model:
    """The dictionaries, the least gain of a hit, and the weights of constant, hits and length."""

    toxic: bytes
    ordinary: bytes
    least: int
    weights: np.ndarray
    parts: frozenset[str]  # the words of toxic phrases

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(counts, self.least) @ self.weights, -30, 30)))


def _inputs(counts: np.ndarray, least: int) -> np.ndarray:
    found = counts[:, 1 + GAINS.index(least)]
    return np.stack([np.ones(len(counts)), np.log1p(found), np.log1p(counts[:, 0]) / 10, np.minimum(found, 1)], axis=1)


def calibrate(counts: np.ndarray, y: np.ndarray) -> tuple[int, np.ndarray]:
    """The least gain of a hit, and weights, with the smallest log loss; a small penalty keeps weights finite."""
    best = (np.inf, GAINS[0], np.array([-3.0, 0, 0, 0]))
    for least in GAINS:
        x, w = _inputs(counts, least), np.zeros(4)
        for _ in range(50 if len(y) else 0):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(4), x.T @ (y - p) - 0.05 * w)
            w = w + np.clip(step, -3, 3)
        p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
        loss = float(-np.sum(np.where(y == 1, np.log(p), np.log(1 - p))))
        if len(y) and loss < best[0]:
            best = (loss, least, w)
    return best[1], best[2]


def _dictionary(found: DataFrame, order: str) -> bytes:
    """The windows with the most evidence, the strongest last: near content is cheapest to refer to."""
    picked = found.orderBy(F.desc(order), "word").limit(DICTIONARY_WINDOWS).select("word").collect()
    return b" ".join(window(r["word"]) for r in reversed(picked))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAINING_ROWS) -> Model:
    """Build the dictionaries from three quarters of the labelled documents, and calibrate on the rest.

    ``labels`` has doc_id and the label column (0 or 1; null rows are skipped).
    At most ``max_rows`` labelled documents count, those with the smallest hash of
    their id, so the corpus itself is not shuffled; scoring covers every document.
    A dictionary has at most DICTIONARY_WINDOWS windows.  Without
    toxic labels every score is low.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = stored(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(marked), "doc_id")
                  .select("text", "y", F.xxhash64("doc_id").alias("hash")), "labelled")
    building = F.pmod("hash", F.lit(4)) != 0

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, y = words(batch.column("text")), batch.column("y").to_numpy()
            plains = pa.array([plain(w) for w in found.vocabulary.to_pylist()], pa.string()).dictionary_encode()
            n = len(plains.dictionary) + 1
            pairs = np.unique(found.rows * np.int64(n) + plains.indices.to_numpy()[found.codes])
            toxic = np.bincount(pairs % n, y[pairs // n], minlength=n)[:-1].astype(np.int64)
            every = np.bincount(pairs % n, minlength=n)[:-1]
            yield pa.RecordBatch.from_arrays([plains.dictionary, pa.array(toxic), pa.array(every - toxic)], ["word", "toxic", "ordinary"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            pairs = np.unique(found.codes[:-1] * np.int64(len(found.vocabulary) + 1) + found.codes[1:])
            word, following = np.divmod(pairs, len(found.vocabulary) + 1)
            plains = pa.array([plain(w) for w in found.vocabulary.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([plains.take(pa.array(word)), plains.take(pa.array(following))], ["word", "following"])

    total = rows.where(building).agg(F.sum("y").alias("toxic"), F.count("*").alias("n")).first()
    share = max(total["toxic"] or 0, 1) / max(total["n"], 1)
    counted = stored(rows.where(building).select("text", "y").mapInArrow(windows, "word string, toxic long, ordinary long")
                     .where("word != ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "windows")
    # Copies of one toxic text are one piece of evidence: a window counts once for each word that follows it.
    apart = (rows.where(building & (F.col("y") == 1)).select("text").mapInArrow(contexts, "word string, following string")
             .distinct().groupBy("word").agg(F.count("*").alias("contexts")))
    evidence = F.least("toxic", "contexts") * F.log(F.col("toxic") / (F.col("toxic") + F.col("ordinary")) / share)
    suspect = counted.where("toxic > 2 * ordinary").join(apart, "word").withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE)

    def phrased(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            found, y = words(batch.column("text")), batch.column("y")
            plains = pa.array([plain(w) for w in found.vocabulary.to_pylist()], pa.string())
            usable = np.array([w != "" for w in plains.to_pylist()], bool)
            for length in PHRASES:
                at, texts = phrases(found, plains, length, usable)
                after = plains.take(pa.array(found.codes[np.minimum(at + length, len(found.codes) - 1)]))
                rows = pa.array(found.rows[at])
                yield pa.RecordBatch.from_arrays([texts, after, batch.column("hash").take(rows), y.take(rows)], ["word", "following", "hash", "y"])

    every = rows.where(building).select("text", "y", "hash").mapInArrow(phrased, "word string, following string, hash long, y int")
    often = stored(every.where("y = 1").groupBy("word").agg(
        F.countDistinct("hash").alias("toxic"), F.countDistinct("following").alias("contexts")).where("toxic > 2 and contexts > 2"), "phrases")
    others = every.where("y = 0").join(often.select("word"), "word").groupBy("word").agg(F.countDistinct("hash").alias("ordinary"))
    # A phrase around a word that is toxic by itself says nothing new.
    known = suspect.select(F.col("word").alias("single"))
    fresh = (often.select("word", F.explode(F.split("word", " ")).alias("single")).join(known, "single").select("word").distinct())
    joined = (often.join(fresh, "word", "left_anti").join(others, "word", "left").fillna(0, ["ordinary"]).where("toxic > 2 * ordinary")
              .withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE))
    found = stored(suspect.select("word", "evidence").unionByName(joined.select("word", "evidence")), "suspects")
    toxic = _dictionary(found, "evidence")
    picked = found.where("word like '% %'").orderBy(F.desc("evidence"), "word").limit(DICTIONARY_WINDOWS).collect()
    parts = frozenset(w for r in picked for w in r["word"].split(" "))
    ordinary = _dictionary(counted.where("ordinary > toxic"), "ordinary")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = hits(batch.column("text"), toxic, ordinary, parts)
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(found.tolist(), pa.list_(pa.int64()))], ["y", "counts"])

    held = rows.where(~building).orderBy("hash").limit(CALIBRATION_ROWS).select("text", "y")
    found = held.mapInArrow(measured, "y int, counts array<long>").collect()
    counts = np.array([r["counts"] for r in found], np.int64).reshape(-1, 1 + len(GAINS))
    return Model(toxic, ordinary, *calibrate(counts, np.array([r["y"] for r in found])), parts)


def score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` with the probability that each whole text is toxic.

    ``docs`` needs text.  Null and empty texts have no windows and score low.
    Equal texts have equal scores.  A column with the result's name is replaced.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of bounded size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            found = known.score(hits(batch.column("text"), known.toxic, known.ordinary, known.parts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(column, DoubleType())]))
