"""Log-probabilities of texts under a log-bilinear neural language model.

The next symbol's vector is predicted as a weighted sum of the vectors of the
two symbols before it.  Words that occur a few times are symbols of their own, up to
COMMON of them; rarer ones share a symbol by their ending, and within it a word has
its share of the corpus counts.

Every partition trains on all its texts by noise-contrastive estimation, from the
same start, and the parameters are averaged.  Scores are normalised in three levels:
over classes of groups, the groups of a class and the symbols of a group, so the
cost of a word grows with the cube root of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.texts import Words, slices, stored, words

LEAST = 5  # occurrences that give a word a symbol of its own
ENDINGS = 127
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
BYTES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
END = ENDINGS  # after each text
OWN = END + 1  # the first word with a symbol of its own
START = -1  # before each text; an input only, in the last row
SIZE = 15
#: Most words whose counts and vectors every task knows; the others' counts are joined.
#: With groups and classes, their numbers fit 16 bits, which sort fastest.
COMMON = 62_000
NOISE = 16
BATCH = 8192
#: Bytes of text whose symbols are in memory at a time.
SLICE = 8 << 20
#: Symbols whose vectors are in memory at a time while texts are scored.
ROWS = 1 << 17
#: Scores in memory at a time.
CELLS = 1 << 18


def _digests(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the ending's number of each distinct word.

    The hash is a polynomial in BASE of random numbers for the bytes, taken for
    all words at once from running sums over their joined bytes.
    """
    words = found.vocabulary
    starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:starts[-1] if len(starts) else 0]
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers, inverses = (np.multiply.accumulate(np.full(len(data), b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers)))
    hashes = (sums[starts[1:]] - sums[starts[:-1]]) * inverses[starts[:-1]]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(BASE)
    ending = np.zeros(len(words), np.int64)
    for back in (3, 2, 1):
        at = starts[1:] - back
        ending = ending * 256 + np.where(at >= starts[:-1], data[np.maximum(at, 0)], 0)
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64), ending * 2654435761 % (1 << 32) * ENDINGS >> 32


def _lower(texts: pa.Array) -> Words:
    return words(pc.ascii_lower(pc.fill_null(texts, "")))


@dataclass
class Model:
    """Corpus counts and network; ``hashes`` are sorted, ``symbols`` gives words of their own a number, others -1."""

    tokens: int
    distinct: int
    texts: int
    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    endings: np.ndarray  # words and distinct words that share each ending's symbol
    share: np.ndarray  # of each symbol among all tokens
    parents: np.ndarray  # of each symbol its group, then of each group its class, then -1 for each class
    inputs: np.ndarray
    mix: np.ndarray
    outputs: np.ndarray  # of all symbols, groups and classes, each with a bias at the end

    def codes(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per distinct word: its hash, its count (-1 if not common) and its symbol."""
        hashes, endings = _digests(found)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        counts = np.where(known, self.counts[at], -1) if len(self.hashes) else np.full(len(hashes), -1)
        own = np.where(known, self.symbols[at], -1) if len(self.hashes) else counts
        return hashes, counts, np.where(own >= 0, own, endings)

    def predicted(self, before: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Vectors of the next symbol, with a 1 at the end for the bias, and those of the two before, which give them."""
        known = [self.inputs.take(before[:, i], axis=0, mode="wrap") for i in (0, 1)]
        guess = np.ones((len(before), SIZE + 1), np.float32)
        np.add(known[0] * self.mix[0], known[1] * self.mix[1], out=guess[:, :SIZE])
        return guess, known

    def log_probability(self, before: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Natural logarithms: the sum of those of the symbol's class, its group in the class and itself in the group."""
        order = np.argsort(self.parents, kind="stable")
        first = np.searchsorted(self.parents[order], np.arange(-1, len(self.parents) + 1))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - first[self.parents[order] + 1]
        out = np.zeros(len(symbol), np.float32)
        for at in range(0, len(symbol), ROWS):
            self._descend(before[at:at + ROWS], symbol[at:at + ROWS], order, first, place, out[at:at + ROWS])
        return out

    def _descend(self, before: np.ndarray, node: np.ndarray, order: np.ndarray, first: np.ndarray, place: np.ndarray, out: np.ndarray) -> None:
        """Add the log-probabilities of all levels to ``out``; the children of a node follow each other in ``order``."""
        guess = self.predicted(before)[0]
        while len(node) and node[0] >= 0:
            parent = self.parents[node]
            rows = np.argsort(parent.astype(np.uint16) if len(self.parents) <= 1 << 16 else parent, kind="stable")
            vectors, pick = guess.take(rows, axis=0), place[node[rows]]
            cuts = np.flatnonzero(np.append(True, np.diff(parent[rows]) > 0))
            found = np.empty(len(rows), np.float32)
            for start, stop, of in zip(cuts, np.append(cuts[1:], len(rows)), parent[rows[cuts]]):
                among = order[first[of + 1]:first[of + 2]]
                found[start:stop] = self._among(vectors[start:stop], pick[start:stop], among)
            out[rows] += found
            node = parent

    def _among(self, guess: np.ndarray, pick: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Log-probabilities of the picked ones of some outputs, if no others are possible."""
        vectors, out = self.outputs[outputs].T, np.zeros(len(pick), np.float32)
        step = max(CELLS // len(outputs), 1)
        for at in range(0, len(pick) if len(outputs) > 1 else 0, step):
            scores = guess[at:at + step] @ vectors
            own = scores[np.arange(len(scores)), pick[at:at + step]]
            highest = scores.max()  # one for all rows, which lie close together
            if highest - scores.min() > 60:
                highest = scores.max(axis=1, keepdims=True)
            scores -= highest
            out[at:at + step] = own - np.squeeze(highest) - np.log(np.exp(scores, out=scores).sum(axis=1))
        return out


def sequence(found: Words, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts in a row, an end after each, and the two symbols before each."""
    ends = found.starts[1:] + np.arange(len(found.starts) - 1)
    row = np.full(len(found.codes) + len(ends), END, np.int64)
    inside = np.ones(len(row), bool)
    inside[ends] = False
    row[inside] = symbols[found.codes]
    first = np.concatenate(([0], ends[:-1] + 1))
    before = np.full((len(row), 2), START, np.int64)
    before[1:, 0], before[2:, 1] = row[:-1], row[:-2]
    before[first] = START
    before[np.minimum(first + 1, ends), 1] = START
    return row, before


def _parents(share: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Groups of symbols and classes of groups: each level takes like endings together, with like shares of the tokens."""
    width = int(np.ceil(np.cbrt(len(share))))
    order = np.lexsort((-share, endings))
    place = np.empty(len(share), np.int64)
    place[order] = np.minimum((np.cumsum(share[order]) - share[order]) * width**2, width**2 - 1)
    groups, group = np.unique(place, return_inverse=True)
    classes, kind = np.unique(groups // width, return_inverse=True)
    return np.concatenate([len(share) + group, len(share) + len(groups) + kind, np.full(len(classes), -1)])


def _shares(share: np.ndarray, parents: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Per level, symbols first: where its outputs start, and each one's share of the tokens."""
    levels = [(0, share)]
    while parents[start := levels[-1][0]] >= 0:
        next_start = start + len(levels[-1][1])
        levels.append((next_start, np.bincount(parents[start:next_start] - next_start, levels[-1][1])))
    return levels


def _add(value: np.ndarray, total: np.ndarray, index: np.ndarray, steps: np.ndarray, rate: float) -> None:
    """Add up the steps of equal rows and take them, each by its size so far."""
    index = index.astype(np.uint16) if len(value) <= 1 << 16 else index
    order = np.argsort(index, kind="stable")
    index = index.take(order)
    starts = np.flatnonzero(np.append(True, index[1:] != index[:-1]))
    rows, summed = index[starts], np.add.reduceat(steps.take(order, axis=0), starts, axis=0)
    sizes = total.take(rows, axis=0) + summed * summed
    total[rows] = sizes
    value[rows] += rate * summed / np.sqrt(sizes)


def learn(model: Model, row: np.ndarray, before: np.ndarray, seen: list[np.ndarray], rng: np.random.Generator,
          rate: float = 0.05) -> None:
    """Noise-contrastive steps: tell each symbol, group and class from NOISE ones drawn by their share."""
    levels = [(start, share, np.cumsum(share), np.log(NOISE * share).astype(np.float32)) for start, share in _shares(model.share, model.parents)]
    order = rng.permutation(len(row))
    for at in range(0, len(row), BATCH):
        pick = order[at:at + BATCH]
        context, node = before.take(pick, axis=0), row.take(pick)
        (guess, known), toward = model.predicted(context), np.zeros((len(pick), SIZE + 1), np.float32)
        index, moves = [], []
        for start, share, draw, noise_log in levels:
            noise = np.minimum(np.searchsorted(draw, rng.random(NOISE) * draw[-1]), len(share) - 1)
            targets, others = model.outputs.take(node, axis=0), model.outputs[start + noise]
            real = np.einsum("ij,ij->i", guess, targets) - noise_log[node - start]
            false = guess @ others.T - noise_log[noise]
            up = 1 / (1 + np.exp(np.minimum(real, 30))) / len(pick)
            np.exp(np.minimum(np.negative(false, out=false), 30, out=false), out=false)
            false += 1
            down = np.divide(np.float32(-1 / len(pick)), false, out=false)
            toward += up[:, None] * targets + down @ others
            index += [node, start + noise]
            moves += [up[:, None] * guess, down.T @ guess]
            node = model.parents[node]
        _add(model.outputs, seen[2], np.concatenate(index), np.concatenate(moves), rate)
        toward = toward[:, :SIZE]
        mixed = np.stack([np.einsum("ij,ij->j", toward, k) for k in known])
        _add(model.inputs, seen[0], context.T.ravel() % len(model.inputs), np.concatenate([toward * model.mix[0], toward * model.mix[1]]), rate)
        _add(model.mix, seen[1], np.arange(2), mixed, rate)


def count_words(docs: DataFrame) -> DataFrame:
    """hash, ending and count of every distinct word of the texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _lower(batch.column("text"))
            hashes, endings = _digests(found)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(endings), pa.array(np.bincount(
                found.codes, minlength=len(hashes)).astype(np.int64))], ["hash", "ending", "count"])

    return (docs.select("text").mapInArrow(counted, "hash long, ending long, count long")
            .groupBy("hash").agg(F.first("ending").alias("ending"), F.sum("count").alias("count")))


def _commonest(counts: DataFrame) -> DataFrame:
    """At most COMMON words, cut where a step of counts ends, so that no task sends more than its share."""
    step = F.floor(F.log2("count") * 32)
    least, total = None, 0
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # a few hundred steps
        total += r["count"]
        if total > COMMON:
            break
        least = r["step"]
    return counts.where(step >= least if least is not None else F.lit(False))


def fit(docs: DataFrame, counts: DataFrame, seed: int = 3) -> Model:
    """Train on every text of ``docs``; ``counts`` has its words.

    What reaches the driver has a fixed size: COMMON counts, a sum an ending and
    the averaged parameters.  Each vector is averaged over the partitions that changed it.
    """
    texts = docs.count()
    total = counts.agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct")).first()
    common = _commonest(counts).toArrow().to_pandas().sort_values(["count", "hash"], ascending=[False, True])
    common["symbol"] = np.where(common["count"] >= LEAST, OWN + np.arange(len(common)), -1)
    endings = np.zeros((ENDINGS, 2))
    for r in counts.groupBy("ending").agg(F.sum("count").alias("count"), F.count("*").alias("distinct")).collect():
        endings[r["ending"]] = r["count"], r["distinct"]
    own = common[common["symbol"] >= 0]
    np.subtract.at(endings, own["ending"].to_numpy(np.int64), np.stack([own["count"], np.ones(len(own))], axis=1))
    share = np.full(OWN + len(own), 0.5)
    share[OWN:] += own["count"].to_numpy()
    share[:ENDINGS] += endings[:, 0]
    share[END] += texts
    share /= share.sum()
    parents = _parents(share, np.concatenate([np.arange(OWN), own["ending"]]))
    bias = np.log(np.concatenate([shares for _, shares in _shares(share, parents)])).astype(np.float32)
    common = common.sort_values("hash")
    rng = np.random.default_rng(seed)
    start = Model(int(total["tokens"] or 0) + texts, total["distinct"] + (texts > 0), texts, *(common[c].to_numpy(np.int64) for c in ("hash", "count", "symbol")),
                  endings, share, parents, rng.normal(0, 0.1, (len(share) + 1, SIZE)).astype(np.float32),
                  np.array([[0.7] * SIZE, [0.3] * SIZE], np.float32), np.column_stack([np.zeros((len(bias), SIZE), np.float32), bias]))
    shared = docs.sparkSession.sparkContext.broadcast(start)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        model = replace(shared.value, **{k: getattr(shared.value, k).copy() for k in ("inputs", "mix", "outputs")})
        draw = np.random.default_rng([seed, part])
        tables = (model.inputs, model.mix, model.outputs)
        seen = [np.full(v.shape, 1e-8, np.float32) for v in tables]
        for batch in slices(batches, limit=SLICE):
            found = _lower(batch.column("text"))
            row, before = sequence(found, model.codes(found)[2])
            learn(model, row, before, seen, draw)
        for i, (value, total) in enumerate(zip(tables, seen)):
            weight = np.sqrt(total.sum(axis=1))
            rows = np.flatnonzero(total.max(axis=1) > 1.1e-8)
            for at in range(0, len(rows), 8192):
                some = rows[at:at + 8192]
                sums = np.zeros((len(some), SIZE + 1), np.float32)
                sums[:, :value.shape[1]] = value[some] * weight[some, None]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), i, np.int32)), pa.array(some.astype(np.int32)), pa.array(weight[some]), *map(pa.array, sums.T)], names)

    values = [f"v{i}" for i in range(SIZE + 1)]
    names = ["table", "row", "weight", *values]
    averaged = (docs.select("text").mapInArrow(trained, "table int, row int, weight float, " + ", ".join(f"{v} float" for v in values))
                .groupBy("table", "row").agg(*((F.sum(v) / F.sum("weight")).cast("float").alias(v) for v in values)).toArrow())
    kinds, places = averaged["table"].to_numpy(), averaged["row"].to_numpy()
    found = np.stack([averaged[v].to_numpy() for v in values], axis=1)
    for i, table in enumerate((start.inputs, start.mix, start.outputs)):
        table[places[kinds == i]] = found[kinds == i][:, :table.shape[1]]
    return start


def score(docs: DataFrame, training: str) -> DataFrame:
    """Per document: tokens, known tokens, and log10 probabilities by word counts and by the model.

    ``docs`` needs doc_id and text; ``training`` is an SQL condition that picks
    the documents to learn from.  A-Z count as a-z.  A null or empty text is its
    end alone.  Words that the training texts lack share half a count.  Repeated
    rows are scored as often as they occur.  Without training texts all symbols
    are equally likely.
    """
    learnt = docs.where(training).select(F.col("text").cast("string"))
    counts = stored(count_words(learnt), "word-counts")
    model = fit(learnt, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, n = shared.value, TaskContext.get().partitionId(), 0
        within = np.log10(known.endings[:, 0] + 0.5 * (known.endings[:, 1] + 1))
        for batch in slices(batches, limit=SLICE):
            found = _lower(batch.column("text"))
            hashes, count, symbol = known.codes(found)
            row, before = sequence(found, symbol)
            ends = found.starts[1:] + np.arange(batch.num_rows)
            network = np.add.reduceat(known.log_probability(before, row).astype(float), np.concatenate(([0], ends[:-1] + 1))) / np.log(10)
            shares = symbol < ENDINGS
            logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0)

            def total(values: np.ndarray) -> np.ndarray:
                sums = np.concatenate(([0], np.cumsum(values[found.codes])))
                return sums[found.starts[1:]] - sums[found.starts[:-1]]

            rare = (count < 0)[found.codes]
            cuts = np.concatenate(([0], np.cumsum(rare)))[found.starts].astype(np.int32)
            tail = np.where(shares, logs - within[np.minimum(symbol, ENDINGS - 1)], 0) if len(logs) else logs
            yield pa.RecordBatch.from_arrays(
                [pa.array((np.int64(part) << 40) + n + np.arange(batch.num_rows)), batch.column("doc_id"), pa.array(found.counts + 1),
                 pa.array(total((count > 0).astype(np.int64))), pa.array(total(logs)), pa.array(network + total(tail)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[found.codes[rare]]))],
                ["row", "doc_id", "n_tokens", "common", "logs", "network", "rare"])
            n += batch.num_rows

    fields = "row long, doc_id long, n_tokens long, common long, logs double, network double, rare array<long>"
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, fields), "scored")
    # Words beyond the common ones: their counts come by a join, and their sums go back to the rows.
    found = (rows.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "count"), "hash")
             .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 0.5)).alias("found_logs")))
    known, logs = F.coalesce("found", F.lit(0)), F.coalesce("found_logs", F.lit(0.0))
    unseen = (F.size("rare") - known) * F.log10(F.lit(0.5))
    end = float(np.log10(model.texts + 0.5))
    every = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return rows.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + known + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + logs + unseen + end - F.col("n_tokens") * every).alias("base_score"),
        (F.col("network") + logs + unseen).alias("score"))
