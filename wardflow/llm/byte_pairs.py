"""Byte-pair encoding by speculation: guess tokens quickly, check the guess, merge only where it fails.

The guess for a word is the longest token at each place, left to right.  It is
right exactly if no merge would have crossed any boundary between two of its
tokens, which is checked for all boundaries of many words at once.  Words
that fail are encoded by merging pairs in the order of the merge list.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.encoding import Encoder, byte_letters, gather
from wardflow.llm.texts import binaries, slices

NEVER = np.int64(1) << 40
#: Letters of a word from which its merges wait in a queue instead of being looked for in rounds.
LONG = 200
#: Bytes of text, or of ids, handled at a time; the checks hold some hundred bytes for each new word.
PORTION = 2 << 20


class SpeculativeEncoder(Encoder):
    """Encodes words from the vocabulary and merge list alone."""

    def __init__(self, path: str):
        with open(path) as file:
            config = json.load(file)
        vocabulary = config["model"]["vocab"]
        if any(config["model"][k] for k in ("end_of_word_suffix", "continuing_subword_prefix", "ignore_merges", "dropout")):
            raise ValueError(f"{path} marks word ends or doesn't merge in order")
        self.letter_ids = {c: vocabulary[c] for c in byte_letters().values()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in config["model"]["merges"]]
        left, right, made = (np.array([vocabulary[t] for t in part], np.int64) for part in (
            [a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        size = max(vocabulary.values()) + 1
        # What each token was merged from, and when; single bytes are there from the start.
        self.first, self.second, self.rank = np.arange(size), np.arange(size), np.full(size, -1)
        self.first[made], self.second[made], self.rank[made] = left, right, np.arange(len(made))
        order = np.argsort(left << 32 | right)
        self.pairs, self.pair_ranks, self.made = (left << 32 | right)[order], order, made
        self.merge_rank = {(a, b): r for r, (a, b) in enumerate(zip(left.tolist(), right.tolist()))}
        # A token that its own letters don't merge into can't be part of a right guess.
        self.sound = np.ones(size, bool)
        whole = self.apart(left, right, np.arange(len(made)))
        for a, b, token, right_order in zip(left.tolist(), right.tolist(), made.tolist(), whole.tolist()):
            self.sound[token] = right_order and self.sound[a] and self.sound[b]
        self.automaton = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            self.automaton.add_word(token, number)
        self.automaton.make_automaton()
        super().__init__(path)

    def apart(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether each two tokens stay two when their letters are merged together.

        Takes the merges of both tokens back, latest first, and looks at each step
        whether the two parts at the boundary would have merged before the step.
        Equal merges go from left to right, so a merge right of the boundary comes
        after one across it.  ``limit`` is the merge by which the boundary may go.
        """
        found = np.ones(len(left), bool)
        rows, limit = np.arange(len(left)), np.full(len(left), NEVER) if limit is None else limit
        while len(rows):
            crossed = self._ranks(left, right) < limit
            found[rows[crossed]] = False
            last, right_last = self.rank[left], self.rank[right]
            from_left = last > right_last
            limit = np.where(from_left, last, right_last + 1)
            go_on = ~crossed & (np.maximum(last, right_last) >= 0)
            left, right = np.where(from_left, self.second[left], left), np.where(from_left, right, self.first[right])
            left, right, limit, rows = left[go_on], right[go_on], limit[go_on], rows[go_on]
        return found

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each two neighbours merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NEVER)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and how many each has, by exact merging.

        In each round every word merges the pair that comes first in the merge list,
        from left to right; pairs that arise from a merge always come later in it.
        """
        letters = np.zeros(1 + max(map(ord, self.letter_ids)), np.int64)
        letters[list(map(ord, self.letter_ids))] = list(self.letter_ids.values())
        ids = letters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done = []
        while len(ids):
            rank = np.append(np.where(word[1:] == word[:-1], self._ranks(ids[:-1], ids[1:]), NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            done.append((word[least == NEVER], ids[least == NEVER]))
            hits = np.flatnonzero((rank == least) & (least < NEVER))
            # Of hits next to each other, which share a token, every second one merges.
            run = np.flatnonzero(np.append(True, np.diff(hits) > 1)[:len(hits)])
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) % 2 == 0]
            ids[hits] = self.made[rank[hits]]
            keep = least < NEVER
            keep[hits + 1] = False
            ids, word = ids[keep], word[keep]
        word, ids = (np.concatenate(part) for part in zip(*done, (np.zeros(0, np.int64), ids)))
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(words))

    def merged_long(self, word: str) -> list[int]:
        """The ids of one very long word, whose merges wait in a queue."""
        ids = [self.letter_ids[c] for c in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = self.merge_rank
        queue = [(rank[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in rank]
        heapq.heapify(queue)
        while queue:
            at, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = int(self.made[at]), -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
                if (new := (ids[i], ids[after[j]])) in rank:
                    heapq.heappush(queue, (rank[new], i, new))
            if before[i] >= 0 and (new := (ids[before[i]], ids[i])) in rank:
                heapq.heappush(queue, (rank[new], before[i], new))
        return [t for t in ids if t >= 0]

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each has."""
        spelled = self.spelled(words)
        lines = spelled.split("\n")
        ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)) + 1)
        guess = np.fromiter(self.automaton.iter_long(spelled), np.dtype("i8,i8"))
        at, ids = guess["f0"], guess["f1"]
        word = np.searchsorted(ends, at, side="right")
        same = np.flatnonzero(word[1:] == word[:-1])
        pairs, place = np.unique(ids[same] << 32 | ids[same + 1], return_inverse=True)
        wrong = np.zeros(len(words), bool)
        wrong[word[same[~self.apart(pairs >> 32, pairs & 0xFFFFFFFF)[place]]]] = True
        wrong[word[~self.sound[ids]]] = True
        counts = np.bincount(word, minlength=len(words))
        if wrong.any():
            again = np.flatnonzero(wrong)
            long = [i for i in again if len(lines[i]) > LONG]
            again = np.array([i for i in again if len(lines[i]) <= LONG] + long, np.int64)
            starts = np.concatenate(([0], np.cumsum(counts)))
            found, sizes = self.merged([lines[i] for i in again[:len(again) - len(long)]])
            rest = [self.merged_long(lines[i]) for i in long]
            ids = np.concatenate([ids, found, *(np.array(r, np.int64) for r in rest)])
            sizes = np.concatenate([sizes, np.array(list(map(len, rest)), np.int64)])
            begin = starts[:-1].copy()
            begin[again], counts[again] = starts[-1] + np.cumsum(sizes) - sizes, sizes
            cuts = np.cumsum(counts) - counts
            ids = ids[np.repeat(begin - cuts, counts) + np.arange(counts.sum())]
        return ids.astype(np.uint32), counts


class Decoder:
    """Turns ids back into bytes; holds nothing but the bytes of each token."""

    def __init__(self, path: str):
        with open(path) as file:
            config = json.load(file)
        vocabulary, added = config["model"]["vocab"], config["added_tokens"]
        bytes_of = {c: b for b, c in byte_letters().items()}
        spelled = [b""] * (max([*vocabulary.values(), *(t["id"] for t in added)]) + 1)
        for token, number in vocabulary.items():
            spelled[number] = bytes(map(bytes_of.__getitem__, token))
        for token in added:
            spelled[token["id"]] = token["content"].encode()
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_starts = np.concatenate(([0], np.cumsum([len(s) for s in spelled])))

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in a row and where each starts, from their ids."""
        data, cuts = gather(self.token_bytes, self.token_starts, ids)
        return data, cuts[starts]


@lru_cache(maxsize=1)
def speculative_encoder(path: str) -> SpeculativeEncoder:
    """One encoder a Python worker."""
    return SpeculativeEncoder(path)


@lru_cache(maxsize=1)
def decoder(path: str) -> Decoder:
    """One decoder a Python worker."""
    return Decoder(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ``ids`` (little-endian 32-bit integers) of every text.

    ``docs`` needs doc_id and text; other columns are ignored.  Null and empty
    texts have no ids, special tokens' strings have the special ids.  Repeated
    rows stay; null identifiers are kept; an empty table gives an empty result.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=PORTION):
            ids, starts = speculative_encoder(tokenizer).encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), binaries(ids.astype("<u4"), starts)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (as ``encode`` gives it) with ``text``, read back from the ids; bytes that are no UTF-8 become U+FFFD."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", PORTION):
            column = batch.column("ids")
            ids = np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), "<u4")
            starts = np.concatenate(([0], np.cumsum([len(x or b"") // 4 for x in column.to_pylist()]))).astype(np.int64)
            data, cuts = decoder(tokenizer).decode(ids, starts)
            texts = [data[a:b].tobytes().decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")
