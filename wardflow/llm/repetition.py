"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Rolling hashes over word codes mark, for several n-gram lengths, every window
that occurs twice or more in its text.  Windows overlap, so characters are
counted once: a word is covered if any marked window holds it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from wardflow.llm.texts import Words, slices, words

#: Largest share of a text's word characters inside n-grams that repeat, by n-gram length.
COVERAGE = {3: 0.60, 5: 0.30, 10: 0.25}
LINE_COVERAGE = 0.30
MIN_WORDS = 10
SYMBOLS = r"[#*$%&|<>]"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near ones differ in all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def covered(found: Words, length: int) -> np.ndarray:
    """Per word: whether it lies in a window of ``length`` words that its text holds twice or more."""
    codes, n = found.codes.astype(np.uint64), len(found.codes)
    inside = np.zeros(n + 1, np.int64)
    if n >= length:
        with np.errstate(over="ignore"):
            key = _mixed(found.rows[:n - length + 1].astype(np.uint64) + FACTOR)
            for i in range(length):
                key = _mixed(key * FACTOR + codes[i:n - length + 1 + i] + np.uint64(1))
        starts = np.flatnonzero(found.rows[:n - length + 1] == found.rows[length - 1:])
        marked = starts[_again(key[starts])[0]]
        inside[marked] += 1  # each window starts at one place
        inside[marked + length] -= 1
    return np.cumsum(inside[:-1]) > 0


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[starts[1:]] - total[starts[:-1]]


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line of it, and their characters other than white space."""
    lists = pc.split_pattern(texts, "\n")
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    bare = pc.utf8_length(pc.replace_substring_regex(coded.dictionary, r"[\x20\x09-\x0D]+", ""))
    chars = bare.to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    _, later = _again(row * np.int64(len(coded.dictionary) + 1) + coded.indices.to_numpy())
    later &= chars > 0
    return _sums(later, starts), _sums(np.where(later, chars, 0), starts)


def measures(texts: pa.Array, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts over whole texts: words, their characters, symbols, repeated lines, and coverage by n-gram length."""
    texts = pc.fill_null(texts, "")
    found = words(texts)
    chars = pc.utf8_length(found.vocabulary).to_numpy(zero_copy_only=False)[found.codes]
    lines, line_chars = repeated_lines(texts)
    out = {"n_words": found.counts, "word_chars": _sums(chars, found.starts),
           "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False),
           "n_dup_lines": lines, "dup_line_chars": line_chars}
    for n in {5, *lengths}:
        inside = covered(found, n)
        out[f"dup_chars_{n}"] = _sums(np.where(inside, chars, 0), found.starts)
        if n == 5:
            out["n_repeat_words"] = _sums(inside, found.starts)
    return {k: v.astype(np.int64) for k, v in out.items()}


def judge(docs: DataFrame, coverage: Mapping[int, float] = COVERAGE, line_coverage: float = LINE_COVERAGE,
          column: str = "repetition") -> DataFrame:
    """All columns of ``docs`` with the struct ``column``: the measures, ``base_failed`` and ``kept``.

    ``docs`` needs the column text.  A text fails the base rules with under ten
    words or with over a fifth of its words in repeated 5-word windows.  It is
    kept if it passes them and no coverage exceeds its limit.  Null and empty
    texts have no words and fail.  Rows are judged one by one, repeated ones alike.
    A column with the result's name is replaced.
    """
    lengths = tuple(sorted(coverage))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words",
             *(f"dup_chars_{n}" for n in sorted({5, *lengths}))]
    limits = [*((f"dup_chars_{n}", coverage[n]) for n in lengths), ("dup_line_chars", line_coverage)]

    def measured(columns: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(columns, limit=1 << 20):
            found = measures(batch.column("text"), lengths)
            n = found["n_words"]
            failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > 20 * n)
            kept = ~failed
            for name, limit in limits:
                kept &= found[name] <= limit * found["word_chars"]
            struct = pa.StructArray.from_arrays([*(pa.array(found[k]) for k in names), pa.array(failed), pa.array(kept)],
                                                [*names, "base_failed", "kept"])
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, column])

    docs = docs.drop(column)
    result = StructType([*(StructField(n, LongType()) for n in names),
                         *(StructField(n, BooleanType()) for n in ("base_failed", "kept"))])
    return docs.mapInArrow(measured, StructType([*docs.schema, StructField(column, result)]))
