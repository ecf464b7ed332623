"""Speculative byte-pair encoding against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardflow.llm import byte_pairs
from wardflow.llm.jobs import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")
TEXTS = [None, "", " ", "one", "a  b\n\n c 0 ", "it's \u0007 x<|endoftext|>y <|ENDOFTEXT|>", "\u65e5\u672c\u8a9e \u3067\u3059\u3002\t\tx",
         "a" * 5001, "ab" * 3000, "=" * 777, " " * 333, "same", "same"]


def test_equals_the_library():
    draw = random.Random(4)
    parts = ["a", "aa", "b", "th", "the", "in", "ing", " ", "'s", "\u00e9", "\u4e2d", "\n", "==", "0", "00", "<|endoftext|>", "\ua7cb"]
    texts = TEXTS + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(3000)]
    encoder, library = byte_pairs.SpeculativeEncoder(PATH), Tokenizer.from_file(PATH)
    ids, starts = encoder.encode(pa.array(texts, pa.string()))
    data, cuts = byte_pairs.Decoder(PATH).decode(ids, starts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[starts[i]:starts[i + 1]].tolist() == want
        assert data[cuts[i]:cuts[i + 1]].tobytes().decode() == library.decode(want, skip_special_tokens=False)


def test_check_agrees_with_exact_merging():
    encoder = byte_pairs.SpeculativeEncoder(PATH)
    spelled = {i: t for t, i in encoder.tokenizer.get_vocab().items() if i != 50256}
    left, right = np.random.default_rng(1).integers(0, 50256, (2, 4000))
    ids, counts = encoder.merged([spelled[a] + spelled[b] for a, b in zip(left.tolist(), right.tolist())])
    starts = np.cumsum(counts) - counts
    same = [ids[s:s + n].tolist() == [a, b] for s, n, a, b in zip(starts, counts, left, right)]
    assert encoder.apart(left, right).tolist() == same


def test_long_words_merge_alike():
    encoder = byte_pairs.SpeculativeEncoder(PATH)
    words = ["thing" * 30, "aaaab" * 17, "=" * 99, "x"]
    ids, counts = encoder.merged(words)
    assert [i for w in words for i in encoder.merged_long(w)] == ids.tolist()
    assert counts.sum() == len(ids)


def test_round_trip_of_a_table(spark):
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = byte_pairs.decode(byte_pairs.encode(docs.repartition(3), PATH), PATH).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(i, t or "") for i, t in enumerate(TEXTS)]
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), PATH), PATH).count() == 0


def test_undecodable_ids(spark):
    rows = spark.createDataFrame([(1, np.array([222], "<u4").tobytes())], "doc_id long, ids binary")
    assert byte_pairs.decode(rows, PATH).first().text == Tokenizer.from_file(PATH).decode([222])
