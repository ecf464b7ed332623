"""Token ids of whole texts by a public byte-level BPE file, encoding each distinct word once."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# A space after other white space: there, a pre-tokenizer that keeps spaces looks across chunks.
SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
# Splits text where a byte-level pre-tokenizer names no pattern of its own.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Among these, Unicode versions differ on what is a letter; such text is split by the tokenizer itself.
UNSETTLED = "[\u0558-\u1fff\u2028-\U0010ffff]"
PRINTABLE = "".join(map(chr, range(33, 127)))
KEPT_WORDS = 700_000


def gather(flat: np.ndarray, starts: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the picked rows one after another, and where each row's start; row i is flat[starts[i]:starts[i + 1]]."""
    sizes = (starts[1:] - starts[:-1])[pick]
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    return flat[np.repeat(starts[pick] - cuts[:-1], sizes) + np.arange(cuts[-1])], cuts


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Encodes texts as the tokenizer's plain call would, remembering the ids of words.

    Texts are cut at single spaces, each distinct chunk into words by the
    tokenizer's pattern, and each new word goes to the tokenizer's model once.
    Texts with runs of white space or with a special token are cut whole.
    ``special_as_text`` reads special tokens' strings as ordinary text.
    ``kept`` bounds the remembered words; those met once go first.
    """

    def __init__(self, path: str, special_as_text: bool = False, kept: int = KEPT_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path) as file:
            config = json.load(file)
        steps = config["pre_tokenizer"].get("pretokenizers", [config["pre_tokenizer"]])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and s["invert"] and s["behavior"] == "Removed"]
        if steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"] or len(patterns) != len(steps) - 1:
            raise ValueError(f"{path} is not a byte-level BPE tokenizer that splits by one pattern")
        self.find = regex.compile(patterns[0] if patterns else BYTE_LEVEL).findall
        self.normalize = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str
        self.folds = bool(self.normalize) and self.normalize(PRINTABLE) == PRINTABLE.lower()
        if self.normalize and not self.folds and self.normalize(PRINTABLE) != PRINTABLE:
            raise ValueError(f"{path} rewrites ordinary characters")
        self.keeps_spaces = self.find("a b") != ["a", "b"]
        self.special = {} if special_as_text else {t["content"]: t["id"] for t in config["added_tokens"]}
        if any(t[k] for t in config["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path} has special tokens with rules of their own")
        self.cut_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.has_unsettled = regex.compile(UNSETTLED).search
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()} | {"\xff": "\n"})
        self.model = self.tokenizer.model
        self.kept = kept
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.met = array("I"), array("q", [0]), bytearray()
        self._remember(list(self.special), np.array(list(self.special.values()), np.uint32), np.ones(len(self.special), np.int64))

    def spelled(self, words: list[str]) -> str:
        """The words in the vocabulary's letters, a line each."""
        return b"\xff".join(map(str.encode, words)).decode("latin-1").translate(self.letters)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each has."""
        found = [[t.id for t in self.model.tokenize(w)] for w in self.spelled(words).split("\n")]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _remember(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.met), len(self.met) + len(words))))
        self.ends.frombytes((np.cumsum(counts) + self.ends[-1]).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())
        self.met.extend(bytes(len(words)))

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word lie; new words are encoded first."""
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        met = np.frombuffer(self.met, np.uint8).copy()
        met[places[places >= 0]] = 1
        self.met = bytearray(met)
        if len(new):
            missing = [words[i] for i in new]
            distinct = list(dict.fromkeys(missing))
            self._remember(distinct, *self.word_ids(distinct))
            places[new] = np.fromiter(map(self.known.__getitem__, missing), np.int64, len(new))
        return places

    def _forget(self) -> None:
        """Drop the words that only one batch had; all of them if that doesn't free half."""
        met = np.frombuffer(self.met, np.uint8) > 0
        if met.sum() > self.kept // 2:
            met = np.zeros(len(met), bool)
        met[:len(self.special)] = True
        words = [w for w, keep in zip(self.known, met) if keep]
        ids, cuts = gather(np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64), np.flatnonzero(met))
        self.known, self.ids, self.ends, self.met = {}, array("I"), array("q", [0]), bytearray()
        self._remember(words, ids, np.diff(cuts))

    def _words(self, text: str) -> list[str]:
        """The words of any text, cut at special tokens first."""
        found, at = [], 0
        for hit in chain(self.cut_special.finditer(text), [None]):
            part = text[at:hit.start() if hit else len(text)]
            part = self.normalize(part) if self.normalize else part
            if self.has_unsettled(part):
                found += [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            else:
                found += self.find(part)
            if hit:
                found.append(hit.group())
                at = hit.end()
        return found

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` if given after each text, and where each text's ids start (one more than texts)."""
        texts = pc.fill_null(texts, "")
        if len(self.known) > self.kept:
            self._forget()
        apart = pc.match_substring_regex(texts, "|".join([
            *([SPACE_RUN] if self.keeps_spaces else []), *("(?i:" + regex.escape(s) + ")" for s in self.special)]) or "$^x")
        plain = pc.if_else(apart, "", texts)
        lists = pc.split_pattern(pc.ascii_lower(plain) if self.folds else plain, " ")
        first = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        coded = lists.flatten().dictionary_encode()
        codes, chunks = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        odd = pc.match_substring_regex(chunks, "[\u0100-\U0010ffff]" if self.normalize else UNSETTLED)
        if self.folds:
            chunks = pc.if_else(odd, chunks, pc.utf8_lower(chunks))
        single = pc.and_not(pc.utf8_is_alpha(chunks), odd).to_numpy(zero_copy_only=False).tolist()
        odd, chunks = np.flatnonzero(odd.to_numpy(zero_copy_only=False)), chunks.to_numpy(zero_copy_only=False).tolist()
        strings = [" " + c for c in chunks] if self.keeps_spaces else chunks
        found = [[s] if one else self.find(s) for s, one in zip(strings, single)]
        for i in odd:
            found[i] = self._words(strings[i])
        # A text's first chunk has no space before it; a text that is cut whole has no other.
        found += [self._words(chunks[c]) for c in codes[first]]
        for row in np.flatnonzero(apart.to_numpy(zero_copy_only=False)):
            found[len(chunks) + row] = self._words(texts[int(row)].as_py())
        codes[first] = len(chunks) + np.arange(len(first))
        places = self._places(list(chain.from_iterable(found)))
        ids, cuts = gather(np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64), places)
        starts = cuts[np.concatenate(([0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))))]
        ids, cuts = gather(ids, starts, codes)
        starts = cuts[np.append(first, len(codes))]
        if end_id is None:
            return ids, starts
        ends = starts + np.arange(len(starts))
        out, inside = np.full(ends[-1], end_id, np.uint32), np.ones(ends[-1], bool)
        inside[ends[1:] - 1] = False
        out[inside] = ids
        return out, ends


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder a Python worker and tokenizer file."""
    return Encoder(path)
