"""Encoding many short strings with a tokenizer file, and remembering the results."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from leadflow.llm import arrow_text as at

JOINED = 200
#: Strings a worker remembers, in each of two generations.
REMEMBERED = 1 << 18
#: Marks that often end a word and are tokens apart from its letters.
END_MARKS = ".,;:!?"
#: Letters that all Unicode versions in use class alike come before this character.
SETTLED = "\u0500"
#: Plain words that are merged in one call; bounds the memory for it.
MERGED = 1 << 14


def tokenizer_spec(path: str) -> str:
    """Content of a tokenizer file; shipped with a job, so executors need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def model_content(path: str) -> bytes:
    """Content of a sentence-piece model file; shipped with a job like a tokenizer file."""
    with open(path, "rb") as f:
        return f.read()


def default_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one above 255."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load(spec: str) -> Tokenizer:
    """The tokenizer; a Python worker builds it once, and encodes on its own task's core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def special_tokens(spec: str) -> dict[str, int]:
    """Strings that the tokenizer finds in a text before anything else, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}


@lru_cache(maxsize=2)
def _as_piece(spec: str):
    """What makes a word of ASCII letters the one piece that the merges get, or None if there is no such rule."""
    t = load(spec)
    word = t.normalizer.normalize_str("aZ") if t.normalizer else "aZ"
    if [p for p, _ in t.pre_tokenizer.pre_tokenize_str(word)] != [word]:
        return None
    return {"az": str.lower, "aZ": str}.get(word)


def encode_apart(spec: str, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each string as a text of its own: all ids in one array, and how many each string has.

    Words of ASCII letters go straight to the tokenizer's merges. Other strings are joined by a special token,
    which the tokenizer cuts out first. Both cost far less than a call for each string.
    """
    piece = _as_piece(spec)
    letters = [piece is not None and s.isascii() and s.isalpha() for s in strings]
    merge = load(spec).model.tokenize
    words = [[t.id for t in merge(piece(s))] for s, is_word in zip(strings, letters) if is_word]
    others = iter(_encode_joined(spec, [s for s, is_word in zip(strings, letters) if not is_word]))
    words = iter(words)
    ids = [next(words if is_word else others) for is_word in letters]
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts


def _encode_joined(spec: str, strings: list[str]) -> list[list[int]]:
    special = special_tokens(spec)
    if not strings or not special or any(t in "\0".join(strings) for t in special):
        return [e.ids for e in load(spec).encode_batch_fast(strings, add_special_tokens=False)]
    cut, cut_id = next(iter(special.items()))
    # The trailing cut gives every string, the last of a call too, its own end.
    calls = [cut.join(strings[i:i + JOINED]) + cut for i in range(0, len(strings), JOINED)]
    ids = [i for e in load(spec).encode_batch_fast(calls, add_special_tokens=False) for i in e.ids]
    out, start = [], 0
    for _ in strings:
        stop = ids.index(cut_id, start)
        out.append(ids[start:stop])
        start = stop + 1
    return out


class PlainWords:
    """Encodes words of letters by a byte-level tokenizer's merges alone, many in one call.

    A plain word has ``before`` (the blank, if the vocabulary keeps it with a word), letters of any settled script, and
    one mark or none after them. Trying all these letters shows whether the tokenizer merges them as one piece, apart
    from the mark. If it doesn't, no word is plain.
    """

    def __init__(self, tokenizer: Tokenizer, before: str = ""):
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        alphabet = {byte: c for c, byte in byte_characters().items()}
        letters = [c for c in map(chr, range(ord(SETTLED))) if c.isalpha() and normal(f"a{c}") == "a" + normal(c)
                   and len(normal(c)) == 1 and len(normal(c).encode()) == len(c.encode())]
        word = before + "".join(letters)
        piece = (before + "".join(map(normal, letters))).encode().decode("latin-1").translate(alphabet)
        cut = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: []
        proven = all([p for p, _ in cut(normal(word + mark))] == [piece, mark] for mark in END_MARKS)
        self.pattern = f"^{before}[{''.join(letters)}]+[{END_MARKS}]?$" if proven else None

        # Words are joined by line feeds, which no vocabulary of this kind has as such.
        self.merges = Tokenizer(tokenizer.model)
        self.merges.pre_tokenizer = CharDelimiterSplit("\n")
        self.normal = np.arange(ord(SETTLED), dtype=np.uint32)
        self.normal[[ord(c) for c in letters]] = [ord(normal(c)) for c in letters]
        self.characters = np.array([10 if byte == 10 else ord(alphabet[byte]) for byte in range(256)], np.uint32)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
        self.sizes = np.array([len(n.removesuffix(suffix)) for n in names])

    def among(self, words: pa.Array) -> pa.Array:
        """Which of the words are plain."""
        return pc.match_substring_regex(words, self.pattern) if self.pattern else pa.array(np.zeros(len(words), bool))

    def encode_all(self, words: pa.Array, others: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
        """The ids of each word; ``others`` gives all ids, and how many each has, of words that aren't plain."""
        plain = self.among(words)
        found = [lists(n, ids) for ids, n in (
            self.encode(words.filter(plain)), others(words.filter(pc.invert(plain)).to_pylist()))]
        place = np.empty(len(words), np.int64)
        place[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(words))
        return pa.concat_arrays([found[0], found[1]]).take(pa.array(place))

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of plain words in one array, and how many each word has."""
        parts = [self._merged(words.slice(i, MERGED)) for i in range(0, len(words), MERGED)]
        ids = np.concatenate([np.zeros(0, np.int32), *parts])
        # Every byte is in one token, so a word's tokens end where its bytes do.
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(pc.binary_length(words).to_numpy()))
        return ids, np.diff(ends, prepend=-1)

    def _merged(self, words: pa.Array) -> np.ndarray:
        text = joined(words, "\n").as_py() + "\n"
        for mark in END_MARKS:
            text = text.replace(f"{mark}\n", f"\n{mark}\n")
        plain = self.normal[np.frombuffer(text.encode("utf-32-le"), np.uint32)].tobytes().decode("utf-32-le")
        pieces = self.characters[np.frombuffer(plain.encode(), np.uint8)].tobytes().decode("utf-32-le")
        return np.array(self.merges.encode_batch_fast([pieces], add_special_tokens=False)[0].ids, np.int32)


def joined(values: pa.Array, between: str | bytes = "") -> pa.Scalar:
    """All strings in one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values), between)[0]


def lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Lists of 32-bit numbers with so many values each."""
    return pa.ListArray.from_arrays(pa.array(at.starts(counts), pa.int32()), pa.array(values, pa.int32()))


class Known:
    """What was found for the strings that a worker met lately, in Arrow columns, which are empty at first."""

    def __init__(self, columns: list[pa.Array], size: int = REMEMBERED):
        self.strings, self.columns, self.size = pa.array([], pa.string()), columns, size

    def places(self, strings: pa.Array, find: Callable[[pa.Array], list[pa.Array]]) -> np.ndarray:
        """The row of each of these distinct strings in the columns; ``find`` gives the columns for new strings."""
        if len(self.strings) > self.size:  # all others are forgotten
            used = pc.is_in(self.strings, strings)
            self.strings, self.columns = self.strings.filter(used), [c.filter(used) for c in self.columns]
        found = pc.index_in(strings, self.strings)
        if found.null_count:
            first, new = len(self.strings), strings.filter(found.is_null())
            self.columns = [pa.concat_arrays(c) for c in zip(self.columns, find(new))]
            self.strings = pa.concat_arrays([self.strings, new])
            rows = np.arange(first, first + len(new), dtype=np.int32)
            found = pc.replace_with_mask(found, found.is_null(), pa.array(rows))
        return found.to_numpy()


class Memory:
    """Results by string, in two generations: what is not used for long is forgotten."""

    def __init__(self, size: int = REMEMBERED):
        self.size, self.young, self.old = size, {}, {}

    def missing(self, strings) -> list[str]:
        """The strings without a result; all others are moved to the young generation."""
        if len(self.young) > self.size:
            self.young, self.old = {}, self.young
        young, old, absent = self.young, self.old, []
        for s in strings:
            if s not in young:
                if s in old:
                    young[s] = old[s]
                else:
                    absent.append(s)
        return absent
