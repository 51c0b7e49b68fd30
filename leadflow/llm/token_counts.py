"""Counting tokens without encoding whole texts.

A byte-level tokenizer first cuts a text into pieces and then merges each piece on its
own. Vocabulary strings that are proven to stay one token are counted at sight;
other pieces are merged by the tokenizer once and remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm import arrow_text as at
from leadflow.llm.vocabulary import Memory, encode_apart, load, special_tokens

# How byte-level tokenizers of this family cut a text into pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def cuts_pieces(spec: str) -> bool:
    """Whether the tokenizer cuts texts as PIECES does and leaves their characters alone."""
    t = json.loads(spec)
    cut = t["pre_tokenizer"] or {}
    return (t["normalizer"] is None and t["model"]["type"] == "BPE" and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True) and not cut.get("add_prefix_space", True))


def whole_tokens(spec: str) -> frozenset[str]:
    """Vocabulary strings that, as a piece of a text, are always exactly one token.

    Proven by trying: the string has to be a single piece, and the tokenizer has to
    merge it into one id. Entries that are parts of characters can never be a piece.
    """
    tokenizer = load(spec)
    ids = [i for i in range(tokenizer.get_vocab_size()) if tokenizer.id_to_token(i) not in special_tokens(spec)]
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids]) if s and "�" not in s]
    pieces = [s for s in strings if PIECES.findall(s) == [s]]
    _, counts = encode_apart(spec, pieces)
    return frozenset(s for s, n in zip(pieces, counts.tolist()) if n == 1)


class Counter:
    """Token counts of texts; remembers what the merges of earlier pieces gave."""

    def __init__(self, spec: str, whole: frozenset[str]):
        self.spec, self.whole, self.memory = spec, whole, Memory()
        self.special = list(special_tokens(spec))
        self.settled: set[str] = set()
        self.by_pieces = cuts_pieces(spec)

    def _settle(self, text: str) -> bool:
        """Whether both libraries class all characters alike; their Unicode versions can differ."""
        if text.isascii():
            return True
        cut = load(self.spec).pre_tokenizer.pre_tokenize_str
        for c in set(text) - self.settled:
            probe = f"a{c}1{c}!{c}"
            if [span for _, span in cut(probe)] != [m.span() for m in PIECES.finditer(probe)]:
                return False
            self.settled.add(c)
        return True

    def counts(self, texts: list[str]) -> list[int]:
        out, rest, direct = [0] * len(texts), {}, []
        for i, text in enumerate(texts):
            if not self.by_pieces or any(s in text for s in self.special) or not self._settle(text):
                direct.append(i)
                continue
            pieces = PIECES.findall(text)
            rest[i] = [p for p in pieces if p not in self.whole]
            out[i] = len(pieces) - len(rest[i])
        if new := self.memory.missing(set().union(*rest.values())):
            _, merged = encode_apart(self.spec, new)
            self.memory.young.update(zip(new, merged.tolist()))
        known = self.memory.young.__getitem__
        for i, pieces in rest.items():
            out[i] += sum(map(known, pieces))
        if direct:
            encoded = load(self.spec).encode_batch_fast([texts[i] for i in direct], add_special_tokens=False)
            for i, e in zip(direct, encoded):
                out[i] = len(e)
        return out


@lru_cache(maxsize=2)
def _counter(spec: str, whole: frozenset[str]) -> Counter:
    return Counter(spec, whole)


def token_counts(docs: DataFrame, spec: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row; NULL and empty texts have no tokens.

    ``spec`` is the content of a tokenizer file. Counts are those the tokenizer gives for the whole
    text. Texts with special tokens inside, or with characters that the tokenizer's Unicode version
    does not know, are encoded as a whole. Nothing is merged or dropped, so repeated rows and NULL
    ids come back as they are.
    """
    whole = whole_tokens(spec) if cuts_pieces(spec) else frozenset()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec, whole)
        for batch in at.text_slices(batches):
            texts = batch.column("text")
            counts = np.array(counter.counts(at.plain(texts).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(at.lengths(texts)), pa.array(counts), pa.array(counts > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
