"""Quality rules for documents, with repetition coverage as the main judge.

Each text is measured once, column-wise in numpy: word and symbol counts,
repeated lines, and how many characters lie inside n-grams that occurred earlier in
the text, for several n-gram lengths found by rolling hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm import arrow_text as at

# Largest share of a text's word characters that may lie in n-grams seen earlier in the
# text, by n-gram length. A header that a short text repeats once stays below it.
NGRAM_LIMITS = {5: 0.20, 7: 0.20, 10: 0.20}
LINE_LIMIT = 0.20
MIN_WORDS = 50

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars",
            *(f"chars_{n}" for n in NGRAM_LIMITS))


def _again(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its key occur twice or more in its text, and has it occurred before there?"""
    order = np.argsort(keys, kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    later, repeated = np.zeros((2, len(keys)), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def _covered(windows: np.ndarray, n: int) -> np.ndarray:
    """Words inside at least one marked window of ``n`` words."""
    edge = np.zeros(len(windows) + n, np.int64)
    edge[: len(windows)] += windows
    edge[n:] -= windows
    return np.cumsum(edge)[: len(windows)] > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text (NULL counts as empty)."""
    texts = at.plain(texts)
    words, offsets = at.split_words(texts)
    n_words, text_of = np.diff(offsets), at.owner(offsets)
    ids = words.indices.to_numpy().astype(np.int64)
    chars = pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)[ids]
    left = offsets[1:][text_of] - np.arange(len(ids))  # words from here to the end of the text

    # Three-word windows: the exact key packs three word numbers of this batch.
    if len(words.dictionary) < 1 << 21:
        key = np.zeros(len(ids), np.int64)
        for k in range(min(3, len(ids))):
            key <<= 21
            key[: len(ids) - k] |= ids[k:]
    else:
        key = at.rolling(at.word_hashes(words), 3).view(np.int64)
    whole = left >= 3
    repeated = np.zeros(len(ids), bool)
    repeated[whole] = _again(key[whole], text_of[whole])[0]
    out = {"n_words": n_words, "word_chars": at.per_text(chars, offsets),
           "n_repeat_words": at.per_text(_covered(repeated, 3), offsets)}

    # A longer n-gram can only repeat where all its three-word windows do.
    run = at.starts(~repeated)
    hashes = at.mix(ids.astype(np.uint64) + np.uint64(1))
    for n in NGRAM_LIMITS:
        at_least = np.flatnonzero(left >= n)
        at_least = at_least[run[at_least + n - 2] == run[at_least]]
        hit = np.zeros(len(ids), bool)
        if len(at_least):
            gram = np.zeros(len(at_least), np.uint64)
            for k in range(n):
                gram = gram * at.MULTIPLIER + hashes[at_least + k]
            hit[at_least] = _again(gram, text_of[at_least])[1]  # the first occurrence is no repetition
        out[f"chars_{n}"] = at.per_text(chars * _covered(hit, n), offsets)

    lines, line_offsets = at.split_lines(texts)
    line_ids = lines.indices.to_numpy().astype(np.int64)
    wordy = pc.match_substring_regex(lines.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)[line_ids]
    later = _again(line_ids, at.owner(line_offsets))[1] & wordy
    size = pc.utf8_length(lines.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)[line_ids]
    out["n_dup_lines"] = at.per_text(later, line_offsets)
    out["line_chars"] = at.per_text(size * later, line_offsets)

    ends = at.starts(at.lengths(texts))
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset] if len(texts) else 0
    out["n_symbols"] = at.per_text(SYMBOLS[raw[first:first + ends[-1]]], ends)
    return out


def with_measures(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of each document and a struct ``quality`` of its measures.

    NULL and empty texts measure 0 everywhere; rows are never dropped or merged,
    so repeated rows and NULL ids stay as they are.
    """
    keep = list(docs.columns if keep is None else keep)
    names = [f"__k{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)],
                       F.col(f"`{text_col}`").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.text_slices(batches, "__text"):
            m = measure(batch.column("__text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *(pa.array(m[k].astype(np.int64)) for k in MEASURES)],
                [*names, *MEASURES])

    kinds = [f"{n} {rows.schema[n].dataType.simpleString()}" for n in names]
    measured = rows.mapInArrow(run, ", ".join(kinds + [f"{k} bigint" for k in MEASURES]))
    return measured.select(*[F.col(n).alias(c) for n, c in zip(names, keep)], F.struct(*MEASURES).alias("quality"))


def base_failed():
    """Too short, or more than half of the words inside repeated three-word windows."""
    q = F.col("quality")
    return (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > 50 * q.n_words)


def is_kept():
    """Passes the base rules and stays under every repetition limit."""
    q = F.col("quality")
    ok = ~base_failed() & (q.line_chars <= LINE_LIMIT * q.word_chars)
    for n, limit in NGRAM_LIMITS.items():
        ok &= q[f"chars_{n}"] <= limit * q.word_chars
    return ok


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    return with_measures(docs, text_col).where(is_kept()).select(*[F.col(f"`{c}`") for c in docs.columns])
