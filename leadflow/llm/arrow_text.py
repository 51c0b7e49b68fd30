"""Column-at-a-time text handling inside Arrow tasks.

The helpers work on whole Arrow string columns with numpy, so no Python code
runs per word. Words are runs of characters other than the six ASCII blanks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``budget`` bytes of text (one row at least).

    A task's memory then follows the budget and its longest text, not the
    number of rows that Spark puts in a batch. When the task is over, what Arrow holds in reserve
    goes back to the system, as idle Python workers share an executor with the next ones.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + budget, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; 0 for NULL."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def plain(texts: pa.Array) -> pa.Array:
    """The texts with NULL as the empty string."""
    return pc.fill_null(texts, "")


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, dictionary-encoded, and where each text's words start (n + 1 offsets)."""
    return _flat(pc.ascii_split_whitespace(plain(texts)), drop_empty=True)


def split_lines(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All lines of the texts, dictionary-encoded, and where each text's lines start."""
    return _flat(pc.split_pattern(plain(texts), "\n"), drop_empty=False)


def _flat(lists: pa.ListArray, drop_empty: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values = lists.flatten()
    if drop_empty:
        keep = pc.greater(pc.binary_length(values), 0)
        offsets = starts(keep.to_numpy(zero_copy_only=False))[offsets - offsets[0]]
        values = values.filter(keep)
    return values.dictionary_encode(), offsets - offsets[0]


def starts(counts: np.ndarray) -> np.ndarray:
    """Running totals with a leading 0: the start of each run of ``counts`` items, and the end of all."""
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's items."""
    total = starts(values)
    return total[offsets[1:]] - total[offsets[:-1]]


def owner(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of the text it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word is hashed once."""
    if not len(words):
        return np.zeros(0, np.uint64)
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct, categorize=False)[words.indices.to_numpy()]


MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is evenly distributed."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def rolling(h: np.ndarray, n: int) -> np.ndarray:
    """Polynomial hash of the ``n`` items from each position on (positions near the end hash what is left)."""
    out = np.zeros(len(h), np.uint64)
    for k in range(min(n, len(h))):
        out *= MULTIPLIER
        out[: len(h) - k] += h[k:]
    return mix(out)
