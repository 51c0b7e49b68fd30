"""Short codes for long vectors: each part of a vector is replaced by its nearest codebook entry.

Components become whole numbers, so results don't depend on how rows are dealt out. Learning
works on the distinct parts with their counts, in lexicographic order. Parts that start with the
same components then form the branches of a trie: the distances of a branch to all entries are
added up once, and its leaves go on from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Larger components count as this much, which keeps a vector's squared distance within 64 bits.
LARGEST = 1 << 27
#: Leaves that are handled at once, level by level; larger branches are entered one after another.
LEAVES = 4096


def _distances(rows: np.ndarray, entries: np.ndarray, depth: int, above: np.ndarray) -> np.ndarray:
    """Distances of sorted rows, from the branch distance ``above`` on; equal prefixes are added up once per level."""
    new = np.zeros(len(rows), bool)
    new[0] = True
    node = np.zeros(len(rows), np.int64)
    found = above[None]
    for c in range(depth, rows.shape[1]):
        new[1:] |= rows[1:, c] != rows[:-1, c]
        first = np.flatnonzero(new)
        found = found[node[first]] + (rows[first, c, None] - entries[None, :, c]) ** 2
        node = np.cumsum(new) - 1
    return found[node]


def _walk(rows: np.ndarray, entries: np.ndarray, depth: int, above: np.ndarray) -> Iterator[np.ndarray]:
    """Depth-first through the trie of sorted rows; yields the leaves' distances to all entries in order."""
    if len(rows) <= LEAVES or depth == rows.shape[1]:
        yield _distances(rows, entries, depth, above)
        return
    edges = [0, *(np.flatnonzero(np.diff(rows[:, depth])) + 1).tolist(), len(rows)]
    start = 0
    for branch, stop in zip(edges[:-1], edges[1:]):
        if stop - start > LEAVES and branch > start:  # the small branches before this one
            yield _distances(rows[start:branch], entries, depth, above)
            start = branch
        if stop - start > LEAVES:
            step = (rows[start, depth] - entries[:, depth]) ** 2
            yield from _walk(rows[start:stop], entries, depth + 1, above + step)
            start = stop
    if start < len(rows):
        yield _distances(rows[start:], entries, depth, above)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the lexicographically sorted rows, the nearest entry (the first of equally near ones) and
    the squared distance."""
    code, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(rows):
        for found in _walk(rows, entries, 0, np.zeros(len(entries), np.int64)):
            code.append(found.argmin(axis=1))
            distance.append(found.min(axis=1))
    return np.concatenate(code), np.concatenate(distance)


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite numbers."""
    v = F.col(f"`{vector_col}`")
    return vectors.where(v.isNotNull() & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))))


def _whole(column: pa.Array, parts: int, size: int) -> np.ndarray:
    """Vectors as whole numbers, (vectors, parts, components); short vectors are filled up with zeros."""
    out = np.zeros((len(column), parts * size), np.int64)
    counts = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(parts * size) < counts[:, None]] = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return out.reshape(len(column), parts, size)


def _counted_parts(parts: int, size: int):
    """Distinct parts of a batch: the part's number, then its components, as bytes that sort like the numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column(0), parts, size)
            keys = np.empty((*whole.shape[:2], size + 1), ">u4")
            keys[:, :, 0] = np.arange(parts)
            keys[:, :, 1:] = whole + (1 << 31)
            flat = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(4 * size + 4), len(whole) * parts, [None, pa.py_buffer(keys.tobytes())])
            counts = flat.value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.binary()), counts.field(1)], names=["part", "n"])
    return run


def distinct_parts(vectors: DataFrame, parts: int, size: int, vector_col: str = "embedding") -> DataFrame:
    """(part, n): all distinct parts and how often each occurs, in lexicographic order through all partitions."""
    return (vectors.select(f"`{vector_col}`").mapInArrow(_counted_parts(parts, size), "part binary, n bigint")
            .repartitionByRange("part").groupBy("part").agg(F.sum("n").alias("n")).sortWithinPartitions("part"))


def _summed(codebooks: np.ndarray):
    """Totals of the parts nearest to each entry: their components and their number, added up over the task."""
    parts, entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("part").to_pylist()), ">u4").reshape(-1, size + 1)
            rows, n = keys[:, 1:].astype(np.int64) - (1 << 31), batch.column("n").to_numpy()
            edges = np.searchsorted(keys[:, 0], np.arange(parts + 1))
            for p in range(parts):
                mine = slice(edges[p], edges[p + 1])
                code, _ = nearest(rows[mine], codebooks[p])
                weighted = np.column_stack([rows[mine], np.ones(len(code), np.int64)]) * n[mine, None]
                np.add.at(total[p], code, weighted)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])
    return run


def learn_codebooks(vectors: DataFrame, path: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks for the ``parts`` equal parts of all usable vectors: (parts, entries, components) whole numbers.

    They start as the parts of the vectors with the smallest ids (NULL last, ties by the vectors). Each round
    gives every part to its nearest entry and moves each entry to the mean, rounded down, of what it got; an entry
    that gets nothing stays. With fewer vectors than entries there are as many entries as vectors. Vectors shorter
    than the longest, or than a whole number of parts, count as filled up with zeros. Distinct parts are written
    to ``path``; only sums by entry reach the driver.
    """
    kept = usable(vectors, vector_col)
    v = F.col(f"`{vector_col}`")
    longest = kept.agg(F.max(F.size(v))).first()[0] or 0
    size = max(1, -(-longest // parts))
    first = kept.select(F.col(f"`{id_col}`").alias("id"), v.alias("v")).orderBy(F.col("id").asc_nulls_last(), "v")
    start = first.limit(entries).toArrow().column("v").combine_chunks()
    codebooks = _whole(start, parts, size).swapaxes(0, 1).copy()
    if not codebooks.size:
        return codebooks
    distinct_parts(kept, parts, size, vector_col).write.parquet(path)
    written = vectors.sparkSession.read.schema("part binary, n bigint").parquet(path)
    for _ in range(rounds):
        cells = written.mapInArrow(_summed(codebooks), "cell bigint, total bigint").groupBy("cell").agg(F.sum("total"))
        total = np.zeros((*codebooks.shape[:2], size + 1), np.int64)
        for cell, value in cells.collect():  # parts x entries x components
            total.flat[cell] = value
        n = total[:, :, -1:]
        codebooks = np.where(n > 0, total[:, :, :-1] // np.maximum(n, 1), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, keep: list[str], vector_col: str = "embedding"
                   ) -> DataFrame:
    """The columns ``keep`` of all usable vectors, with ``code`` (a byte for each part) and ``error`` (the squared
    distance from the vector's whole numbers to the entries)."""
    parts, entries, size = codebooks.shape
    if entries > 256:
        raise ValueError(f"{entries} entries don't fit in a byte")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column(len(keep)), parts, size)
            codes, errors = np.zeros((len(whole), parts), np.uint8), np.zeros(len(whole), np.int64)
            for p in range(parts):
                order = np.lexsort(whole[:, p, ::-1].T)
                code, distance = nearest(whole[order, p], codebooks[p])
                codes[order, p] = code
                errors[order] += distance
            data = codes.tobytes()
            written = pa.array([data[i:i + parts] for i in range(0, len(data), parts)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], written, pa.array(errors)],
                                             names=[*names, "code", "error"])

    picked = usable(vectors, vector_col).select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{vector_col}`"))
    names = [f"c{i}" for i in range(len(keep))]
    types = [f.dataType.simpleString() for f in picked.schema.fields]
    schema = ", ".join([*(f"{n} {t}" for n, t in zip(names, types)), "code binary", "error bigint"])
    found = picked.toDF(*names, "v").mapInArrow(run, schema)
    return found.toDF(*keep, "code", "error")


def decoded(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[c] for book, c in zip(codebooks, code)]) / SCALE
