"""Token ids of documents as Parquet files that can be read in part.

Ids are dictionary-encoded list values, two bytes each or less for common
vocabularies. Row groups and pages are kept small enough, and sorted by document id,
so that statistics and page indexes let a reader fetch the tokens of a few
documents, or only the counts of all, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm import arrow_text as at
from leadflow.llm.vocabulary import Known, PlainWords, encode_apart, lists, load

FORMAT = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(2 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}
FILE_COLUMNS = "doc_id bigint, part int, offset bigint, n_tokens int, tokens array<int>"


@lru_cache(maxsize=2)
def _words_apart(spec: str) -> bool:
    """Whether blanks only separate words for this tokenizer, so that words can be encoded one by one."""
    t = load(spec)

    def ids(text: str) -> list[int]:
        return t.encode(text, add_special_tokens=False).ids

    return ids(" Ab\t\n cd, ") == ids("Ab") + ids("cd,") and ids(" ") == []


@lru_cache(maxsize=2)
def _known_words(spec: str) -> tuple[Known, PlainWords]:
    return Known([pa.array([], pa.list_(pa.int32()))]), PlainWords(load(spec))


def encode(texts: pa.Array, spec: str, end_id: int | None = None) -> pa.ListArray:
    """The ids of each text; ``end_id`` follows each."""
    if not _words_apart(spec):
        found = load(spec).encode_batch_fast(at.plain(texts).to_pylist(), add_special_tokens=False)
        end = [] if end_id is None else [end_id]
        ids = [np.array(e.ids + end, np.int32) for e in found]
        return lists(np.array([len(i) for i in ids], np.int64), np.concatenate([np.zeros(0, np.int32), *ids]))

    words, offsets = at.split_words(texts)
    known, plain = _known_words(spec)
    places = known.places(words.dictionary.cast(pa.string()),
                          lambda new: [plain.encode_all(new, lambda others: encode_apart(spec, others))])
    # The end is one more word after each text.
    ids = pa.concat_arrays([known.columns[0], pa.array([[] if end_id is None else [end_id]], pa.list_(pa.int32()))])
    taken = ids.take(pa.array(np.insert(places[words.indices.to_numpy()], offsets[1:], len(ids) - 1)))
    begin = taken.offsets.to_numpy()[offsets + np.arange(len(offsets))]
    return pa.ListArray.from_arrays(pa.array(begin), taken.values)


def _encoded(spec: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for batch in at.text_slices(batches):
            ids = encode(batch.column("text"), spec, end_id)
            begin = ids.offsets.to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(batch.num_rows, part, np.int32)),
                 pa.array(offset + begin[:-1]), pa.array(np.diff(begin).astype(np.int32)), ids],
                names=["doc_id", "part", "offset", "n_tokens", "tokens"])
            offset += int(begin[-1])
    return run


def write_tokens(docs: DataFrame, path: str, spec: str, end_id: int | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids to ``path`` in ascending order of ids.

    NULL and empty texts have only the end id, if there is one. Rows without an id come
    first; repeated ids keep all their rows, in the order of their texts. Texts are
    dealt out by ranges of ids, so no task gets more than its share.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encoded(spec, end_id), FILE_COLUMNS)
     .write.options(**FORMAT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids of all documents before each.

    Columns that are not selected are not read, and filters on ``doc_id`` skip row groups
    and pages. ``part`` numbers the files in order; a file's first position comes from the
    counts of the files before it, one row for each file.
    """
    rows = spark.read.schema(FILE_COLUMNS).parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        data = memoryview(tokens.values.to_numpy().astype("<u4", copy=False)).cast("B")
        ends = (tokens.offsets.to_numpy().astype(np.int64) * 4).tolist()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): a CRC-32 over each document's ids as little-endian 32-bit integers."""
    return tokens.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "tokens").mapInArrow(
        _checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
