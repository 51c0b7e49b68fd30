"""Near-duplicate groups: documents whose word n-gram sets have a high Jaccard similarity.

The join is exact. N-grams get one global order, by the number of documents that hold
them and then by hash. Two sets that are similar enough must share one of their
rarest n-grams (the prefix), so documents are first gathered into blocks that share
such prefixes, and only the sets of one block meet, in a prefix tree.

N-grams are never shuffled as rows: a task packs those of several thousand documents
into one binary value per hash range. N-grams that a single document holds are only
counted; they cannot be shared, and most documents drop out by that count alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm import arrow_text as at
from leadflow.llm.prefix_tree import spanning_links
from leadflow.operators.components import connected_components
from leadflow.sources.tables import new_run_dir, write_table

NGRAM = 5
PERCENT = 75
HASH_BITS = 48
SCARCE = (1 << 15) - 1  # document counts above this order alike
BLOCK_DOCS = 512

PACKED = ("range int, batch bigint, docs array<bigint>, sizes array<int>, digests array<bigint>, "
          "counts binary, grams binary")
SHARED = PACKED.replace("range int, ", "") + ", held_by binary"
SETS = "doc_id bigint, n_grams bigint, digest bigint, prefix int, grams array<bigint>"


def ngram_sets(texts: pa.Array, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, and the text of each; a shorter text is one n-gram as a whole."""
    words, offsets = at.split_words(pc.ascii_lower(at.plain(texts)))
    counts, text_of = np.diff(offsets), at.owner(offsets)
    hashes = at.rolling(at.word_hashes(words), n)
    position = np.arange(len(hashes)) - offsets[:-1][text_of]
    whole = position <= counts[text_of] - n
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        first = offsets[i]
        part = at.word_hashes(words[first:offsets[i + 1]])
        hashes[first] = at.rolling(part, n)[0] ^ np.uint64(counts[i])
        whole[first] = True
    keys = (text_of[whole].astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes[whole] >> np.uint64(64 - HASH_BITS))
    keys = np.unique(keys)
    return keys & np.uint64((1 << HASH_BITS) - 1), (keys >> np.uint64(HASH_BITS)).astype(np.int64)


def _pack(grams: np.ndarray) -> bytes:
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BITS // 8].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).reshape(-1, HASH_BITS // 8)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :HASH_BITS // 8] = raw
    return out.reshape(-1).view("<u8")


def _pack_documents(n: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        for batch in at.text_slices(batches):
            batch_id += 1
            grams, text_of = ngram_sets(batch.column("text"), n)
            docs = batch.num_rows
            sizes = np.bincount(text_of, minlength=docs)
            digests = at.per_text(at.mix(grams + np.uint64(1)).view(np.int64), at.starts(sizes))
            part = ((grams * np.uint64(ranges)) >> np.uint64(HASH_BITS)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            ends = at.starts(np.bincount(part, minlength=ranges))
            grams, text_of = grams[order], text_of[order]
            about = [batch.column("doc_id").to_pylist(), sizes.tolist(), digests.tolist()]
            rows = [[r, batch_id, *(about if r == batch_id % ranges else [None] * 3),
                     np.bincount(text_of[a:b], minlength=docs).astype("<u4").tobytes(), _pack(grams[a:b])]
                    for r, (a, b) in enumerate(zip(ends[:-1], ends[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), ARROW_PACKED)], names=ARROW_PACKED_NAMES)
    return run


ARROW_PACKED = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()),
                pa.binary(), pa.binary()]
ARROW_PACKED_NAMES = ["range", "batch", "docs", "sizes", "digests", "counts", "grams"]


def _keep_shared(table: pa.Table) -> pa.Table:
    """Of one hash range, the n-grams that two documents or more hold, with the number that do."""
    grams = [_unpack(x) for x in table["grams"].to_pylist()]
    every = np.sort(np.concatenate(grams))
    common = np.unique(every[1:][every[1:] == every[:-1]])
    held = np.searchsorted(every, common, "right") - np.searchsorted(every, common, "left")
    out = {"counts": [], "grams": [], "held_by": []}
    for g, counts in zip(grams, table["counts"].to_pylist()):
        counts = np.frombuffer(counts, "<u4")
        at_ = np.searchsorted(common, g)
        at_[at_ == len(common)] = 0
        hit = common[at_] == g if len(common) else np.zeros(len(g), bool)
        kept = np.bincount(np.repeat(np.arange(len(counts)), counts)[hit], minlength=len(counts))
        out["counts"].append(kept.astype("<u4").tobytes())
        out["grams"].append(_pack(g[hit]))
        out["held_by"].append(np.minimum(held[at_[hit]], SCARCE).astype("<u2").tobytes() if len(common) else b"")
    return pa.table([table[c] for c in ("batch", "docs", "sizes", "digests")]
                    + [pa.array(out[c], pa.binary()) for c in out],
                    names=["batch", "docs", "sizes", "digests", *out])


def _documents(percent: int):
    """Puts the documents of one batch together again, with their shared n-grams in the global order."""
    def run(table: pa.Table) -> pa.Table:
        about = table.filter(pc.is_valid(table["sizes"]))
        ids = about["docs"].combine_chunks().flatten()
        sizes = about["sizes"].combine_chunks().flatten().to_numpy().astype(np.int64)
        counts = [np.frombuffer(x, "<u4") for x in table["counts"].to_pylist()]
        text_of = np.concatenate([np.repeat(np.arange(len(sizes)), c) for c in counts])
        grams = np.concatenate([_unpack(x) for x in table["grams"].to_pylist()])
        held = np.concatenate([np.frombuffer(x, "<u2") for x in table["held_by"].to_pylist()])
        ranked = (held.astype(np.int64) << HASH_BITS) | grams.astype(np.int64)
        shared = np.bincount(text_of, minlength=len(sizes))
        prefix = sizes - -(-percent * sizes // 100) + 1 - (sizes - shared)
        live = (sizes > 0) & (prefix > 0)
        mine = live[text_of]
        order = np.lexsort((ranked[mine], text_of[mine]))
        lists = pa.ListArray.from_arrays(pa.array(at.starts(shared * live), pa.int32()), pa.array(ranked[mine][order]))
        return pa.table(
            [ids, pa.array(sizes), about["digests"].combine_chunks().flatten(),
             pa.array((prefix * live).astype(np.int32)), lists],
            names=["doc_id", "n_grams", "digest", "prefix", "grams"])
    return run


def _join_blocks(percent: int):
    """Links within each block; its rows arrive together, sorted by block and part."""
    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            grams = batch.column("grams")
            flat, cuts = grams.flatten().to_numpy(), grams.offsets.to_numpy()
            cuts = cuts - cuts[0]
            keys = zip(*(batch.column(c).to_pylist() for c in ("block", "low", "high", "part", "doc_id", "n_grams")))
            for k, key in enumerate(keys):
                yield *key, flat[cuts[k]:cuts[k + 1]].copy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(rows(batches), key=lambda r: r[:3]):
            _, _, _, part, ids, sizes, sets = zip(*block)
            if links := spanning_links(ids, sets, sizes, part, percent):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT, id_col: str = "doc_id",
                    text_col: str = "text", ranges: int | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """(doc_id, n_grams, component_id) of every document.

    Words are compared without regard to the case of A-Z. Two documents are linked when
    their distinct n-grams are at least ``percent`` % similar; ``component_id`` is the
    smallest id that links lead to, the document's own included. A text of fewer than
    ``n`` words is one n-gram; a NULL or blank one has none and stays alone. Repeated
    rows are linked like any equal texts; a row without an id can join a component
    but not name it.

    ``ranges`` is the number of hash ranges, by default the session's shuffle partitions.
    Blocks of more than ``block_docs`` documents are cut into parts that meet two at a time,
    so that a task never holds more than two parts.
    """
    spark = docs.sparkSession
    out = new_run_dir(spark, "near_duplicates")
    ranges = min(ranges or int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    sets = write_table(
        texts.mapInArrow(_pack_documents(n, ranges), PACKED)
        .groupBy("range").applyInArrow(_keep_shared, SHARED)
        .groupBy("batch").applyInArrow(_documents(percent), SETS), f"{out}/sets")

    # Equal sets are linked by definition; one document stands for all of them.
    distinct = write_table(
        sets.where((F.col("prefix") > 0) & F.col("doc_id").isNotNull())
        .groupBy("n_grams", "digest").agg(F.min_by(F.struct("doc_id", "prefix", "grams"), "doc_id").alias("s"))
        .select("n_grams", "digest", "s.*"), f"{out}/distinct")
    links = _links(distinct, percent, block_docs)
    groups = connected_components(links)
    named = (distinct.select("n_grams", "digest", "doc_id")
             .join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("n_grams", "digest", F.coalesce("component", "doc_id").alias("component_id")))
    return (sets.select("doc_id", "n_grams", "digest").join(named, ["n_grams", "digest"], "left")
            .select("doc_id", "n_grams", F.coalesce("component_id", "doc_id").alias("component_id")))


def _links(distinct: DataFrame, percent: int, block_docs: int) -> DataFrame:
    rare = distinct.select("doc_id", F.explode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("gram"))
    first = rare.groupBy("gram").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n")).where("n > 1")
    blocks = connected_components(rare.join(first, "gram"), "doc_id", "first")
    parts = blocks.groupBy("component").agg(F.ceil(F.count("node") / block_docs).cast("int").alias("parts"))
    placed = (distinct.join(blocks, F.col("doc_id") == F.col("node")).join(parts, "component")
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    keys = [F.col("component").alias("block"), F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high")]
    return (placed.select(*keys, "part", "doc_id", "n_grams", "grams")
            .repartition("block", "low", "high").sortWithinPartitions("block", "low", "high", "doc_id")
            .mapInArrow(_join_blocks(percent), "a bigint, b bigint"))


def keep_one_of_each(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """The documents without near duplicates: of each component, one row with the smallest id stays.

    Rows are told apart by a key of their own, so repeated rows and rows without an id are compared like any others.
    """
    out = new_run_dir(docs.sparkSession, "near_duplicates")
    keyed = write_table(docs.withColumn("__row", F.monotonically_increasing_id()), f"{out}/keyed")
    found = near_duplicates(keyed, n, percent, id_col="__row").select(F.col("doc_id").alias("__row"), "component_id")
    # Only components of several rows are looked at again.
    copied = write_table(found.where(F.col("__row") != F.col("component_id")), f"{out}/copied")
    first = copied.select(F.col("component_id").alias("__row"), "component_id").distinct()
    members = keyed.select("__row", "doc_id").join(copied.unionByName(first), "__row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    kept = members.groupBy("component_id").agg(F.min(order).alias("kept")).select(F.col("kept.__row").alias("__row"))
    extra = write_table(members.select("__row").join(kept, "__row", "left_anti"), f"{out}/extra")
    return keyed.join(extra, "__row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
