"""Dividing documents into shards of nearly equal bytes, with equal texts kept together.

Longest processing time first: groups are sorted by size and go, one after the other, to
the shard with the fewest bytes, which a heap keeps at hand. Groups of one size are alike, so the driver
only sees how many groups there are of each size; Spark numbers the groups in order of size,
and a group's number tells its shard.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.ordering import global_row_number
from leadflow.llm.small_joins import join_listed
from leadflow.sources.tables import new_run_dir, write_table

SHARDS = 16
#: Texts with more than this fraction of all rows are joined by broadcast; there are fewer of them than this.
COMMON = 4096
SLOT_BUCKETS = 1024

PLACES = pa.schema([("of_bytes", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("shard", pa.int32())])


def _fill(loads: list[tuple[int, int]], size: int, groups: int) -> list[int]:
    """How many of ``groups`` equal groups each shard gets before fewer than one for each shard are left."""
    def given(level: int) -> list[int]:
        return [max(0, -((load - level) // size)) for load, _ in loads]

    low = min(loads)[0]
    high = low + groups * size + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if sum(given(middle)) <= groups else (low, middle)
    return given(low)


def longest_first(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """(size, first, last, shard) for (size, number of groups): groups numbered from 1, the largest first, and
    where they go. Each one goes to the least-loaded shard, of equals to the first.
    """
    loads = [(0, s) for s in range(shards)]
    places, number = [], 0
    for size, groups in sorted(sizes, reverse=True):
        got = [0] * shards
        if groups > shards:  # many equal groups raise the lower shards to one level; the heap deals the rest
            filled = _fill(loads, size, groups)
            for (_, shard), n in zip(loads, filled):
                got[shard] = n
            loads = [(load + n * size, shard) for (load, shard), n in zip(loads, filled)]
            heapq.heapify(loads)
        for _ in range(groups - sum(got)):
            load, shard = loads[0]
            heapq.heapreplace(loads, (load + size, shard))
            got[shard] += 1
        for shard, n in enumerate(got):
            if n:
                places.append((size, number + 1, number + n, shard))
                number += n
    return places


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row.

    ``size`` is the text's UTF-8 bytes plus 1; NULL counts as the empty text. Equal texts are one group and share
    a shard. ``slot`` numbers a shard's rows from 0 without gaps; repeated rows and rows without an id get their own.
    """
    spark = docs.sparkSession
    out = new_run_dir(spark, "sharding")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = write_table(docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), f"{out}/rows")
    same = ["text_hash", "text_crc32"]
    groups = rows.groupBy(*same).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    numbered = write_table(global_row_number(groups, [F.col("bytes").desc(), *map(F.col, same)], "number", "long"),
                           f"{out}/numbered")
    sizes = [tuple(r) for r in numbered.groupBy("bytes").count().collect()]
    columns = list(zip(*longest_first(sizes, shards))) or [[]] * 4
    places = spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, PLACES.types)], schema=PLACES))
    within = (F.col("bytes") == F.col("of_bytes")) & F.col("number").between(F.col("first"), F.col("last"))
    placed = write_table(join_listed(numbered, places, within, "inner").select(*same, "n", "shard"), f"{out}/placed")

    common = F.col("n") * COMMON > rows.count()
    known = rows.join(F.broadcast(placed.where(common).drop("n")), same, "left")
    others = known.where(F.col("shard").isNull()).drop("shard").join(placed.where(~common).drop("n"), same)
    sharded = known.where(F.col("shard").isNotNull()).unionByName(others).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SLOT_BUCKETS)))
    return number_slots(sharded).select("doc_id", "size", "text_crc32", "shard", "slot")


def number_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (shard, bucket, doc_id, text_hash) with ``slot``, counted bucket by bucket within each shard."""
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_hash"))
    return (rows.withColumn("own", own).join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("first") + F.col("own") - 1))
