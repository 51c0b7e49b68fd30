"""Ordering helpers: total sort keys, numbered top-n lists and distributed ranks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.sources.tables import checkpointed


def sort_key(col: str | Column, ascending: bool = True, nulls_first: bool | None = None) -> Column:
    """A sort key with explicit NULL placement.

    The default follows the database convention the listings were written
    against: NULL last when ascending, NULL first when descending.
    """
    c = F.col(col) if isinstance(col, str) else col
    if nulls_first is None:
        nulls_first = not ascending
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def numbered_top(df: DataFrame, order: list[Column], n: int, offset: int = 0,
                 number_col: str = "row_no") -> DataFrame:
    """The rows at positions ``offset+1 .. offset+n`` of a total order, numbered from 1.

    The sort and limit run as one distributed top-(offset+n); the numbering
    window only ever sees those at most ``n`` rows.
    """
    top = df.orderBy(*order)
    if offset:
        top = top.offset(offset)
    top = top.limit(n)
    numbered = top.withColumn(number_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(number_col, *df.columns)


def with_scalars(small: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of a small, bounded frame.

    Both inputs are bounded (a page or preview and a one-row aggregate), so
    they are stacked and the scalar values spread by an unpartitioned window
    over those few rows; no join is planned.
    """
    marker = "__scalar_row"
    names = scalars.columns
    stacked = (small.withColumn(marker, F.lit(False))
               .unionByName(scalars.withColumn(marker, F.lit(True)), allowMissingColumns=True))
    w = Window.partitionBy(F.lit(0))
    spread = stacked.select(
        *[c for c in small.columns if c not in names],
        *[F.max(F.when(F.col(marker), F.col(c))).over(w).alias(c) for c in names],
        marker)
    return spread.where(~F.col(marker)).drop(marker)


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Number every row of ``df`` by ``order`` (1-based, of type ``kind``) without a single-task window.

    Rows are range-partitioned and sorted; each partition numbers its rows
    locally, and a per-partition count (one row per partition, a proven bound)
    gives each partition its starting offset. The sorted, locally numbered rows
    are checkpointed so both passes see the same partitioning.
    """
    local = (df.orderBy(*order)
             .withColumn("__pid", F.spark_partition_id())
             .withColumn("__mid", F.monotonically_increasing_id()))
    local = local.withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33) + 1)
    local = local.transform(checkpointed)
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("__offset"))
    numbered = local.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast(kind))
    return numbered.drop("__pid", "__mid", "__local", "__offset")


def numbered_page(df: DataFrame, keys: list[str], order: list[Column], n: int, offset: int,
                  shallow: int = 10_000) -> DataFrame:
    """``numbered_top`` for pages at any depth; ``order`` sorts by the columns ``keys``.

    Up to position ``shallow`` a distributed top-n is cheapest. Deeper, only the keys are
    dealt to ranges of the order and the ranges counted, so only the one or two ranges that hold the page
    are sorted; the page's rows are then read by their keys.
    """
    if offset + n <= shallow:
        return numbered_top(df, order, n, offset)
    ranged = (df.select(*keys).repartitionByRange(*order).withColumn("__range", F.spark_partition_id())
              .transform(checkpointed))
    before, first, holding = 0, 0, []
    for part, size in sorted(ranged.groupBy("__range").count().collect()):
        if before < offset + n and before + size > offset:
            first = first if holding else before
            holding.append(part)
        before += size
    near = global_row_number(ranged.where(F.col("__range").isin(holding)).drop("__range"), order, "__place", "long")
    start = offset - first
    page = near.where((F.col("__place") > start) & (F.col("__place") <= start + n))
    names = page.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct().transform(checkpointed)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    # Repeated rows can stand on both sides of the page's start.
    skip = near.where(F.col("__place") <= start).join(F.broadcast(names), same, "left_semi").count()
    return numbered_top(df.join(F.broadcast(names), same, "left_semi"), order, n, skip)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into a single row, without a join.

    The rows are stacked (each fills only its own columns) and one global
    aggregate keeps each column's non-NULL value.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def _bucketed(df: DataFrame, order_col: str, bucket_size: int) -> DataFrame:
    return df.withColumn("__bucket", F.floor(F.col(order_col) / F.lit(bucket_size)))


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                bucket_size: int = 1 << 16) -> DataFrame:
    """Per key, the sum of ``value`` over rows up to and including this one in ``order``.

    The first ``order`` column must be numeric; rows are cut into buckets of
    ``bucket_size`` of it, so a key with a huge number of rows is spread over
    many tasks. Each bucket sums locally; a window over the per-bucket totals
    (one row per key and bucket) gives each bucket its starting offset.
    """
    b = _bucketed(df, order[0], bucket_size)
    local = b.withColumn("__local", F.sum(value).over(
        Window.partitionBy(*keys, "__bucket").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = b.groupBy(*keys, "__bucket").agg(F.sum(value).alias("__total"))
    offsets = totals.select(*keys, "__bucket", F.coalesce(F.sum("__total").over(
        Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__offset"))
    return (local.join(offsets, [*keys, "__bucket"])
            .withColumn(out, F.col("__offset") + F.col("__local"))
            .drop("__bucket", "__local", "__offset"))


def last_before(df: DataFrame, keys: list[str], order_col: str, value: Column, out: str,
                bucket_size: int = 1 << 16) -> DataFrame:
    """Per key, the last non-NULL ``value`` among rows strictly before this one by ``order_col``.

    Bucketed like ``running_sum``: the last value inside the row's own bucket,
    else the last value of the nearest earlier bucket that has one.
    """
    b = _bucketed(df.withColumn("__v", value), order_col, bucket_size)
    local = b.withColumn("__in", F.last("__v", ignorenulls=True).over(
        Window.partitionBy(*keys, "__bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)))
    # One row per key and bucket: the bucket's last value, then the last one
    # carried from earlier buckets by a window over these few rows.
    ends = b.groupBy(*keys, "__bucket").agg(
        F.max_by("__v", F.when(F.col("__v").isNotNull(), F.col(order_col))).alias("__end"))
    carry = ends.select(*keys, "__bucket", F.last("__end", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry"))
    return (local.join(carry, [*keys, "__bucket"], "left")
            .withColumn(out, F.coalesce(F.col("__in"), F.col("__carry")))
            .drop("__v", "__bucket", "__in", "__carry"))
