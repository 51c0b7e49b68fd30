"""Deleting runs of lines that an earlier document, or an earlier place, already has.

The lines of all documents form sequences of line ids. Prefix doubling ranks every stretch of 1, 2, 4, ...
lines by sorting pairs of ranks of the stretches half as long: equal ranks are an interval of the
suffix array whose suffixes have at least that many lines in common. Two overlapping stretches then
identify a run of any length. A stretch that occurs once leaves the sorting at once, so each step
handles repeated text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.ordering import global_row_number
from leadflow.llm import arrow_text as at
from leadflow.llm.small_joins import join_listed
from leadflow.sources.tables import checkpointed, new_run_dir, write_table

LEAST_WORDS = 50
PLACE = ["doc_id", "text_hash", "seq"]
LINES = "doc_id bigint, text_hash bigint, seq int, line_no int, line bigint, ahead int, behind int"


def _lines(least_words: int):
    """Lines with words, numbered in their text, with the shortest run of ``least_words`` words from and up to each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.text_slices(batches):
            lines, offsets = at.split_lines(batch.column("text"))
            ids = lines.indices.to_numpy()
            _, inner = at.split_words(lines.dictionary)
            words = np.diff(inner)[ids]
            keep = words > 0
            line_no = (np.arange(len(ids)) - offsets[:-1][at.owner(offsets)])[keep]
            hashes = at.mix(at.word_hashes(lines)[keep]).view(np.int64)
            offsets = at.starts(keep)[offsets]
            text_of, total = at.owner(offsets), at.starts(words[keep])
            here = np.arange(len(line_no))
            stop = np.searchsorted(total, total[:-1] + least_words)
            ahead = np.where(stop <= offsets[1:][text_of], stop - here, 0)
            start = np.searchsorted(total, total[1:] - least_words, side="right") - 1
            behind = np.where(start >= offsets[:-1][text_of], here + 1 - start, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text_of)), batch.column("text_hash").take(pa.array(text_of)),
                 pa.array((here - offsets[:-1][text_of]).astype(np.int32)), pa.array(line_no.astype(np.int32)),
                 pa.array(hashes), pa.array(ahead.astype(np.int32)), pa.array(behind.astype(np.int32))],
                names=["doc_id", "text_hash", "seq", "line_no", "line", "ahead", "behind"])
    return run


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur at two places or more, with the first place."""
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE)).alias("first"))
            .where("n > 1").drop("n"))


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The places of repeated keys with the rank of their key in sorted order."""
    ranks = global_row_number(_repeated(rows, keys), [F.col(k) for k in keys], "rank", "long")
    return rows.join(ranks.drop("first"), keys).select(*PLACE, "rank").transform(checkpointed)


def _ahead(ranks: DataFrame, by, name: str) -> DataFrame:
    """Ranks by the place ``by`` lines before theirs."""
    return ranks.select("doc_id", "text_hash", (F.col("seq") - by).cast("int").alias("seq"), F.col("rank").alias(name))


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, text_hash, lines): numbers of the lines to delete in each text that has any."""
    texts = docs.select(F.coalesce(F.col("doc_id"), F.lit(-1 << 63)).cast("long").alias("doc_id"),
                        F.xxhash64("text").alias("text_hash"), "text")
    out = new_run_dir(docs.sparkSession, "line_dedup")
    lines = write_table(texts.mapInArrow(_lines(least_words), LINES).distinct(), f"{out}/lines")
    windows = lines.where("ahead > 0").select(*PLACE, F.col("ahead").alias("length")).unionByName(
        lines.where("behind > 0").select("doc_id", "text_hash", (F.col("seq") - F.col("behind") + 1).alias("seq"),
                                         F.col("behind").alias("length"))).distinct()
    longest = lines.agg(F.greatest(F.max("ahead"), F.max("behind"))).first()[0] or 0

    ranks, span, found = _ranked(lines.select(*PLACE, "line"), ["line"]), 1, None
    while span <= longest:
        # A run of span to 2 * span - 1 lines is told by its first and its last ``span`` lines.
        runs = windows.where((F.col("length") >= span) & (F.col("length") < 2 * span))
        last = ranks.select("doc_id", "text_hash", F.col("seq").alias("tail"), F.col("rank").alias("b"))
        runs = (runs.join(ranks.withColumnRenamed("rank", "a"), PLACE)
                .withColumn("tail", (F.col("seq") + F.col("length") - span).cast("int"))
                .join(last, ["doc_id", "text_hash", "tail"]))
        same = ["length", "a", "b"]
        later = runs.join(_repeated(runs, same), same).where(F.struct(*PLACE) != F.col("first"))
        later = later.select(*PLACE, "length").transform(checkpointed)
        found = later if found is None else found.unionByName(later)
        pairs = ranks.withColumnRenamed("rank", "a").join(_ahead(ranks, span, "b"), PLACE)
        span *= 2
        if span <= longest:
            ranks = _ranked(pairs, ["a", "b"])
    if found is None:
        found = windows.limit(0)
    gone = found.select("doc_id", "text_hash", F.explode(F.sequence("seq", F.col("seq") + F.col("length") - 1))
                        .alias("seq")).distinct()
    return write_table(lines.join(gone, PLACE).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_list("line_no")).alias("lines")), f"{out}/gone")


def delete_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with ``text`` freed of repeated runs, and ``deleted_lines``, the numbers of the lines that went.

    A run is a sequence of whole lines with ``least_words`` words or more in all; lines without words do not
    interrupt it and are never deleted. The copy in the smallest doc_id stays, and within a text the first one.
    Rows that are equal in id and text are one document and are treated alike; rows without an id come first.
    NULL texts stay NULL. A column named ``deleted_lines`` is replaced.
    """
    gone = repeated_lines(docs, least_words).select(
        F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__text"), F.col("lines").alias("__lines"))
    keyed = docs.drop("deleted_lines").withColumns({
        "__doc": F.coalesce(F.col("doc_id"), F.lit(-1 << 63)).cast("long"), "__text": F.xxhash64("text")})
    joined = join_listed(keyed, gone, ["__doc", "__text"], "left")
    kept = F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains("__lines", i))
    return joined.withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(
        F.array_join(kept, "\n"))).withColumn(
        "deleted_lines", F.coalesce("__lines", F.array().cast("array<int>"))).drop("__doc", "__text", "__lines")
