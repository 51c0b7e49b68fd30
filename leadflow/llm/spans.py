"""Running a span finder over a column of texts, and summing its spans up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm import arrow_text as at

Span = tuple[str, int, int, bool]  # kind, start, end (code points, end exclusive), found by a fixed pattern
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])


def find_in_texts(docs: DataFrame, finder: Callable[[], Callable[[str], list[Span]]], id_col: str,
                  text_col: str) -> DataFrame:
    """(doc_id, spans) of every row; ``finder`` is called once in each task and gives the function for a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for batch in at.text_slices(batches):
            found = [find(text) if text else [] for text in batch.column("text").to_pylist()]
            flat = [dict(zip(("kind", "start", "end", "fixed"), s)) for spans in found for s in spans]
            offsets = pa.array(at.starts([len(spans) for spans in found]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(flat, SPAN))],
                names=["doc_id", "spans"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        run, "doc_id bigint, spans array<struct<kind:string,start:int,end:int,fixed:boolean>>")


def count_kind(kind: str) -> Column:
    """Spans of one kind that a fixed pattern found."""
    return F.size(F.filter("spans", lambda s: s["fixed"] & (s["kind"] == kind))).cast("long")


def written(kinds: tuple[str, ...], by_kind: bool, fixed_only: bool) -> Column:
    """Spans as kind:start:end, joined by commas; sorted by kind as listed and start, or by start first."""
    spans = F.filter("spans", lambda s: s["fixed"]) if fixed_only else F.col("spans")
    place = F.array(*[F.lit(k) for k in kinds])

    def keyed(s: Column) -> Column:
        kind = F.array_position(place, s["kind"])
        keys = [kind, s["start"]] if by_kind else [s["start"], kind]
        return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], s["end"].alias("end"),
                        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text"))

    return F.array_join(F.transform(F.array_sort(F.transform(spans, keyed)), lambda s: s["text"]), ",")
