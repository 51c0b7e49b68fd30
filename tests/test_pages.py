"""Pages found by counting key ranges equal the slices of one sorted list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadflow.functions.ordering import numbered_page, sort_key


@pytest.mark.parametrize("ascending", [True, False])
def test_deep_pages_equal_slices_of_the_sorted_rows(spark, ascending):
    rows = [(None if i % 5 == 0 else i % 7, f"id{i % 60:02d}", i % 2) for i in range(120)] + [(3, "same", 0)] * 40
    df = spark.createDataFrame(rows, "k int, id string, other int").repartition(6)
    order = [sort_key("k", ascending), F.col("id").asc()]
    whole = [(r.k, r.id) for r in df.orderBy(*order).collect()]
    for offset in (0, 33, 77, 150, 158, 160, 500):
        got = numbered_page(df, ["k", "id"], order, 10, offset, shallow=0).orderBy("row_no").collect()
        assert [(r.k, r.id) for r in got] == whole[offset:offset + 10]
        assert [r.row_no for r in got] == list(range(1, len(got) + 1))
