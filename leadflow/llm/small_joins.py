"""Joining long texts with short lists of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_ROWS = 500_000


def join_listed(docs: DataFrame, listed: DataFrame, on: str | list[str] | Column, how: str,
                most: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """Join ``docs`` with a written table of short rows without moving the texts, if the table is small.

    The rows are counted first: up to ``most`` they are sent to every executor, beyond it both sides
    are shuffled by the key.
    """
    small = listed.count() <= most
    return docs.join(F.broadcast(listed) if small else listed, on, how)
