"""Keyed stream state: who first took each checkout session."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HELD = "held_purchase string, held_event string"


class FirstOfSession(StatefulProcessor):
    """Adds to each event what its session was taken by before this batch, and remembers the batch's first event.

    Times are whole microseconds. Rows pass through one by one, so a session with very many events needs no memory.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = handle.getValueState("taken", HELD)

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        self.taken.update((initialState["id"], None))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = self.taken.get() if self.taken.exists() else None
        purchase, event = tuple(held) if held else (None, None)
        first = None
        for row in rows:
            if row["stripe_session_id"] is not None:
                at = (row["received_at"], row["event_id"])
                first = at if first is None else min(first, at)
            values = row.asDict()
            del values["session"]
            yield Row(**values, held_purchase=purchase, held_event=event)
        if held is None and first is not None:
            self.taken.update((None, first[1]))


def with_holders(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """The stream of events with ``held_purchase`` and ``held_event``: what took the event's session before.

    ``purchases`` are read once, when the stream first starts; later batches and restarts only use the state.
    """
    spark = events.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    times = [f.name for f in events.schema.fields if isinstance(f.dataType, TimestampType)]
    # Events without a session are alone under a key that no session can have.
    key = F.coalesce("stripe_session_id", F.concat(F.lit("\u0001"), F.col("event_id"))).alias("session")
    plain = events.select(key, *[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in events.columns])
    on_record = (purchases.where(F.col("stripe_session_id").isNotNull())
                 .groupBy(F.col("stripe_session_id").alias("session")).agg(F.min("id").alias("id")))
    output = StructType([StructField(f.name, LongType() if f.name in times else f.dataType) for f in events.schema.fields])
    output = output.add("held_purchase", "string").add("held_event", "string")
    found = plain.groupBy("session").transformWithState(
        FirstOfSession(), output, "Append", "None", initialState=on_record.groupBy("session"))
    return found.select(*[F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in found.columns])
