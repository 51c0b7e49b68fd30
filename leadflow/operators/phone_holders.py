"""Who holds which phone while a batch of requests is applied in arrival order.

A request may set a record's phone only if no other record holds it at that moment, and an upsert
goes to the record that holds its phone, or inserts one. So requests depend on earlier ones:
a phone is free again once its holder has moved to another or is deleted.

All requests are judged together from a guess of which moves are accepted, then only those that a
changed decision can reach are judged again, until nothing changes. Every decision depends on
earlier requests only, so what remains is the result of applying them one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.ordering import last_before, running_sum
from leadflow.sources.tables import checkpointed

PHONE = ["scope", "phone"]
FOREVER = 1 << 60  # after every arrival number


def _before(points: DataFrame, bucket_size: int) -> DataFrame:
    """``before``: the phone that the record holds just before each point."""
    last = F.when(F.col("ok"), F.struct(F.col("phone").alias("v")))
    return (last_before(points, ["holder"], "_seq", last, "__last", bucket_size)
            .withColumn("before", F.when(F.col("__last").isNotNull(), F.col("__last")["v"]).otherwise(F.col("original")))
            .drop("__last"))


def _judged(points: DataFrame, claims: DataFrame | None, bucket_size: int) -> tuple[DataFrame, DataFrame | None]:
    """Each point that asks for a phone, with ``free``: whether nobody else holds it at that moment, as far as the
    decisions ``ok`` are right; and the claims that find their phone free for the first time."""
    s = _before(points, bucket_size)
    moved = s.where(F.col("ok") & ~F.col("before").eqNullSafe(F.col("phone")))
    row = ["scope", "phone", "_seq", "kind", "delta", "others", "holder", "ok"]
    nothing = {"kind": F.lit(1), "others": F.lit(0).cast("long"), "holder": F.lit(None).cast("string"), "ok": F.lit(True)}
    left = moved.withColumn("phone", F.col("before")).withColumns({**nothing, "delta": F.lit(-1)})
    taken = moved.withColumns({**nothing, "delta": F.lit(1)})
    asks = s.withColumns({"kind": F.lit(0), "delta": F.lit(0),
                          "others": F.col("at_start") - F.col("before").eqNullSafe(F.col("phone")).cast("long")})
    events = left.select(row).unionByName(taken.select(row)).unionByName(asks.select(row))
    if claims is not None:
        events = events.unionByName(claims.withColumns(
            {"kind": F.when(F.col("asks"), 0).otherwise(1), "delta": F.when(F.col("asks"), 0).otherwise(1),
             "others": F.col("at_start"), "holder": F.lit(None).cast("string"), "ok": F.lit(True)}).select(row))
    counted = running_sum(events.where(F.col("phone").isNotNull()), PHONE, ["_seq", "kind"], "delta", "__moved",
                          bucket_size).where(F.col("kind") == 0)
    counted = counted.withColumn("free", F.col("others") + F.col("__moved") <= 0)
    asked = counted.where(F.col("holder").isNotNull())
    if claims is None:
        return asked.select("_seq", "holder", "ok", "free"), None
    # The first claim that finds nobody inserts a record, which holds the phone from then on.
    first = (counted.where(F.col("holder").isNull() & F.col("free")).groupBy(PHONE)
             .agg(F.min("_seq").alias("inserted_at")))
    asked = asked.join(first, PHONE, "left").withColumn(
        "free", F.col("free") & (F.col("inserted_at").isNull() | (F.col("inserted_at") > F.col("_seq"))))
    return asked.select("_seq", "holder", "ok", "free"), first


def _reached(points: DataFrame, claims: DataFrame | None, changed: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """What has to be judged again: all that happens to the phones of records with a changed decision.

    Other records' points come along as far as they tell who holds these phones; they are judged again too, with
    the same result.
    """
    def phones(rows: DataFrame) -> DataFrame:
        return (rows.select("scope", F.explode(F.array("phone", "original")).alias("phone"))
                .where(F.col("phone").isNotNull()).distinct())

    touched = phones(points.join(changed.select("holder").distinct(), "holder", "left_semi")).transform(checkpointed)
    involved = (points.join(touched, PHONE, "left_semi").select("holder").unionByName(
        points.join(touched.withColumnRenamed("phone", "original"), ["scope", "original"], "left_semi").select("holder")))
    again = points.join(involved.distinct(), "holder", "left_semi")
    # A point on a phone outside the touched ones keeps its decision.
    again = again.join(touched.withColumn("judge", F.lit(True)), PHONE, "left")
    return again, claims.join(touched, PHONE, "left_semi") if claims is not None else None


def settle(records: DataFrame, moves: DataFrame, leaves: DataFrame | None = None, claims: DataFrame | None = None,
           bucket_size: int = 1 << 16) -> tuple[DataFrame, DataFrame | None]:
    """Decide every request on phones as if they were applied one at a time in ``_seq`` order.

    ``records`` (holder, scope, phone): the table before the batch; phones are compared within a scope.
    ``moves`` (_seq, holder, scope, phone): requests that set a phone, which may be NULL. ``leaves`` (_seq, holder,
    scope): at most one deletion for each record, after its last move. ``claims`` (_seq, scope, phone, new_id, asks):
    upserts; with ``asks`` they go to the phone's holder with the smallest id or else insert ``new_id``, without it
    they insert in any case.

    Returns ``accepted`` (_seq, ok) for the moves, and for asking claims (_seq, target, inserts).
    """
    points = moves.select("_seq", "holder", "scope", "phone")
    if leaves is not None:
        points = points.unionByName(leaves.select("_seq", "holder", "scope", F.lit(None).cast("string").alias("phone")))
    tracked = points.select("holder").distinct()
    asked = points.where(F.col("phone").isNotNull()).select(PHONE)
    if claims is not None:
        asked = asked.unionByName(claims.select(PHONE))
    # Two passes over the big table, each cut to what the batch names before anything is grouped.
    original = records.join(tracked, "holder", "left_semi").select("holder", F.col("phone").alias("original"))
    at_start = (records.join(asked.distinct(), PHONE, "left_semi")
                .join(tracked.withColumn("tracked", F.lit(True)), "holder", "left").groupBy(PHONE)
                .agg(F.count(F.lit(1)).alias("at_start"),
                     F.min(F.when(F.col("tracked").isNull(), F.col("holder"))).alias("stays"))).transform(checkpointed)

    def with_start(rows: DataFrame) -> DataFrame:
        return rows.join(at_start, PHONE, "left").withColumn("at_start", F.coalesce("at_start", F.lit(0).cast("long")))

    points = with_start(points.join(original, "holder")).withColumn(
        "guess", F.col("phone").isNull()
        | (F.col("at_start") - F.col("original").eqNullSafe(F.col("phone")).cast("long") <= 0)).transform(checkpointed)
    if claims is not None:
        claims = with_start(claims).transform(checkpointed)

    def decided(rows: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is None:
            return rows.withColumn("ok", F.col("guess"))
        return (rows.join(changes.select("_seq", F.col("ok").alias("changed")), "_seq", "left")
                .withColumn("ok", F.coalesce("changed", "guess")).drop("changed"))

    changes, turn = None, 0
    active, active_claims = points.withColumn("judge", F.lit(True)), claims
    while True:
        judged, _ = _judged(decided(active, changes), active_claims, bucket_size)
        flips = (judged.where(F.col("ok") != F.col("free"))
                 .select("_seq", "holder", F.col("free").alias("ok"), F.lit(turn).alias("turn")))
        if turn:
            flips = flips.join(active.where("judge").select("_seq"), "_seq", "left_semi")
        latest = flips if changes is None else changes.unionByName(flips).groupBy("_seq").agg(
            F.max_by(F.struct("holder", "ok"), "turn").alias("c"), F.max("turn").alias("turn")).select("_seq", "c.*", "turn")
        changes = latest.transform(checkpointed)
        changed = changes.where(F.col("turn") == turn)
        if changed.isEmpty():
            break
        active, active_claims = _reached(points, claims, changed)
        active, turn = active.transform(checkpointed), turn + 1

    final = decided(points, changes)
    accepted = final.join(moves.select("_seq"), "_seq", "left_semi").select("_seq", "ok")
    return accepted, None if claims is None else _targets(final, claims, at_start, bucket_size)


def _targets(points: DataFrame, claims: DataFrame, at_start: DataFrame, bucket_size: int) -> DataFrame:
    """(_seq, target, inserts): the record that each asking claim goes to.

    While records of the starting table hold a phone, the smallest id among them is the target. Those that never
    move stay, so only smaller ids that leave matter besides the smallest of them. After that a phone has one
    holder at a time. Every phone's targets thus follow each other, and a claim takes the last one before it.
    """
    # From when to when each moving record holds a phone; the first stretch starts before the batch.
    never = F.lit(FOREVER)
    first = points.groupBy("holder", "scope").agg(
        F.coalesce(F.min(F.when(F.col("ok"), F.col("_seq"))), never).alias("until"), F.first("original").alias("phone"))
    until = F.coalesce(F.lead("_seq").over(Window.partitionBy("holder").orderBy("_seq")), never)
    later = points.where("ok").select("scope", "phone", "holder", F.col("_seq").alias("since"), until.alias("until"))
    starters = (first.join(at_start.select(*PHONE, "stays"), PHONE)
                .where(F.col("stays").isNull() | (F.col("holder") < F.col("stays"))).select(*PHONE, "holder", "until")
                .unionByName(at_start.where(F.col("stays").isNotNull()).select(
                    *PHONE, F.col("stays").alias("holder"), never.alias("until"))))
    smaller = Window.partitionBy(PHONE).orderBy("holder").rowsBetween(Window.unboundedPreceding, -1)
    starters = starters.withColumn("since", F.coalesce(F.max("until").over(smaller), F.lit(-1).cast("long")))
    _, inserted = _judged(points, claims, bucket_size)
    inserted = (claims.join(inserted, PHONE).where(F.col("_seq") == F.col("inserted_at"))
                .select(*PHONE, F.col("new_id").alias("holder"), F.col("_seq").alias("since"),
                        never.alias("until")))
    turns = (starters.select(later.columns).unionByName(later).unionByName(inserted.select(later.columns))
             .where(F.col("phone").isNotNull() & (F.col("since") < F.col("until"))))
    # A record that is inserted by a claim is that claim's own target.
    events = (turns.select(*PHONE, (2 * F.col("since")).alias("at"), F.col("holder").alias("turn"),
                           F.lit(None).cast("string").alias("new_id"))
              .unionByName(claims.where("asks").select(
                  *PHONE, (2 * F.col("_seq") + 1).alias("at"),
                  F.lit(None).cast("string").alias("turn"), "new_id")))
    found = last_before(events, PHONE, "at", F.col("turn"), "__turn", 2 * bucket_size).where(F.col("new_id").isNotNull())
    seq = F.shiftright("at", 1)
    return found.select(seq.alias("_seq"), F.col("__turn").alias("target"),
                        (F.col("__turn") == F.col("new_id")).alias("inserts"))
