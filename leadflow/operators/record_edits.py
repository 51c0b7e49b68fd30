"""Edits of single records from the staff's desk: changes, deletions and new records, in arrival order.

Requests hold ``_seq`` (arrival order, any type that sorts), ``op`` ('create', 'patch' or 'delete'), ``id``,
``_set`` (the columns the request mentions) and the values. Refused requests come back with a reason.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.expressions import SEGMENTS, in_set, stable_id, ts_lit
from leadflow.operators.merges import fold_onto, insert_defaults
from leadflow.operators.phone_holders import settle
from leadflow.operators.quality import new_records
from leadflow.sources.tables import checkpointed

CONTACT_COLUMNS = ["first_name", "last_name", "email", "phone", "tags", "notes"]
DEAL_COLUMNS = ["phone", "notes", "stage"]
PURCHASE_COLUMNS = ["full_name", "email", "phone", "product_name", "amount_paid", "currency"]
# What the shop sells unless a purchase says otherwise.
SHOP_DEFAULTS = {"product_name": "The Speed Blueprint (ebook)", "amount_paid": Decimal("65.00"), "currency": "usd"}


def edit_by_id(table: DataFrame, requests: DataFrame, as_of: str | datetime, allowed: list[str],
               scope: str | None = None, one_holder: bool = False, bucket_size: int = 1 << 16
               ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply patches and deletions as if one at a time in ``_seq`` order.

    A patch sets the ``allowed`` columns it mentions, NULL included, and stamps ``updated_at``; one that mentions
    none changes nothing. It is refused if its record is unknown or already deleted; with ``scope``, a request also
    has to name the record's own value of that column. With ``one_holder``, a patch may not set a phone (compared
    as text, the empty one included) that another record holds at that moment. Deleting an unknown record changes nothing.

    Returns ``(next_table, deleted ids, rejects)``; rejects are (_seq, id, reject_reason).
    """
    keys = ["id", scope] if scope else ["id"]
    named = requests.select("id").where(F.col("id").isNotNull()).distinct()
    known = table.select(*keys).join(named, "id", "left_semi").withColumn("__known", F.lit(True)).transform(checkpointed)
    deleted = (requests.where(F.col("op") == "delete").join(known, keys).groupBy("id")
               .agg(F.min("_seq").alias("__deleted_at")))
    wanted = F.array(*[F.lit(c) for c in allowed])
    patches = (requests.where(F.col("op") == "patch").select(*keys, "_seq", "_set", *allowed)
               .withColumn("_set", F.array_intersect("_set", wanted))
               .join(known, keys, "left").join(deleted, "id", "left")
               .withColumn("reject_reason", F.when(F.col("__known").isNull(), "unknown_id")
                           .when(F.col("__deleted_at") < F.col("_seq"), "deleted_id"))).transform(checkpointed)
    if one_holder:
        everywhere = F.lit("").alias("scope")
        moves = patches.where(F.col("reject_reason").isNull() & in_set(F.col("_set"), "phone")).select(
            "_seq", F.col("id").alias("holder"), everywhere, "phone")
        leaves = deleted.select(F.col("__deleted_at").alias("_seq"), F.col("id").alias("holder"), everywhere)
        accepted, _ = settle(table.select(F.col("id").alias("holder"), everywhere, "phone"), moves, leaves,
                             bucket_size=bucket_size)
        patches = patches.join(accepted, "_seq", "left").withColumn(
            "reject_reason", F.coalesce("reject_reason", F.when(~F.col("ok"), F.lit("phone_taken"))))
    rejects = patches.where(F.col("reject_reason").isNotNull()).select("_seq", "id", "reject_reason")
    applied = patches.where(F.col("reject_reason").isNull() & (F.size("_set") > 0))
    gone = deleted.select("id")
    return fold_onto(table.join(gone, "id", "left_anti"), applied, allowed, as_of), gone, rejects


def edit_deals(deals: DataFrame, requests: DataFrame, as_of: str | datetime, log: str
               ) -> tuple[DataFrame, DataFrame]:
    """Create, edit and delete deals; every request has to name one of the two segments, and a deal's own one.

    A created deal has the columns the request mentions and the defaults of new deals. ``log`` names where the
    requests come from; it makes new ids differ from those of other logs. Returns ``(next_deals, rejects)``.
    """
    bad = ~F.coalesce(F.col("segment").isin(SEGMENTS), F.lit(False))
    good = requests.where(~bad)
    edited, _, rejects = edit_by_id(deals, good, as_of, DEAL_COLUMNS, scope="segment")
    creates = good.where(F.col("op") == "create").select(
        "_seq", "segment", *DEAL_COLUMNS,
        F.array_append(F.array_intersect("_set", F.array(*[F.lit(c) for c in DEAL_COLUMNS])), F.lit("segment")).alias("_set"))
    new = new_records(deals.schema, creates, "deals", as_of, log).drop("_seq")
    refused = requests.where(bad).select("_seq", "id", F.lit("bad_segment").alias("reject_reason"))
    return edited.unionByName(new), rejects.unionByName(refused)


def edit_purchases(purchases: DataFrame, requests: DataFrame, as_of: str | datetime) -> tuple[DataFrame, DataFrame]:
    """Correct purchases by id and add new ones.

    Requests also hold ``event_id``, which new ids follow from, and all of a purchase's columns. A new purchase
    takes those it mentions and the shop's defaults for the rest. Of several new ones with the same checkout
    session only the first is added; those without a session always are. Returns ``(next_purchases, rejects)``.
    """
    edited, _, rejects = edit_by_id(purchases, requests, as_of, PURCHASE_COLUMNS)
    creates = requests.where(F.col("op") == "create")
    session = F.when(in_set(F.col("_set"), "stripe_session_id"), F.col("stripe_session_id"))
    first = (creates.where(session.isNotNull()).groupBy(session.alias("__session")).agg(F.min("_seq").alias("__first")))
    creates = creates.withColumn("__session", session).join(first, "__session", "left").where(
        F.col("__first").isNull() | (F.col("__first") == F.col("_seq")))
    defaults = {**insert_defaults("purchases", as_of), "created_at": ts_lit(as_of),
                **{c: F.lit(v) for c, v in SHOP_DEFAULTS.items()}}

    def value(name: str):
        default = defaults.get(name, F.lit(None))
        if name == "id":
            return stable_id("purchases", F.col("event_id"))
        return F.when(in_set(F.col("_set"), name), F.col(name)).otherwise(default) if name in creates.columns else default

    new = creates.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in purchases.schema.fields])
    return edited.unionByName(new), rejects
