"""Keyed merges, patches and deletes that produce a table's next state.

A change row carries the target's columns plus ``_seq`` (arrival order) and
``_set`` (the columns the request mentions). A column not in ``_set`` is
absent, even when NULL; a mentioned NULL clears the value. Results equal
applying the accepted changes one at a time in ``_seq`` order.

Batches are folded rather than replayed: per key, each column takes the
value of the last change that mentions it, found with
``max_by(struct(value), when(mentioned, _seq))``. The struct wrapper keeps a
mentioned NULL apart from "never mentioned". The fold is an ordinary grouped
aggregate with a map-side partial step, so a key that receives a third of a
batch is reduced before the shuffle. Changes without a key are split off
first and keyed by their own ``_seq`` so they never collapse into one group.

Parquet has no row-level updates, so every merge returns the whole next
table for the caller to write to a new location.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.sources.tables import checkpointed
from leadflow.functions.expressions import SEGMENTS, as_instant, in_set, stable_id, ts_lit
from leadflow.operators.phone_holders import settle
from leadflow.sources.schemas import LEADS, columns

LEAD_CHANGE_COLUMNS = ["first_name", "last_name", "email", "phone", "goals", "source",
                       "lead_status", "notes", "tags", "sport", "athlete_age", "age"]
# Columns a segment's leads do not have; a request naming one is refused.
FOREIGN_COLUMNS = {"athlete": ["age"], "lifestyle": ["sport", "athlete_age"]}
CONTACT_CHANGE_COLUMNS = ["first_name", "last_name", "email", "phone", "tags", "notes"]
BOOKING_PATCH_COLUMNS = ["booking_date", "booking_time", "status", "notes"]


def insert_defaults(table: str, as_of: str | datetime) -> dict[str, Column]:
    """Values of columns a new row does not supply."""
    now = ts_lit(as_of)
    empty_tags = F.array().cast("array<string>")
    common = {"created_at": now, "updated_at": now}
    if table == "leads":
        return {**common, "lead_status": F.lit("New"), "tags": empty_tags, "opted_out": F.lit(False)}
    if table == "contacts":
        return {**common, "is_active_member": F.lit(False), "tags": empty_tags, "opted_out": F.lit(False)}
    if table == "purchases":
        return {"delivery_status": F.lit("Pending"), "download_accessed": F.lit(False),
                "refunded": F.lit(False)}
    raise ValueError(f"no insert defaults for {table}")


def new_row_id(table: str, log: str, as_of: str | datetime, seq: Column) -> Column:
    """Id of the row that request ``seq`` of a log inserts.

    Arrival numbers may start again in another log or batch, so the log's name and the batch's
    instant count too. A retry with the same instant gives the same ids.
    """
    return stable_id(table, F.lit(log), F.lit(as_instant(as_of).astimezone(timezone.utc).isoformat()), seq)


def _fold_aggs(value_cols: list[str]) -> list[Column]:
    return [F.max_by(F.struct(F.col(c).alias("v")), F.when(in_set(F.col("_set"), c), F.col("_seq")))
            .alias(f"__f_{c}") for c in value_cols]


def _folded(c: str, otherwise: Column) -> Column:
    f = F.col(f"__f_{c}")
    return F.when(f.isNotNull(), f["v"]).otherwise(otherwise)


def segment_rejects(changes: DataFrame) -> Column:
    """bad_segment / bad_column reason of a lead request, else NULL."""
    seg = F.col("segment")
    bad_col = F.lit(False)
    for s, cols in FOREIGN_COLUMNS.items():
        for c in cols:
            bad_col = bad_col | ((seg == s) & in_set(F.col("_set"), c))
    return (F.when(~F.coalesce(seg.isin(SEGMENTS), F.lit(False)), F.lit("bad_segment"))
            .when(bad_col, F.lit("bad_column")))


def keyed_upsert(target: DataFrame, changes: DataFrame, table: str, scope: list[str], key: str,
                 value_cols: list[str], as_of: str | datetime, log: str) -> tuple[DataFrame, DataFrame]:
    """Update the target row with the same scope and key, else insert one; per change, in order.

    A change is keyed when ``key`` is mentioned, non-NULL and non-empty. Keyed
    changes fold per (scope, key): a key no target row holds is inserted by
    its first change and updated by the rest. When several target rows share
    a key the smallest id is the one updated. Every other change inserts a row.

    ``log`` names where the changes come from; it makes new ids differ from those of other logs.

    Returns ``(next_table, inserted)`` where ``inserted`` holds, for each
    inserted row, its new ``id`` and the ``_seq`` of the change that inserted it.
    """
    now = ts_lit(as_of)
    kv = F.col(key)
    keyed = in_set(F.col("_set"), key) & kv.isNotNull() & (kv != "")
    ch = changes.select(*scope, "_seq", "_set", *value_cols,
                        F.when(keyed, kv).alias("__key"),
                        F.when(~keyed, F.col("_seq")).alias("__solo"))
    folds = (ch.groupBy(*scope, "__key", "__solo")
             .agg(F.min("_seq").alias("__first"), *_fold_aggs(value_cols)))

    holders = (target.where(kv.isNotNull() & (kv != ""))
               .select(*scope, kv.alias("__key"), F.col("id"))
               .join(folds.where(F.col("__key").isNotNull()).select(*scope, "__key"), scope + ["__key"],
                     "left_semi")
               .groupBy(*scope, "__key").agg(F.min("id").alias("__target")))
    # One row per batch key: computed once and reused by the update and insert branches.
    matched = folds.join(holders, scope + ["__key"], "left").transform(checkpointed)

    updates = matched.where(F.col("__target").isNotNull()).drop(*scope, "__key", "__solo", "__first")
    t = target.join(updates, target["id"] == updates["__target"], "left")
    hit = F.col("__target").isNotNull()
    updated = t.select(*[
        (_folded(c, F.col(c)) if c in value_cols else
         F.when(hit, now).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
        for c in target.columns])

    defaults = insert_defaults(table, as_of)
    fresh = matched.where(F.col("__target").isNull())
    new_id = new_row_id(table, log, as_of, F.col("__first"))
    scope_set = set(scope)
    inserted_rows = fresh.select(*[
        (new_id if c == "id" else
         F.col(c) if c in scope_set else
         _folded(c, defaults.get(c, F.lit(None))) if c in value_cols else
         defaults.get(c, F.lit(None))).cast(target.schema[c].dataType).alias(c)
        for c in target.columns])
    inserted = fresh.select(new_id.alias("id"), F.col("__first").alias("_seq"))
    return updated.unionByName(inserted_rows), inserted


def upsert_leads(leads: DataFrame, changes: DataFrame, as_of: str | datetime
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply lead upserts by (segment, phone).

    Returns ``(next_leads, inserting_changes, rejects)``. ``inserting_changes``
    are the change rows that created a lead, with the new ``lead_id``, as they
    were when inserted (for the contact sync). ``rejects`` holds
    ``(_seq, reject_reason)`` for requests with a bad segment or column.
    """
    ups = changes.where(F.col("op") == "upsert").withColumn("__reason", segment_rejects(changes))
    rejects = ups.where(F.col("__reason").isNotNull()).select("_seq", F.col("__reason").alias("reject_reason"))
    ok = ups.where(F.col("__reason").isNull())
    nxt, inserted = keyed_upsert(leads, ok, "leads", ["segment"], "phone", LEAD_CHANGE_COLUMNS, as_of,
                                 "lead_changes")
    inserting = ok.drop("lead_id").join(inserted.withColumnRenamed("id", "lead_id"), "_seq")
    return nxt, inserting.select("_seq", "segment", "lead_id", "_set", *LEAD_CHANGE_COLUMNS), rejects


def sync_contacts(contacts: DataFrame, inserting: DataFrame, as_of: str | datetime) -> DataFrame:
    """Upsert a contact by phone for each newly inserted lead, in ``_seq`` order.

    The contact becomes a 'Lead' of the change's segment, the segment's lead-id
    column takes the new lead id (the other is kept), and names, email and
    phone are written when the change mentions them.
    """
    seg = F.col("segment")
    extra = F.array(F.lit("contact_type"), F.lit("segment"),
                    F.when(seg == "athlete", F.lit("athlete_lead_id")).otherwise(F.lit("lifestyle_lead_id")))
    ch = inserting.select(
        "_seq", F.array_union(F.coalesce(F.col("_set"), F.array().cast("array<string>")), extra).alias("_set"),
        "first_name", "last_name", "email", "phone",
        F.lit("Lead").alias("contact_type"), seg.alias("segment"),
        F.when(seg == "athlete", F.col("lead_id")).alias("athlete_lead_id"),
        F.when(seg == "lifestyle", F.col("lead_id")).alias("lifestyle_lead_id"))
    cols = ["first_name", "last_name", "email", "phone", "contact_type", "segment",
            "athlete_lead_id", "lifestyle_lead_id"]
    nxt, _ = keyed_upsert(contacts, ch, "contacts", [], "phone", cols, as_of, "lead_changes")
    return nxt


def upsert_contacts(contacts: DataFrame, changes: DataFrame, as_of: str | datetime) -> DataFrame:
    """Apply contact upserts by exact phone; leads are not touched."""
    allowed = F.array(*[F.lit(c) for c in CONTACT_CHANGE_COLUMNS])
    ch = changes.select("_seq", F.array_intersect(F.col("_set"), allowed).alias("_set"),
                        *CONTACT_CHANGE_COLUMNS)
    nxt, _ = keyed_upsert(contacts, ch, "contacts", [], "phone", CONTACT_CHANGE_COLUMNS, as_of, "contact_changes")
    return nxt


def conform_lead_changes(changes: DataFrame, as_of: str | datetime) -> DataFrame:
    """Upsert requests as typed lead rows: mentioned columns as sent, absent ones defaulted."""
    defaults = insert_defaults("leads", as_of)
    lead_schema = {f.name: f.dataType for f in LEADS.fields}
    out = []
    for c in columns("leads"):
        if c == "id":
            e = new_row_id("leads", "lead_changes", as_of, F.col("_seq"))
        elif c == "segment":
            e = F.col("segment")
        elif c in LEAD_CHANGE_COLUMNS:
            e = F.when(in_set(F.col("_set"), c), F.col(c)).otherwise(defaults.get(c, F.lit(None)))
        else:
            e = defaults.get(c, F.lit(None))
        out.append(e.cast(lead_schema[c]).alias(c))
    return changes.where(F.col("op") == "upsert").select("_seq", *out)


def _named_leads(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """(lead_id, segment, __known) for the leads a request batch names.

    The table is first cut to the ids the batch mentions (a semi-join whose
    small side Spark can broadcast), so a batch check never shuffles the whole
    leads table.
    """
    named = requests.where(F.col("lead_id").isNotNull()).select(F.col("lead_id").alias("id")).distinct()
    return (leads.select("id", "segment").join(named, "id", "left_semi")
            .select(F.col("id").alias("lead_id"), "segment", F.lit(True).alias("__known")))


def validate_lead_changes(changes: DataFrame, leads: DataFrame) -> DataFrame:
    """(_seq, reject_reason): the first rule each request breaks, against the pre-batch leads."""
    op = F.col("op")
    targeted = op.isin("patch", "delete")
    known = _named_leads(leads, changes)
    phone_req = (changes.where((op == "patch") & in_set(F.col("_set"), "phone") & F.col("phone").isNotNull())
                 .select("segment", "phone").distinct())
    holders = (leads.where(F.col("phone").isNotNull()).select("segment", "phone", "id")
               .join(phone_req, ["segment", "phone"], "left_semi")
               .groupBy("segment", "phone")
               .agg(F.count(F.lit(1)).alias("__n"), F.min("id").alias("__holder")))
    j = (changes.join(known, ["lead_id", "segment"], "left")
         .join(holders, ["segment", "phone"], "left"))
    taken = ((op == "patch") & in_set(F.col("_set"), "phone") & F.col("phone").isNotNull()
             & ((F.col("__n") >= 2) | ((F.col("__n") == 1) & (F.col("__holder") != F.col("lead_id")))))
    seg_reason = segment_rejects(j)
    reason = (F.when(~F.coalesce(op.isin("upsert", "patch", "delete"), F.lit(False)), F.lit("bad_op"))
              .when(seg_reason == "bad_segment", F.lit("bad_segment"))
              .when(targeted & F.col("lead_id").isNull(), F.lit("missing_id"))
              .when(targeted & F.col("__known").isNull(), F.lit("unknown_id"))
              .when(seg_reason == "bad_column", F.lit("bad_column"))
              .when(F.coalesce(taken, F.lit(False)), F.lit("phone_taken")))
    return j.select("_seq", reason.alias("reject_reason"))


def _lead_phones(leads: DataFrame) -> DataFrame:
    """Leads as holders of phones, which are compared within a segment."""
    return leads.select(F.col("id").alias("holder"), F.col("segment").alias("scope"), "phone")


def patch_leads(leads: DataFrame, changes: DataFrame, as_of: str | datetime,
                bucket_size: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """Apply partial lead updates by (id, segment); unknown ids are refused, never inserted.

    Returns ``(next_leads, rejects)`` with ``rejects`` as ``(_seq, reject_reason)``.
    """
    now = ts_lit(as_of)
    patches = changes.where(F.col("op") == "patch")
    known = _named_leads(leads, patches)
    p = patches.join(known, ["lead_id", "segment"], "left")
    seg_reason = segment_rejects(p)
    static = (F.when(seg_reason == "bad_segment", F.lit("bad_segment"))
              .when(F.col("lead_id").isNull(), F.lit("missing_id"))
              .when(F.col("__known").isNull(), F.lit("unknown_id"))
              .when(seg_reason == "bad_column", F.lit("bad_column")))
    p = p.withColumn("__reason", static)
    valid = p.where(F.col("__reason").isNull())
    phone_moves = valid.where(in_set(F.col("_set"), "phone")).select(
        "_seq", F.col("lead_id").alias("holder"), F.col("segment").alias("scope"), "phone")
    acceptance, _ = settle(_lead_phones(leads), phone_moves, bucket_size=bucket_size)
    judged = (valid.join(acceptance, "_seq", "left")
              .withColumn("__reason", F.when(F.col("ok") == F.lit(False), F.lit("phone_taken"))))
    rejects = (p.where(F.col("__reason").isNotNull()).select("_seq", F.col("__reason").alias("reject_reason"))
               .unionByName(judged.where(F.col("__reason").isNotNull())
                            .select("_seq", F.col("__reason").alias("reject_reason"))))
    accepted = judged.where(F.col("__reason").isNull())
    folds = accepted.groupBy("lead_id").agg(*_fold_aggs(LEAD_CHANGE_COLUMNS))
    t = leads.join(folds, leads["id"] == folds["lead_id"], "left")
    hit = F.col("lead_id").isNotNull()
    nxt = t.select(*[
        (_folded(c, F.col(c)) if c in LEAD_CHANGE_COLUMNS else
         F.when(hit, now).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
        for c in leads.columns])
    return nxt, rejects


def patch_by_id(df: DataFrame, changes: DataFrame, as_of: str | datetime,
                allowed: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Partial update by id for any table (contacts, deals, purchases, ...).

    ``changes`` holds ``id``, ``_seq``, ``_set`` and the values. Mentioned
    columns take the last mentioning change's value, NULL included; ``allowed``
    limits which columns a change may set (default: all but id). A change for
    an unknown id is refused, never inserted. Tables with ``updated_at`` get it
    stamped on patched rows. Returns ``(next_table, rejects)``.
    """
    cols = [c for c in (allowed or df.columns) if c != "id" and c in changes.columns]
    keep = F.array(*[F.lit(c) for c in cols])
    named = changes.where(F.col("id").isNotNull()).select("id").distinct()
    known = df.select("id").join(named, "id", "left_semi").select("id", F.lit(True).alias("__known"))
    ch = (changes.select("id", "_seq", F.array_intersect(F.col("_set"), keep).alias("_set"), *cols)
          .join(known, "id", "left"))
    rejects = ch.where(F.col("__known").isNull()).select("_seq", "id", F.lit("unknown_id").alias("reject_reason"))
    accepted = ch.where(F.col("__known").isNotNull() & (F.size("_set") > 0))
    return fold_onto(df, accepted, cols, as_of), rejects


def fold_onto(df: DataFrame, accepted: DataFrame, cols: list[str], as_of: str | datetime) -> DataFrame:
    """``df`` with each of ``cols`` as the last accepted change of the row's id that mentions it says."""
    folds = accepted.groupBy(F.col("id").alias("__pid")).agg(*_fold_aggs(cols))
    t = df.join(folds, df["id"] == folds["__pid"], "left")
    hit = F.col("__pid").isNotNull()
    stamp = ts_lit(as_of)
    return t.select(*[
        (_folded(c, F.col(c)) if c in cols else
         F.when(hit, stamp).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
        for c in df.columns])


def delete_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove rows whose id is in ``ids`` (first column); unknown ids change nothing."""
    gone = ids.select(F.col(ids.columns[0]).alias("id")).where(F.col("id").isNotNull())
    return df.join(gone, "id", "left_anti")


def patch_bookings(bookings: DataFrame, changes: DataFrame, as_of: str | datetime,
                   deletes_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply booking patches (date, time, status, notes only) and, optionally, deletes.

    A patch of an id that does not exist at its moment is refused; with
    ``deletes_first`` (the full edit log) a patch after the booking's delete
    is refused too and deleted bookings are removed. A patch naming none of
    the four columns changes nothing. Returns ``(next_bookings, rejects)``.
    """
    now = ts_lit(as_of)
    allowed = F.array(*[F.lit(c) for c in BOOKING_PATCH_COLUMNS])
    named = changes.where(F.col("booking_id").isNotNull()).select(F.col("booking_id").alias("id")).distinct()
    ids = (bookings.select("id").join(named, "id", "left_semi")
           .select(F.col("id").alias("booking_id"), F.lit(True).alias("__known")))
    first_delete = (changes.where(F.col("op") == "delete").groupBy("booking_id")
                    .agg(F.min("_seq").alias("__deleted_at")))
    patches = (changes.where(F.col("op") == "patch")
               .withColumn("_set", F.array_intersect(F.col("_set"), allowed))
               .join(ids, "booking_id", "left"))
    if deletes_first:
        patches = patches.join(first_delete, "booking_id", "left")
        gone = F.col("__deleted_at").isNotNull() & (F.col("__deleted_at") < F.col("_seq"))
        reason = (F.when(F.col("__known").isNull(), F.lit("unknown_id"))
                  .when(gone, F.lit("deleted_id")))
    else:
        reason = F.when(F.col("__known").isNull(), F.lit("unknown_id"))
    patches = patches.withColumn("__reason", reason)
    rejects = patches.where(F.col("__reason").isNotNull()).select(
        "_seq", "booking_id", F.col("__reason").alias("reject_reason"))
    accepted = patches.where(F.col("__reason").isNull() & (F.size("_set") > 0))
    folds = accepted.groupBy("booking_id").agg(*_fold_aggs(BOOKING_PATCH_COLUMNS))
    base = bookings
    if deletes_first:
        base = base.join(first_delete.select(F.col("booking_id").alias("id")), "id", "left_anti")
    t = base.join(folds, base["id"] == folds["booking_id"], "left")
    hit = F.col("booking_id").isNotNull()
    nxt = t.select(*[
        (_folded(c, F.col(c)) if c in BOOKING_PATCH_COLUMNS else
         F.when(hit, now).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
        for c in bookings.columns])
    return nxt, rejects


def delete_leads(leads: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove leads named (id and segment) by delete requests; returns (next, deleted ids)."""
    dels = (changes.where((F.col("op") == "delete") & F.col("lead_id").isNotNull())
            .select(F.col("lead_id").alias("id"), "segment").distinct())
    deleted = leads.select("id", "segment").join(dels, ["id", "segment"], "left_semi").select("id")
    return leads.join(dels, ["id", "segment"], "left_anti"), deleted


def clear_references(child: DataFrame, fk_cols: list[str], deleted_ids: DataFrame,
                     as_of: str | datetime | None) -> tuple[DataFrame, DataFrame]:
    """NULL foreign keys that point at deleted rows; keep every child row.

    Returns ``(next_child, cleared)`` with ``cleared`` as (id, col, old_lead_id).
    ``updated_at`` is stamped on changed rows when the table has one.
    """
    gone = deleted_ids.select(F.col("id").alias("__gone")).distinct()
    out = child
    hit_any: Column = F.lit(False)
    cleared = None
    for c in fk_cols:
        flag = f"__hit_{c}"
        out = (out.join(gone.withColumnRenamed("__gone", flag + "_id"),
                        out[c] == F.col(flag + "_id"), "left")
               .withColumn(flag, F.col(flag + "_id").isNotNull()).drop(flag + "_id"))
        part = out.where(F.col(flag)).select("id", F.lit(c).alias("col"), F.col(c).alias("old_lead_id"))
        cleared = part if cleared is None else cleared.unionByName(part)
        hit_any = hit_any | F.col(flag)
    stamp = "updated_at" in child.columns and as_of is not None
    nxt = out.select(*[
        (F.when(F.col(f"__hit_{c}"), F.lit(None)).otherwise(F.col(c)).cast(child.schema[c].dataType)
         if c in fk_cols else
         F.when(hit_any, ts_lit(as_of)).otherwise(F.col(c)) if (c == "updated_at" and stamp) else
         F.col(c)).alias(c)
        for c in child.columns])
    return nxt, cleared


def backfill_contacts(contacts: DataFrame, leads: DataFrame, as_of: str | datetime,
                      run_tag: str = "") -> DataFrame:
    """Add a contact for each lead whose phone no contact has; existing contacts, then athletes, win.

    Offers are ordered athletes first, then by lead id; per phone only the
    first offer can be added, and only when no contact holds that exact phone.
    Leads without a phone are always added.
    """
    now = ts_lit(as_of)
    seg = F.col("segment")
    offer = F.struct("id", "segment", "first_name", "last_name", "email", "phone")
    rank = F.struct(F.when(seg == "athlete", 0).otherwise(1).alias("r"), F.col("id").alias("i"))
    keyed = (leads.where(F.col("phone").isNotNull())
             .groupBy("phone").agg(F.min_by(offer, rank).alias("o"))
             .join(contacts.where(F.col("phone").isNotNull()).select("phone"), "phone", "left_anti")
             .select("o.*"))
    offers = keyed.unionByName(leads.where(F.col("phone").isNull())
                               .select("id", "segment", "first_name", "last_name", "email", "phone"))
    defaults = insert_defaults("contacts", as_of)
    made = {
        "id": stable_id("contacts", F.lit(run_tag), now, F.col("id")),
        "first_name": F.col("first_name"), "last_name": F.col("last_name"),
        "email": F.col("email"), "phone": F.col("phone"),
        "contact_type": F.lit("Lead"), "segment": seg,
        "athlete_lead_id": F.when(seg == "athlete", F.col("id")),
        "lifestyle_lead_id": F.when(seg == "lifestyle", F.col("id")),
    }
    new = offers.select(*[
        made.get(c, defaults.get(c, F.lit(None))).cast(contacts.schema[c].dataType).alias(c)
        for c in contacts.columns])
    return contacts.unionByName(new)


def upsert_settings(settings: DataFrame | None, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold toggle requests into settings: the last accepted write per key wins.

    A request without a key (NULL or empty) is refused; a NULL value means
    false. Returns ``(next_settings, rejects)``.
    """
    toggles = actions.where(F.col("action") == "toggle")
    bad = F.col("setting_key").isNull() | (F.col("setting_key") == "")
    rejects = toggles.where(bad).select("_seq", F.lit("missing_key").alias("reject_reason"))
    rows = toggles.where(~bad).select(
        "setting_key", "_seq",
        F.coalesce(F.col("setting_value"), F.lit(False)).alias("setting_value"),
        F.col("requested_at").alias("updated_at"))
    if settings is not None:
        rows = rows.unionByName(settings.select("setting_key", F.lit(-(1 << 62)).cast("long").alias("_seq"),
                                                "setting_value", "updated_at"))
    last = rows.groupBy("setting_key").agg(
        F.max_by(F.struct("setting_value", "updated_at"), F.col("_seq")).alias("s"))
    return last.select("setting_key", "s.setting_value", "s.updated_at"), rejects


def settings_map(settings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """A map from each setting key to its value, one row per ``by`` group.

    Without groups there is exactly one row, and its map is empty, never NULL,
    when there are no settings. Keys must be unique within a group.
    """
    m = F.coalesce(F.map_from_entries(F.collect_list(F.struct("setting_key", "setting_value"))),
                   F.create_map().cast("map<string,boolean>")).alias("settings")
    return settings.groupBy(*by).agg(m) if by else settings.agg(m)


def apply_date_blocks(blocked: DataFrame | None, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold block and unblock requests into blocked dates.

    A block appends a row (repeats kept; an empty reason is stored as NULL);
    an unblock removes every row of that date present at that moment.
    Requests without a date are refused. Returns ``(next_blocks, rejects)``.
    """
    acts = actions.where(F.col("action").isin("block", "unblock"))
    rejects = acts.where(F.col("blocked_date").isNull()).select(
        "_seq", F.lit("missing_date").alias("reject_reason"))
    acts = acts.where(F.col("blocked_date").isNotNull())
    blocks = acts.where(F.col("action") == "block").select(
        F.col("_seq").alias("block_seq"), "blocked_date",
        F.nullif(F.col("reason"), F.lit("")).alias("reason"),
        F.col("requested_at").alias("created_at"))
    if blocked is not None:
        blocks = blocked.select("block_seq", "blocked_date", "reason", "created_at").unionByName(blocks)
    last_unblock = (acts.where(F.col("action") == "unblock").groupBy("blocked_date")
                    .agg(F.max("_seq").alias("__unblocked")))
    kept = (blocks.join(last_unblock, "blocked_date", "left")
            .where(F.col("__unblocked").isNull() | (F.col("block_seq") > F.col("__unblocked")))
            .select("block_seq", "blocked_date", "reason", "created_at"))
    return kept, rejects


def ingest_purchases(purchases: DataFrame, intake: DataFrame, as_of: str | datetime,
                     seen_events: DataFrame | None = None, earlier_firsts: DataFrame | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Checkout webhooks into purchases: redeliveries ignored, first purchase per session wins.

    Intake is taken in (received_at, event_id) order. ``seen_events`` (event_id)
    and ``earlier_firsts`` (stripe_session_id, event_id) carry what earlier
    batches of a stream already processed and inserted. Returns
    ``(outcomes, inserted_purchases)``; outcomes hold one row per new event:
    event_id, outcome, matched_purchase_id, matched_event_id, stripe_session_id.
    """
    events = intake.dropDuplicates(["event_id"])
    if seen_events is not None:
        events = events.join(seen_events.select("event_id"), "event_id", "left_anti")
    session = F.col("stripe_session_id")
    order = F.struct(F.lit(1).alias("p"), F.col("received_at").alias("t"), F.col("event_id").alias("e"))
    candidates = events.where(session.isNotNull()).select("stripe_session_id", "event_id", order.alias("o"))
    if earlier_firsts is not None:
        candidates = candidates.unionByName(earlier_firsts.select(
            "stripe_session_id", "event_id",
            F.struct(F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("t"),
                     F.col("event_id").alias("e")).alias("o")))
    firsts = (candidates.groupBy("stripe_session_id")
              .agg(F.min_by(F.col("event_id"), F.col("o")).alias("__first_event")))
    stored = (purchases.where(session.isNotNull())
              .groupBy("stripe_session_id").agg(F.min("id").alias("matched_purchase_id")))
    j = (events.join(firsts, "stripe_session_id", "left")
         .join(stored, "stripe_session_id", "left"))
    is_first = F.col("__first_event").isNull() | (F.col("__first_event") == F.col("event_id"))
    inserted_flag = F.col("matched_purchase_id").isNull() & is_first
    outcomes = j.select(
        "event_id",
        F.when(inserted_flag, F.lit("inserted")).otherwise(F.lit("duplicate")).alias("outcome"),
        "matched_purchase_id",
        F.when(F.col("matched_purchase_id").isNull() & ~is_first, F.col("__first_event"))
        .alias("matched_event_id"),
        "stripe_session_id")
    defaults = insert_defaults("purchases", as_of)
    new = j.where(inserted_flag)
    have = set(intake.columns)
    rows = new.select(*[
        (stable_id("purchases", F.col("event_id")) if c == "id" else
         F.col(c) if c in have else defaults.get(c, F.lit(None))).cast(purchases.schema[c].dataType).alias(c)
        for c in purchases.columns])
    return outcomes, rows


def apply_lead_requests(leads: DataFrame, changes: DataFrame, as_of: str | datetime,
                        bucket_size: int = 1 << 16) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Upserts, patches and deletes applied together, exactly as if one at a time in ``_seq`` order.

    Requests interact through who holds which (segment, phone) at each moment:
    an upsert updates the smallest-id current holder of its phone (else
    inserts), a patch may not take a phone another lead holds, a delete ends
    a lead's holding and later patches of it are refused as unknown. Patches
    and deletes name leads of the starting table.

    ``phone_holders.settle`` decides which phone patches are accepted and which lead each upsert goes to.

    Returns ``(next_leads, inserting_changes, deleted_ids, rejects)``.
    """
    now = ts_lit(as_of)
    op = F.col("op")
    reqs = changes.where(op.isin("upsert", "patch", "delete")).withColumn("__reason", segment_rejects(changes))
    ok_segment = F.coalesce(F.col("segment").isin(SEGMENTS), F.lit(False))
    known = _named_leads(leads, reqs)

    first_delete = (reqs.where((op == "delete") & ok_segment & F.col("lead_id").isNotNull())
                    .join(known, ["lead_id", "segment"])
                    .groupBy("lead_id").agg(F.min("_seq").alias("__del"), F.first("segment").alias("__segment")))

    patches = (reqs.where(op == "patch").join(known, ["lead_id", "segment"], "left")
               .join(first_delete.select("lead_id", "__del"), "lead_id", "left"))
    static = (F.when(F.col("__reason") == "bad_segment", F.lit("bad_segment"))
              .when(F.col("lead_id").isNull(), F.lit("missing_id"))
              .when(F.col("__known").isNull() | (F.col("__del") < F.col("_seq")), F.lit("unknown_id"))
              .when(F.col("__reason") == "bad_column", F.lit("bad_column")))
    patches = patches.withColumn("__reason", static).transform(checkpointed)
    live = patches.where(F.col("__reason").isNull())

    ups = reqs.where((op == "upsert") & F.col("__reason").isNull())
    keyed = in_set(F.col("_set"), "phone") & F.col("phone").isNotNull() & (F.col("phone") != "")
    ups = ups.withColumn("__key", F.when(keyed, F.col("phone"))).transform(checkpointed)
    # Upserts without a key always insert; one that names a phone ('' here) holds it.
    claims = ups.where(in_set(F.col("_set"), "phone") & F.col("phone").isNotNull()).select(
        "_seq", F.col("segment").alias("scope"), "phone", F.col("__key").isNotNull().alias("asks"),
        new_row_id("leads", "lead_changes", as_of, F.col("_seq")).alias("new_id"))
    moves = live.where(in_set(F.col("_set"), "phone")).select(
        "_seq", F.col("lead_id").alias("holder"), F.col("segment").alias("scope"), "phone")
    leaves = first_delete.select(F.col("__del").alias("_seq"), F.col("lead_id").alias("holder"),
                                 F.col("__segment").alias("scope"))
    accepted, targets = settle(_lead_phones(leads), moves, leaves, claims, bucket_size)
    accepted, targets = accepted.transform(checkpointed), targets.withColumnRenamed("inserts", "ins").transform(checkpointed)

    # Apply: every accepted request folded onto the lead it lands on.
    taken = accepted.where(~F.col("ok")).select("_seq", F.lit("phone_taken").alias("__taken"))
    applied_patches = (live.join(taken, "_seq", "left_anti")
                       .select("_seq", "_set", *LEAD_CHANGE_COLUMNS, F.col("lead_id").alias("__target")))
    landed = ups.join(targets, "_seq", "left").select(
        "_seq", "_set", *LEAD_CHANGE_COLUMNS, "segment",
        F.coalesce(F.col("target"), new_row_id("leads", "lead_changes", as_of, F.col("_seq"))).alias("__target"),
        F.coalesce(F.col("ins"), F.lit(True)).alias("__inserts"))
    applied = (applied_patches.withColumn("segment", F.lit(None).cast("string"))
               .withColumn("__inserts", F.lit(False)).unionByName(landed))
    folds = (applied.groupBy("__target")
             .agg(F.min(F.when(F.col("__inserts"), F.col("_seq"))).alias("__first"),
                  F.max_by(F.col("segment"), F.when(F.col("__inserts"), F.col("_seq"))).alias("__new_segment"),
                  *_fold_aggs(LEAD_CHANGE_COLUMNS))).transform(checkpointed)

    gone = first_delete.select(F.col("lead_id").alias("id"))
    kept = leads.join(gone, "id", "left_anti")
    t = kept.join(folds, kept["id"] == folds["__target"], "left")
    hit = F.col("__target").isNotNull()
    updated = t.select(*[
        (_folded(c, F.col(c)) if c in LEAD_CHANGE_COLUMNS else
         F.when(hit, now).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
        for c in leads.columns])
    defaults = insert_defaults("leads", as_of)
    fresh = folds.where(F.col("__first").isNotNull())
    created = fresh.select(*[
        (F.col("__target") if c == "id" else
         F.col("__new_segment") if c == "segment" else
         _folded(c, defaults.get(c, F.lit(None))) if c in LEAD_CHANGE_COLUMNS else
         defaults.get(c, F.lit(None))).cast(leads.schema[c].dataType).alias(c)
        for c in leads.columns])

    inserting = (ups.join(targets.where(~F.col("ins")), "_seq", "left_anti")
                 .select("_seq", "segment",
                         new_row_id("leads", "lead_changes", as_of, F.col("_seq")).alias("lead_id"), "_set",
                         *LEAD_CHANGE_COLUMNS))
    rejects = (reqs.where((op == "upsert") & F.col("__reason").isNotNull())
               .select("_seq", F.col("__reason").alias("reject_reason"))
               .unionByName(patches.where(F.col("__reason").isNotNull())
                            .select("_seq", F.col("__reason").alias("reject_reason")))
               .unionByName(taken.select("_seq", F.col("__taken").alias("reject_reason"))))
    return updated.unionByName(created), inserting, gone, rejects
