"""Explicit schemas of every CRM table and request log.

Tables are always read with these schemas, never inferred, so a file that
drifts (a missing column, a widened type) fails fast or reads as NULL instead
of silently changing a query's result type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
I = T.IntegerType()
B = T.BooleanType()
L = T.LongType()
D = T.DateType()
MONEY = T.DecimalType(18, 2)
TAGS = T.ArrayType(T.StringType())


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Columns shared by both lead segments, then the athlete-only and the
# lifestyle-only ones.
LEAD_SHARED = [
    ("id", S), ("segment", S), ("created_at", TS), ("updated_at", TS),
    ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("goals", S), ("source", S), ("lead_status", S), ("notes", S),
    ("tags", TAGS), ("opted_out", B), ("opted_out_at", TS),
]
LEAD_ATHLETE_ONLY = [
    ("parent_name", S), ("parent_phone", S), ("parent_email", S),
    ("athlete_age", I), ("sport", S), ("position", S), ("school", S),
    ("grad_year", I),
]
LEAD_LIFESTYLE_ONLY = [("age", I), ("experience_level", S)]

LEADS = _struct(LEAD_SHARED + LEAD_ATHLETE_ONLY + LEAD_LIFESTYLE_ONLY)

LEAD_CHANGES = _struct([
    ("_seq", L), ("op", S), ("received_at", TS), ("segment", S),
    ("lead_id", S), ("_set", TAGS),
    ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("goals", S), ("source", S), ("lead_status", S), ("notes", S),
    ("tags", TAGS), ("sport", S), ("athlete_age", I), ("age", I),
])

CONTACTS = _struct([
    ("id", S), ("created_at", TS), ("updated_at", TS), ("first_name", S),
    ("last_name", S), ("email", S), ("phone", S), ("contact_type", S),
    ("segment", S), ("athlete_lead_id", S), ("lifestyle_lead_id", S),
    ("is_active_member", B), ("member_since", D), ("tags", TAGS),
    ("notes", S), ("opted_out", B), ("opted_out_at", TS),
])

DEALS = _struct([
    ("id", S), ("segment", S), ("created_at", TS), ("updated_at", TS),
    ("lead_id", S), ("phone", S), ("full_name", S), ("stage", S),
    ("deal_value", MONEY), ("program_type", S), ("close_probability", I),
    ("expected_close_date", D), ("assigned_to", S), ("notes", S),
])

BOOKINGS = _struct([
    ("id", S), ("created_at", TS), ("updated_at", TS), ("contact_id", S),
    ("phone", S), ("full_name", S), ("email", S), ("booking_type", S),
    ("booking_date", D), ("booking_time", S), ("duration_minutes", I),
    ("status", S), ("segment", S), ("booked_via", S),
    ("tidycal_booking_id", S), ("notes", S), ("reminder_sent", B),
])

BOOKING_CHANGES = _struct([
    ("_seq", L), ("op", S), ("received_at", TS), ("booking_id", S),
    ("_set", TAGS), ("booking_date", D), ("booking_time", S), ("status", S),
    ("notes", S), ("phone", S), ("full_name", S),
])

PURCHASES = _struct([
    ("id", S), ("created_at", TS), ("full_name", S), ("email", S),
    ("phone", S), ("product_name", S), ("amount_paid", MONEY),
    ("currency", S), ("stripe_session_id", S), ("stripe_payment_intent", S),
    ("delivery_status", S), ("sendgrid_message_id", S),
    ("download_accessed", B), ("refunded", B), ("notes", S),
])

PURCHASE_INTAKE = _struct([
    ("event_id", S), ("received_at", TS), ("created_at", TS),
    ("full_name", S), ("email", S), ("phone", S), ("product_name", S),
    ("amount_paid", MONEY), ("currency", S), ("stripe_session_id", S),
    ("stripe_payment_intent", S),
])

INTERACTIONS = _struct([
    ("id", S), ("segment", S), ("created_at", TS), ("phone", S),
    ("lead_id", S), ("interaction_type", S), ("transcript", S),
    ("summary", S), ("intent_detected", S), ("booking_requested", B),
    ("follow_up_needed", B), ("duration_seconds", I), ("assistant_name", S),
    ("raw_payload", S),
])

BLAST_LOG = _struct([
    ("id", S), ("blast_id", S), ("to_number", S), ("contact_name", S),
    ("message_body", S), ("segment", S), ("status", S), ("sent_at", TS),
    ("created_at", TS),
])

INBOUND_SMS = _struct([
    ("message_id", S), ("received_at", TS), ("sender", S), ("to_number", S),
    ("body", S), ("num_media", I),
])

ADMIN_ACTIONS = _struct([
    ("_seq", L), ("requested_at", TS), ("action", S), ("setting_key", S),
    ("setting_value", B), ("blocked_date", D), ("reason", S),
])

SMS_LOG = _struct([
    ("message_id", S), ("to_number", S), ("message_body", S),
    ("event_type", S), ("status", S), ("created_at", TS),
])

SETTINGS = _struct([
    ("setting_key", S), ("setting_value", B), ("updated_at", TS),
])

BLOCKED_DATES = _struct([
    ("block_seq", L), ("blocked_date", D), ("reason", S), ("created_at", TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "leads": LEADS,
    "lead_changes": LEAD_CHANGES,
    "contacts": CONTACTS,
    "deals": DEALS,
    "bookings": BOOKINGS,
    "booking_changes": BOOKING_CHANGES,
    "purchases": PURCHASES,
    "purchase_intake": PURCHASE_INTAKE,
    "interactions": INTERACTIONS,
    "blast_log": BLAST_LOG,
    "inbound_sms": INBOUND_SMS,
    "admin_actions": ADMIN_ACTIONS,
    "sms_log": SMS_LOG,
    "settings": SETTINGS,
    "blocked_dates": BLOCKED_DATES,
}


def columns(table: str) -> list[str]:
    """Column names of a table, in schema order."""
    return SCHEMAS[table].fieldNames()
