"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# White space removed from both ends of an inbound SMS body: Unicode space
# separators, line and paragraph separators, ASCII controls \t \n \v \f \r
# and the next-line control.
UNICODE_BLANKS = r"[\p{Zs}\p{Zl}\p{Zp}\t\n\x{0B}\f\r\x{85}]"

# Bodies that, once trimmed and upper-cased, opt the sender out of SMS.
OPT_OUT_KEYWORDS = ["STOP", "STOPALL", "UNSUBSCRIBE", "CANCEL", "END", "QUIT"]

SEGMENTS = ["athlete", "lifestyle"]


def as_instant(value: str | datetime) -> datetime:
    """Parse ``as_of`` ('2025-06-27 12:00:00', read as UTC) into an aware datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    return F.lit(as_instant(value)).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday on or before a date (Sunday belongs to the week before)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def utc_week_start_instant(as_of: str | datetime) -> datetime:
    """Monday 00:00 UTC of the week holding ``as_of``."""
    t = as_instant(as_of)
    monday = t.date().toordinal() - t.weekday()
    d = datetime.fromordinal(monday)
    return d.replace(tzinfo=timezone.utc)


def or_default(c: Column, default: str) -> Column:
    """``default`` when the value is NULL or the empty string."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def display_name(first: Column, last: Column) -> Column:
    """First and last name (NULL as empty) joined by one space, without blanks of any kind around them."""
    return strip_unicode_blanks(F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))))


def phone_key(phone: Column) -> Column:
    """Digits of a phone; an 11-digit number with a leading 1 loses it; else 10 digits or NULL."""
    d = F.regexp_replace(phone, r"[^0-9]", "")
    d = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return F.when(F.length(d) == 10, d)


def email_key(email: Column) -> Column:
    """Trimmed, lower-cased email; NULL when empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def strip_unicode_blanks(c: Column) -> Column:
    return F.regexp_replace(c, f"^{UNICODE_BLANKS}+|{UNICODE_BLANKS}+$", "")


def normalise_sender(sender: Column) -> Column:
    """Remove one leading '+1', then every character that is not 0-9."""
    return F.regexp_replace(F.regexp_replace(sender, r"^\+1", ""), r"[^0-9]", "")


def contains_ci(c: Column, term: str) -> Column:
    """Case-insensitive literal substring test; NULL values never match."""
    return F.coalesce(F.contains(F.lower(c), F.lower(F.lit(term))), F.lit(False))


def rounded_percent(part: Column, whole: Column) -> Column:
    """part / whole in doubles, times 100, rounded half up; 0 when whole is 0."""
    ratio = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return F.coalesce(F.round(ratio), F.lit(0.0)).cast("int")


def stable_id(prefix: str, *keys: Column) -> Column:
    """A fresh id that a retry reproduces: a hash of the table name and a source key."""
    return F.sha2(F.concat_ws("\u0001", F.lit(prefix), *[k.cast("string") for k in keys]), 256)


def split_list(text: str | None) -> list[str]:
    """A comma list, each item trimmed, empty items dropped."""
    if text is None:
        return []
    return [p.strip() for p in text.split(",") if p.strip()]


def in_set(set_col: Column, name: str) -> Column:
    """True when a request's ``_set`` names the column ``name``."""
    return F.coalesce(F.array_contains(set_col, F.lit(name)), F.lit(False))
