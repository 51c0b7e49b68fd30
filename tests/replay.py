"""Row-by-row Python replays of the merge rules: the brute-force answers the
batch merges are compared with. They apply requests one at a time in ``_seq``
order against an in-memory copy of the table."""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow.parquet as pq

SEGMENTS = ("athlete", "lifestyle")
LEAD_CHANGE_COLUMNS = ["first_name", "last_name", "email", "phone", "goals", "source",
                       "lead_status", "notes", "tags", "sport", "athlete_age", "age"]
FOREIGN = {"athlete": {"age"}, "lifestyle": {"sport", "athlete_age"}}
BOOKING_PATCH = {"booking_date", "booking_time", "status", "notes"}
AS_OF = dt.datetime(2025, 6, 27, 12, 0, tzinfo=dt.timezone.utc)


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def fresh_id(table: str, log: str, seq: int) -> str:
    return hashlib.sha256("\u0001".join([table, log, AS_OF.isoformat(), str(seq)]).encode()).hexdigest()


def lead_defaults(lead_cols: list[str]) -> dict:
    row = {c: None for c in lead_cols}
    row.update(created_at=AS_OF, updated_at=AS_OF, lead_status="New", tags=[], opted_out=False)
    return row


def contact_defaults(contact_cols: list[str]) -> dict:
    row = {c: None for c in contact_cols}
    row.update(created_at=AS_OF, updated_at=AS_OF, is_active_member=False, tags=[], opted_out=False)
    return row


def _bad_lead_request(ch: dict) -> str | None:
    if ch["segment"] not in SEGMENTS:
        return "bad_segment"
    if FOREIGN[ch["segment"]] & set(ch["_set"] or []):
        return "bad_column"
    return None


def upsert_leads(leads: list[dict], changes: list[dict]) -> tuple[list[dict], list[dict]]:
    cols = list(leads[0].keys())
    state = {r["id"]: dict(r) for r in leads}
    by_key: dict[tuple, set] = {}
    for r in state.values():
        if r["phone"]:
            by_key.setdefault((r["segment"], r["phone"]), set()).add(r["id"])
    inserting = []
    for ch in sorted(changes, key=lambda c: c["_seq"]):
        if ch["op"] != "upsert" or _bad_lead_request(ch):
            continue
        mentioned = [c for c in LEAD_CHANGE_COLUMNS if c in (ch["_set"] or [])]
        key = ch["phone"] if "phone" in mentioned and ch["phone"] else None
        target = min(by_key.get((ch["segment"], key), set()) or [None], key=lambda x: (x is None, x)) \
            if key else None
        if target is not None:
            row = state[target]
            for c in mentioned:
                row[c] = ch[c]
            row["updated_at"] = AS_OF
        else:
            row = lead_defaults(cols)
            row["id"] = fresh_id("leads", "lead_changes", ch["_seq"])
            row["segment"] = ch["segment"]
            for c in mentioned:
                row[c] = ch[c]
            state[row["id"]] = row
            if row["phone"]:
                by_key.setdefault((row["segment"], row["phone"]), set()).add(row["id"])
            inserting.append({**ch, "lead_id": row["id"]})
    return list(state.values()), inserting


def sync_contacts(contacts: list[dict], inserting: list[dict]) -> list[dict]:
    cols = list(contacts[0].keys())
    state = {r["id"]: dict(r) for r in contacts}
    by_phone: dict[str, set] = {}
    for r in state.values():
        if r["phone"]:
            by_phone.setdefault(r["phone"], set()).add(r["id"])
    for ch in sorted(inserting, key=lambda c: c["_seq"]):
        mentioned = [c for c in ("first_name", "last_name", "email", "phone") if c in (ch["_set"] or [])]
        phone = ch["phone"] if "phone" in mentioned else None
        hit = min(by_phone[phone]) if phone and by_phone.get(phone) else None
        if hit is not None:
            row = state[hit]
            row["updated_at"] = AS_OF
        else:
            row = contact_defaults(cols)
            row["id"] = fresh_id("contacts", "lead_changes", ch["_seq"])
            state[row["id"]] = row
        for c in mentioned:
            row[c] = ch[c]
        row["contact_type"] = "Lead"
        row["segment"] = ch["segment"]
        row[f"{ch['segment']}_lead_id"] = ch["lead_id"]
        if row["phone"]:
            by_phone.setdefault(row["phone"], set()).add(row["id"])
    return list(state.values())


def upsert_contacts(contacts: list[dict], changes: list[dict]) -> list[dict]:
    cols = list(contacts[0].keys())
    allowed = ["first_name", "last_name", "email", "phone", "tags", "notes"]
    state = {r["id"]: dict(r) for r in contacts}
    by_phone: dict[str, set] = {}
    for r in state.values():
        if r["phone"]:
            by_phone.setdefault(r["phone"], set()).add(r["id"])
    for ch in sorted(changes, key=lambda c: c["_seq"]):
        if ch["op"] != "upsert":
            continue
        mentioned = [c for c in allowed if c in (ch["_set"] or [])]
        phone = ch["phone"] if "phone" in mentioned else None
        hit = min(by_phone[phone]) if phone and by_phone.get(phone) else None
        if hit is not None:
            row = state[hit]
            row["updated_at"] = AS_OF
        else:
            row = contact_defaults(cols)
            row["id"] = fresh_id("contacts", "contact_changes", ch["_seq"])
            state[row["id"]] = row
        for c in mentioned:
            row[c] = ch[c]
        if row["phone"]:
            by_phone.setdefault(row["phone"], set()).add(row["id"])
    return list(state.values())


def patch_leads(leads: list[dict], changes: list[dict]) -> tuple[list[dict], dict]:
    state = {r["id"]: dict(r) for r in leads}
    rejects = {}
    for ch in sorted(changes, key=lambda c: c["_seq"]):
        if ch["op"] != "patch":
            continue
        bad = _bad_lead_request(ch)
        if bad == "bad_segment":
            rejects[ch["_seq"]] = bad
            continue
        target = state.get(ch["lead_id"]) if ch["lead_id"] is not None else None
        if ch["lead_id"] is None:
            rejects[ch["_seq"]] = "missing_id"
            continue
        if target is None or target["segment"] != ch["segment"]:
            rejects[ch["_seq"]] = "unknown_id"
            continue
        if bad:
            rejects[ch["_seq"]] = bad
            continue
        mentioned = [c for c in LEAD_CHANGE_COLUMNS if c in (ch["_set"] or [])]
        if "phone" in mentioned and ch["phone"] is not None:
            if any(r["id"] != target["id"] and r["segment"] == ch["segment"] and r["phone"] == ch["phone"]
                   for r in state.values()):
                rejects[ch["_seq"]] = "phone_taken"
                continue
        for c in mentioned:
            target[c] = ch[c]
        target["updated_at"] = AS_OF
    return list(state.values()), rejects


def edit_bookings(bookings: list[dict], changes: list[dict], with_deletes: bool) -> list[dict]:
    state = {r["id"]: dict(r) for r in bookings}
    for ch in sorted(changes, key=lambda c: c["_seq"]):
        if ch["op"] == "delete" and with_deletes:
            state.pop(ch["booking_id"], None)
        elif ch["op"] == "patch":
            row = state.get(ch["booking_id"])
            if row is None:
                continue
            mentioned = BOOKING_PATCH & set(ch["_set"] or [])
            if not mentioned:
                continue
            for c in mentioned:
                row[c] = ch[c]
            row["updated_at"] = AS_OF
    return list(state.values())


def backfill_contacts(contacts: list[dict], leads: list[dict]) -> list[dict]:
    cols = list(contacts[0].keys())
    out = [dict(r) for r in contacts]
    phones = {r["phone"] for r in contacts if r["phone"] is not None}
    offers = sorted(leads, key=lambda r: (0 if r["segment"] == "athlete" else 1, r["id"]))
    for l in offers:
        if l["phone"] is not None and l["phone"] in phones:
            continue
        row = contact_defaults(cols)
        row.update(first_name=l["first_name"], last_name=l["last_name"], email=l["email"], phone=l["phone"],
                   contact_type="Lead", segment=l["segment"])
        row[f"{l['segment']}_lead_id"] = l["id"]
        row["id"] = None
        out.append(row)
        if l["phone"] is not None:
            phones.add(l["phone"])
    return out


def apply_all(leads: list[dict], changes: list[dict]) -> list[dict]:
    """Upserts, patches and deletes applied one at a time in ``_seq`` order."""
    cols = list(leads[0].keys())
    state = {r["id"]: dict(r) for r in leads}
    for ch in sorted(changes, key=lambda c: c["_seq"]):
        op = ch["op"]
        if op not in ("upsert", "patch", "delete") or ch["segment"] not in SEGMENTS:
            continue
        if op == "delete":
            target = state.get(ch["lead_id"]) if ch["lead_id"] is not None else None
            if target is not None and target["segment"] == ch["segment"]:
                del state[target["id"]]
            continue
        if FOREIGN[ch["segment"]] & set(ch["_set"] or []):
            continue
        mentioned = [c for c in LEAD_CHANGE_COLUMNS if c in (ch["_set"] or [])]
        if op == "upsert":
            key = ch["phone"] if "phone" in mentioned and ch["phone"] else None
            holders = [r["id"] for r in state.values() if key and r["segment"] == ch["segment"] and r["phone"] == key]
            if holders:
                row = state[min(holders)]
                row["updated_at"] = AS_OF
            else:
                row = lead_defaults(cols)
                row["id"] = fresh_id("leads", "lead_changes", ch["_seq"])
                row["segment"] = ch["segment"]
                state[row["id"]] = row
            for c in mentioned:
                row[c] = ch[c]
            continue
        target = state.get(ch["lead_id"]) if ch["lead_id"] is not None else None
        if target is None or target["segment"] != ch["segment"]:
            continue
        if "phone" in mentioned and ch["phone"] is not None and any(
                r["id"] != target["id"] and r["segment"] == ch["segment"] and r["phone"] == ch["phone"]
                for r in state.values()):
            continue
        for c in mentioned:
            target[c] = ch[c]
        target["updated_at"] = AS_OF
    return list(state.values())
