"""People grouping against a brute-force union-find, and the profile export round trip."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from leadflow.plans import people
from tests import replay


def _phone_key(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d if len(d) == 10 else None


def _email_key(e):
    if e is None:
        return None
    k = e.strip().lower()
    return k or None


def _brute_force_groups(d: str) -> dict[tuple[str, str], tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_holder: dict[str, str] = {}
    tables = {t: replay.rows(d, t) for t in ("leads", "contacts", "bookings", "purchases")}
    lead_ids = {r["id"] for r in tables["leads"]}
    for t, rs in tables.items():
        for r in rs:
            node = f"{t}:{r['id']}"
            parent.setdefault(node, node)
            keys = [("p", _phone_key(r["phone"])), ("e", _email_key(r["email"]))]
            if t == "contacts":
                keys += [("l", r[c]) for c in ("athlete_lead_id", "lifestyle_lead_id") if r[c] in lead_ids]
            if t == "leads":
                keys.append(("l", r["id"]))
            for kind, k in keys:
                if k is None:
                    continue
                key = f"{kind}:{k}"
                if key in first_holder:
                    union(node, first_holder[key])
                else:
                    first_holder[key] = node
    sizes: dict[str, int] = {}
    for n in parent:
        sizes[find(n)] = sizes.get(find(n), 0) + 1
    return {tuple(n.split(":", 1)): (find(n), sizes[find(n)]) for n in parent}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolve_people_equals_union_find(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r["tbl"], r["record_id"]): (r["person_id"], r["group_size"])
           for r in people.resolve_people(spark, d).collect()}
    assert got == _brute_force_groups(d)


def test_export_round_trips_to_profiles(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    exported = people.export_lead_profiles(spark, d)
    profiles = people.lead_profiles(spark, d)
    schema = profiles.drop("lead_id").schema
    parsed = exported.select("lead_id", F.from_json("json", schema, {"timeZone": "UTC"}).alias("p")) \
        .select("lead_id", "p.*")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, profiles.collect()))
    sample = json.loads(exported.first()["json"])
    assert set(sample) == {"lead", "pipeline", "interactions", "bookings"}
    assert "opted_out_at" in sample["lead"]
    assert profiles.count() == spark.read.parquet(f"{d}/leads.parquet").count()


def test_profile_lists_are_capped_and_never_null(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    p = people.lead_profiles(spark, d)
    worst = p.agg(F.max(F.size("interactions")).alias("i"), F.max(F.size("bookings")).alias("b"),
                  F.count_if(F.col("interactions").isNull() | F.col("bookings").isNull()).alias("nulls")).first()
    assert worst["i"] <= 20 and worst["b"] <= 10 and worst["nulls"] == 0
