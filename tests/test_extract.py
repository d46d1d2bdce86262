"""Patients without identities: rare profiles are hidden, and nothing leads back to a patient."""

from __future__ import annotations

import hmac
from collections import defaultdict

import pytest

from refillwise.operators.deidentify import pseudonym, shown_profiles
from refillwise.plans.extract import  deidentified_extract

PROFILE = ("age_band", "gender", "state")


def test_pseudonyms_are_keyed_hashes(spark):
    got = spark.range(3).select(pseudonym("id", b"made up for the test")).collect()
    assert [r[0] for r in got] == [hmac.digest(b"made up for the test", str(i).encode(), "sha256").hex() for i in range(3)]


def masked(rows: list[tuple], k: int) -> list[tuple | None]:
    """Plain version of the masking, over (id, (age_band, gender, state)) rows."""

    def rare(profiles):
        ids = defaultdict(set)
        for (i, _), p in zip(rows, profiles):
            ids[p].add(i)
        return [len(ids[p]) < k for p in profiles]

    shown = [p for _, p in rows]
    shown = [(*p[:2], None) if r else p for p, r in zip(shown, rare(shown))]
    shown = [(None,) * 3 if r else p for p, r in zip(shown, rare(shown))]
    return [None if r else p for p, r in zip(shown, rare(shown))]


@pytest.mark.parametrize("lone", [2, 7])
def test_rare_profiles_are_hidden(spark, lone):
    rows = [(i, 41, " Female", "tx ") for i in range(6)] + [(i, 47, "female", "OK") for i in range(6, 9)]
    rows += [(i, 44, "FEMALE", "ny") for i in range(7, 10)] + [(5, 41, "female", "TX")]  # ids with several rows
    rows += [(100 + i, 95 + i, None, "") for i in range(lone)][: lone - 1] + [(200, None, "x", "TX")]
    patients = spark.createDataFrame(rows, "id long, age int, gender string, state string")
    clean = lambda t: (t or "").strip() or None
    profiles = [(a if a is None else min(a // 10 * 10, 90), clean((g or "").lower()), clean((s or "").upper())) for _, a, g, s in rows]
    want = masked([(r[0], p) for r, p in zip(rows, profiles)], 5)
    shown, ids = shown_profiles(patients, 5)
    got = {tuple(r.profile): tuple(r.shown) for r in shown.collect()}
    assert [got.get(p) for p in profiles] == want
    assert {r.id for r in ids.collect()} == {r[0] for r, p in zip(rows, want) if p}
