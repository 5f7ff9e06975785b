"""Merged patient registrations, and stored tables brought in line with a full export."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dosewise.catalog import RAW_SCHEMAS, Tables
from dosewise.plans import records
from dosewise.plans.standard import SPELLINGS
from dosewise.sources import new_run_dir, read_version

from fixture import d

PATIENT = RAW_SCHEMAS["patient"]


def merged_by_hand(rows):
    """The merging rule over all registrations of each code, in plain Python."""
    words = {key: standard for standard, others in SPELLINGS["patient", "gender"].items() for key in (standard.lower(), *others)}
    people = defaultdict(set)
    for r in rows:
        people[r["patient_id"]].add((r["name"], r["birthday"], r["gender"]))
    out = {}
    for code, held in people.items():
        names = {n.strip() for n, _, _ in held if n and n.strip()}
        births = {b for _, b, _ in held if b}
        genders = {words.get(g.strip().lower(), g.strip()) for _, _, g in held if g and g.strip()}
        kinds = {"name": {n.lower() for n in names}, "birthday": births, "gender": {g.lower() for g in genders}}
        conflicts = [c for c in records.PERSON_COLS if len(kinds[c]) > 1]
        value = lambda c, values, pick: None if c in conflicts or not values else pick(values)
        out[code] = (value("name", names, max), value("birthday", births, min), value("gender", genders, min), len(held), conflicts)
    return out


def merged(df):
    return {r["patient_id"]: (r["name"], r["birthday"], r["gender"], r["records"], r["conflicts"]) for r in df.collect()}


def test_merged_registrations(spark):
    """The people are made up for the test."""
    rows = [
        ("P1", "ANNA", d("1980-01-01"), "female"), ("P1", " Anna ", None, "F"), ("P1", "Anna", d("1980-01-01"), " "),
        ("P2", "Ben", d("1980-01-01"), "M"), ("P2", "Bent", d("1981-01-01"), "m"), ("P2", "Bent", d("1981-01-01"), "m"),
        ("P3", None, None, None), ("P4", "", None, "other"), ("P4", None, None, "F"),
    ]
    out = new_run_dir(spark, "merge-test")
    found = merged(records.merge_patient_records(spark.createDataFrame(rows, PATIENT), out))
    assert found == {
        "P1": ("Anna", d("1980-01-01"), "F", 3, []),
        "P2": (None, None, "M", 2, ["name", "birthday"]),
        "P3": (None, None, None, 1, []),
        "P4": (None, None, None, 2, ["gender"]),
    }
    assert merged(read_version(spark, f"{out}/patient")) == found
    assert sorted(r["patient_id"] for r in read_version(spark, f"{out}/to_review").collect()) == ["P2", "P2", "P4", "P4"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_tables_follow_the_rule(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    patient = Tables.open(spark, root).patient
    assert merged(records.merged_patients(patient)) == merged_by_hand(patient.collect())


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_export_replaces_rows_and_keeps_the_old_ones(spark):
    """The people are made up for the test."""
    store = new_run_dir(spark, "export-test")
    frame = lambda *rows: {"patient": spark.createDataFrame(rows, PATIENT)}
    stays, old, new = ("P1", "Anna", None, "F"), ("P2", "old", None, "M"), ("P2", "Ben", None, "M")
    gone, added = ("P3", "Cleo", d("1990-01-01"), "F"), ("p3", "Cleo", d("1990-01-01"), "F")
    counts = lambda report: report.first()[1:]
    assert counts(records.apply_export(spark, store, frame(stays, old, gone))) == (0, 3, 0, 0, 0, 3)
    second = frame(stays, new, added)
    assert counts(records.apply_export(spark, store, second)) == (3, 1, 1, 1, 1, 3)
    for _ in range(2):
        assert as_set(records.stored_rows(spark, store, "patient")) == {stays, new, added}
        history = records.replaced_rows(spark, store, "patient").select(*PATIENT.names, "change")
        assert sorted(map(tuple, history.collect())) == [(*old, "updated"), (*gone, "deleted")]
        assert counts(records.apply_export(spark, store, second)) == (3, 0, 0, 0, 3, 3)


def test_an_empty_export_deletes_all_rows(spark):
    store = new_run_dir(spark, "export-test")
    rows = spark.createDataFrame([(d("2021-05-03"), "H1", f"P{i}") for i in range(5)], RAW_SCHEMAS["attendance"])
    records.apply_export(spark, store, {"attendance": rows})
    assert records.apply_export(spark, store, {"attendance": rows.where(F.lit(False))}).first()[1:] == (5, 0, 0, 5, 0, 0)
    assert records.stored_rows(spark, store, "attendance").isEmpty()
    assert records.replaced_rows(spark, store, "attendance").count() == 5
