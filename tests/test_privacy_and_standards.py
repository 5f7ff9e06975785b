"""The written copies are checked, not only the reports."""

from __future__ import annotations

import os
import subprocess
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dosewise.catalog import RAW_SCHEMAS, Tables
from dosewise.plans import privacy, standard
from dosewise.sources import new_run_dir, read_version

from compare import spark_rows

SECRET = b"made up for this test"


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return Tables.open(spark, root)


def test_pseudonyms_link_and_hide(spark, tables):
    out = new_run_dir(spark, "research")
    report = privacy.pseudonymise_registry(tables, SECRET, out)
    totals = report.agg(*(F.sum(c).alias(c) for c in report.columns[1:])).first().asDict()
    assert totals == {f"{name}_rows": tables[name].count() for name in privacy.PERSONAL_TABLES}
    codes = {name: Counter(r[0] for r in tables[name].select(code).collect()) for name, (code, _) in privacy.PERSONAL_TABLES.items()}
    rows = {tuple(r)[1:] for r in report.collect()}
    assert report.count() == report.select("pseudonym").distinct().count() == len(set().union(*codes.values()))
    assert rows == {tuple(codes[name][code] for name in codes) for code in set().union(*codes.values())}

    copy = read_version(spark, f"{out}/patient")
    assert copy.columns == ["patient_id", "birth_year", "gender"]
    again = privacy.pseudonymised(tables, SECRET)["patient"]
    assert spark_rows(copy) == spark_rows(again)
    other = privacy.pseudonymised(tables, b"another one")["patient"]
    assert copy.join(other, "patient_id").isEmpty()
    assert copy.join(tables.patient, "patient_id").isEmpty()
    plan = again._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan
    found = subprocess.run(["grep", "-rlF", SECRET.decode(), out.removeprefix("file:")], capture_output=True, text=True)
    assert found.returncode == 1 and not found.stdout


def test_an_empty_secret_is_refused(tables):
    with pytest.raises(ValueError):
        privacy.pseudonymised(tables, b"")


def test_standard_values(spark):
    """Values made up for the test, with white space beyond ASCII and two spellings of one symptom."""
    frame = lambda name, rows: spark.createDataFrame(rows, RAW_SCHEMAS[name])
    t = Tables({
        "staff": frame("staff", [(str(i), None, None, None, role, 1, "A") for i, role in enumerate(["NURSE", "nurse ", "nurse", "Doctor ", "surgeon", None, ""])]),
        "shift": frame("shift", [("A", day, "1") for day in ["monday", "Mon", "TUE", "Tues", " Sunday\t", "Sunday", "Sunday"]]),
        "patient": frame("patient", [(str(i), None, None, g) for i, g in enumerate(["f", "Female", "M", "x", "male ", "w"])]),
        "symptom": frame("symptom", [("rash", 0), ("Rash", 1), ("fever", 0)]),
        "diagnosis": frame("diagnosis", [("1", s, None) for s in ["RASH", "rash", "Rash", " fever", "headache", None]])})
    report = standard.value_report(t)
    got = {(r["table_name"], r["value"]): (r["standard"], r["input_rows"]) for r in report.collect()}
    assert got == {
        ("staff", "NURSE"): ("nurse", 1), ("staff", "nurse "): ("nurse", 1), ("staff", "nurse"): ("nurse", 1),
        ("staff", "Doctor "): ("doctor", 1), ("staff", "surgeon"): (None, 1), ("staff", ""): (None, 1),
        ("shift", "monday"): ("Monday", 1), ("shift", "Mon"): ("Monday", 1), ("shift", "TUE"): ("Tuesday", 1),
        ("shift", "Tues"): (None, 1), ("shift", " Sunday\t"): ("Sunday", 1), ("shift", "Sunday"): ("Sunday", 2),
        ("patient", "f"): ("F", 1), ("patient", "Female"): ("F", 1), ("patient", "M"): ("M", 1), ("patient", "x"): ("X", 1),
        ("patient", "male "): ("M", 1), ("patient", "w"): (None, 1),
        ("diagnosis", "RASH"): ("Rash", 1), ("diagnosis", "rash"): ("rash", 1), ("diagnosis", "Rash"): ("Rash", 1),
        ("diagnosis", " fever"): ("fever", 1), ("diagnosis", "headache"): (None, 1)}


def test_written_tables_hold_standard_values_and_a_second_run_changes_nothing(spark, tables):
    out = new_run_dir(spark, "standard")
    report = {(r[0], r[2]): r[3] for r in standard.standardise_values(tables, out).collect()}
    stored = tables.replace(**{name: read_version(spark, f"{out}/{name}") for name, _ in standard.COLUMNS})
    for name, column in standard.COLUMNS:
        at = tables[name].columns.index(column)
        want = Counter()
        for row, n in spark_rows(tables[name])[1].items():
            want[row[:at] + (report.get((name, row[at])) or row[at],) + row[at + 1 :]] += n
        assert spark_rows(stored[name])[1] == want
    again = standard.value_report(stored)
    assert again.where("standard <> value").isEmpty() and again.count() > 0
