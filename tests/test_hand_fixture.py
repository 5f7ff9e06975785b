"""Every analysis on the hand-made campaign against answers derived by hand."""

from __future__ import annotations

import pytest

from dosewise.plans import coverage, logistics, safety, staffing

from fixture import d, hand_tables


@pytest.fixture(scope="module")
def t(spark):
    return hand_tables(spark)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staff_on_duty(t):
    assert rows(staffing.staff_on_duty(t, "2021-05-10"), "staff_id") == [("S1",), ("S2",)]
    assert rows(staffing.unvaccinated_staff_on_duty(t, "2021-05-10"), "staff_id") == [("S2",)]


def test_staff_by_weekday(t):
    assert rows(staffing.staff_by_weekday(t, "Wednesday", "doctor"), "staff_id") == [("S3",)]


def test_batches_in_place_and_misplaced(t):
    assert rows(logistics.batches_in_place(t)) == [("B1", "H1", "H1"), ("B3", "H1", "H1")]
    assert rows(logistics.batches_misplaced(t)) == [("B2", "H2", "H1", "200"), ("B3", "H1", "H3", "100")]


def test_critical_case_doses(t):
    assert rows(safety.critical_case_doses(t, "2021-05-10")) == [("P2", "B2", "V02", d("05-10"), "H2")]


def test_fully_vaccinated(t):
    assert rows(coverage.fully_vaccinated(t), "patient_id", "vaccination_status") == [("P2", 2)]
    assert rows(coverage.fully_vaccinated_by_session(t), "patient_id", "vaccination_status") == [("P1", 2)]


def test_stock(t):
    assert rows(logistics.stock_by_station_type(t)) == [
        ("H1", "V01", 7), ("H1", "V03", 5), ("H2", "V01", 8), ("H2", "V02", 18)]
    assert rows(logistics.stock_by_station(t)) == [("H1", 12), ("H2", 26)]
    assert rows(logistics.stock_by_recorded_station(t)) == [("H1", 10), ("H2", 18), ("H3", 8)]


def test_symptom_frequency(t):
    got = [(a, b, round(c, 6)) for a, b, c in rows(safety.symptom_frequency(t))]
    third = round(1 / 3, 6)
    assert got == [("V01", "anaphylaxis", third), ("V01", "fever", third), ("V01", "rash", third),
                   ("V02", "anaphylaxis", 0.5)]


def test_patient_symptoms(t):
    assert safety.patient_symptoms(t).count() == 6


def test_dose_pairs(t):
    assert rows(coverage.dose_pairs(t), "patient_id", "date1", "type1", "date2", "type2") == sorted([
        ("P1", d("05-03"), "V01", d("05-10"), "V01"), ("P2", d("05-10"), "V02", None, None),
        ("P3", d("05-03"), "V01", d("05-10"), "V02"), ("P3", d("05-03"), "V01", d("05-12"), "V01"),
        ("P3", d("05-10"), "V02", d("05-12"), "V01"), ("P4", None, None, None, None),
        ("P5", d("05-12"), "V01", None, None),
    ], key=lambda r: tuple((x is None, x) for x in r))


def test_top_symptoms(t):
    assert rows(safety.top_symptoms_by_gender(t)) == [
        ("F", 1, "fever", 2), ("F", 2, "anaphylaxis", 1), ("F", 3, "rash", 1),
        ("M", 1, "anaphylaxis", 1), ("M", 2, "fever", 1)]


def test_age_groups_and_dose_counts(t):
    assert rows(coverage.patient_age_groups(t, "2021-06-01"), "patient_id", "age_group") == [
        ("P1", "40-60"), ("P2", "60+"), ("P3", "10-20"), ("P4", "0-10"), ("P5", "40-60")]
    assert rows(coverage.patient_dose_counts(t, "2021-06-01"), "patient_id", "dose_count") == [
        ("P1", 2), ("P2", 1), ("P3", 2), ("P3", 2), ("P3", 2), ("P4", 0), ("P5", 1)]


def test_coverage_by_age(t):
    wide = {r["dose_count"]: r for r in coverage.coverage_by_age(t, "2021-06-01").collect()}
    assert wide[0]["0-10"] == 100 and wide[0]["40-60"] is None
    assert wide[1]["40-60"] == 50 and wide[1]["60+"] == 100
    assert wide[2]["10-20"] == 100 and wide[2]["40-60"] == 50 and wide[2]["20-40"] is None
    totals = dict(rows(coverage.coverage_totals_by_age(t, "2021-06-01")))
    assert totals == {"0-10": 100.0, "10-20": 100.0, "20-40": 0.0, "40-60": 100.0, "60+": 100.0}


def test_symptom_bands(t):
    got = {r["symptom"]: (r["V01"], r["V02"], r["V03"]) for r in safety.symptom_bands(t).collect()}
    assert got == {
        "anaphylaxis": ("very common", "very common", "-"), "fever": ("very common", "-", "-"),
        "rash": ("very common", "-", "-"), "cough": ("-", "-", "-"),
    }


def test_utilization_and_reserve(t):
    assert rows(logistics.session_utilization(t), "session_date", "station", "utilization") == [
        (d("05-03"), "H1", 0.2), (d("05-10"), "H1", 0.1), (d("05-10"), "H2", 0.1), (d("05-12"), "H2", 0.2)]
    r = logistics.reserve_estimate(t).first()
    assert round(r["mean"], 6) == 0.15 and round(r["stddev"], 6) == 0.057735 and round(r["estimate"], 6) == 0.207735


def test_running_totals(t):
    assert rows(coverage.cumulative_vaccinated(t), "date", "total") == [(d("05-03"), 2), (d("05-10"), 3), (d("05-12"), 4)]
    assert rows(coverage.cumulative_two_doses(t), "date", "total") == [(d("05-10"), 2), (d("05-12"), 4)]
    assert rows(coverage.cumulative_second_doses(t), "date", "total") == [(d("05-10"), 2)]
    assert rows(coverage.uptake_timeline(t)) == [(d("05-03"), 2, 0), (d("05-10"), 3, 2), (d("05-12"), 4, 4)]
    assert rows(coverage.cumulative_vaccinated(t), "label")[0] == ("03-05-21",)


def test_trace_contacts(t):
    assert rows(staffing.trace_contacts(t, "S1", "2021-05-05", "2021-05-15"), "person_id") == [
        ("P1",), ("P2",), ("P3",), ("P5",), ("S2",), ("S3",)]
    assert rows(staffing.trace_contacts_paired(t, "S1", "2021-05-05", "2021-05-15"), "person_id") == [
        ("P1",), ("P3",), ("P5",), ("S2",)]


def test_contacts_per_staff(t):
    got = dict((s, (a, b)) for s, a, b in rows(staffing.contacts_per_staff(t, "2021-05-05", "2021-05-15")))
    assert got["S1"] == (2, 4)
    assert got["S4"] == (0, 0)


def test_contact_closure(t):
    got = dict(rows(staffing.contact_closure(t, "S1", "2021-05-05", "2021-05-15", 3)))
    assert got["S2"] == 1 and got["P1"] == 1 and got["P3"] == 1 and got["P5"] == 1
    assert set(got) == {"S2", "P1", "P3", "P5"}
