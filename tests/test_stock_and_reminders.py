"""Expiring stock and overdue second doses on a tiny campaign built here, with answers
worked out by hand. Odd rows: repeated attendance, a session with an unknown batch, a
second dose after the report date, a one-dose vaccine and a batch with no amount."""

from __future__ import annotations

import datetime as dt

from dosewise.catalog import RAW_SCHEMAS, Tables
from dosewise.plans import coverage, logistics

D = dt.date


def campaign(spark) -> Tables:
    rows = {
        "vaccine_type": [("V1", "Two-shot", 2, -70, -60), ("V2", "One-shot", 1, 2, 8)],
        "batch": [
            ("B1", 10, "V1", "M1", D(2020, 5, 1), D(2021, 6, 20), "S1"),
            ("B2", 5, "V2", "M2", D(2020, 5, 1), D(2021, 5, 20), "S2"),
            ("B3", 3, "V1", "M1", D(2020, 5, 1), D(2021, 12, 31), "S1"),
            ("B4", None, "V1", "M1", D(2020, 5, 1), D(2021, 6, 5), "S2"),
        ],
        "vaccination": [
            (D(2021, 3, 1), "S1", "B1"), (D(2021, 3, 1), "S2", "B2"),
            (D(2021, 4, 1), "S1", "B1"), (D(2021, 7, 1), "S1", "B1"), (D(2021, 4, 10), "S3", "B9"),
            (D(2021, 3, 2), "S1", "B3"),
        ],
        "attendance": [
            (D(2021, 3, 1), "S1", "P1"), (D(2021, 3, 1), "S1", "P1"),   # P1: one V1 dose, repeated row
            (D(2021, 3, 1), "S1", "P2"), (D(2021, 4, 1), "S1", "P2"),   # P2: two dates
            (D(2021, 3, 1), "S2", "P3"),                                # P3: one-dose vaccine
            (D(2021, 4, 1), "S1", "P4"), (D(2021, 7, 1), "S1", "P4"),   # P4: second dose after the report date
            (D(2021, 5, 1), "S1", "P5"),                                # P5: too recent
            (D(2021, 4, 10), "S3", "P6"),                               # P6: batch unknown
            (D(2021, 3, 1), "S1", "P7"), (D(2021, 3, 1), "S2", "P7"),   # P7: two types on one date
            (D(2021, 3, 2), "S1", "P8"),                                # P8: not a registered patient
        ],
        "patient": [(f"P{i}", f"Patient {i}", None, None) for i in range(1, 8)],
    }
    return Tables({name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()})


def test_overdue_second_doses(spark):
    got = coverage.overdue_second_doses(campaign(spark), "2021-06-01", 42).collect()
    assert sorted(tuple(r) for r in got) == [
        ("P1", "V1", D(2021, 3, 1), 2, 92),
        ("P4", "V1", D(2021, 4, 1), 2, 61),
        ("P7", "V1", D(2021, 3, 1), 2, 92),
    ]


def test_expiring_stock(spark):
    # On 2021-06-01 B1 has given 5 doses (P1, P2, P7 on 3-1; P2, P4 on 4-1), B2 two (P3, P7).
    got = logistics.expiring_stock(campaign(spark), "2021-06-01", 30).collect()
    assert sorted(tuple(r) for r in got) == [
        ("B1", "S1", "V1", D(2021, 6, 20), 19, 5),
        ("B2", "S2", "V2", D(2021, 5, 20), -12, 3),
    ]
