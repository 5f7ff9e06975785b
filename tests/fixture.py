"""A tiny campaign, made up for the tests, whose answers were worked out by hand.

Short dates are in 2021; 05-03, 05-10 and 05-17 are Mondays and 05-12 is a Wednesday.
"""

from __future__ import annotations

import datetime as dt

from dosewise.catalog import RAW_SCHEMAS, Tables


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text if len(text) == 10 else f"2021-{text}")


def hand_tables(spark) -> Tables:
    rows = {
        "vaccine_type": [("V01", "Alpha", 2, -80, -60), ("V02", "Beta", 2, -25, -15), ("V03", "Gamma", 1, 2, 8)],
        "manufacturer": [("M1", "FI", "010", "V01"), ("M2", "SE", "020", "V02"), ("M3", "NO", "030", "V03")],
        "station": [("H1", "Street 1", "100"), ("H2", "Street 2", "200"), ("H3", "Street 3", "300")],
        "batch": [
            ("B1", 10, "V01", "M1", d("2021-01-01"), d("2022-01-01"), "H1"),
            ("B2", 20, "V02", "M2", d("2021-01-01"), d("2022-01-01"), "H2"),
            ("B3", 5, "V03", "M3", d("2021-01-01"), d("2022-01-01"), "H1"),
            ("B4", 8, "V01", "M1", d("2021-01-01"), d("2022-01-01"), "H3"),
        ],
        "transport": [
            ("B1", "H2", "H3", d("04-02"), d("04-01")), ("B1", "H1", "H2", d("04-05"), d("04-04")),
            ("B2", "H1", "H3", d("04-03"), d("04-02")), ("B3", "H1", "H2", d("04-06"), d("04-05")),
            ("B3", "H3", "H2", d("04-06"), d("04-06")),
        ],
        "staff": [
            ("S1", "Name S1", d("1980-01-01"), "1", "nurse", 1, "H1"),
            ("S2", "Name S2", d("1980-01-01"), "2", "doctor", 0, "H1"),
            ("S3", "Name S3", d("1980-01-01"), "3", "doctor", 1, "H1"),
            ("S4", "Name S4", d("1980-01-01"), "4", "nurse", 1, "H2"),
        ],
        "shift": [("H1", "Monday", "S1"), ("H2", "Wednesday", "S1"), ("H1", "Monday", "S2"),
                  ("H1", "Wednesday", "S3"), ("H3", "Monday", "S4")],
        "vaccination": [(d("05-03"), "H1", "B1"), (d("05-10"), "H1", "B1"), (d("05-10"), "H2", "B2"),
                        (d("05-12"), "H2", "B1"), (d("05-17"), "H3", "B4")],
        "patient": [("P1", "Name P1", d("1961-06-01"), "F"), ("P2", "Name P2", d("1960-06-01"), "M"),
                    ("P3", "Name P3", d("2000-06-02"), "F"), ("P4", "Name P4", d("2010-06-02"), "M"),
                    ("P5", "Name P5", d("1970-01-01"), "F")],
        "attendance": [(d("05-03"), "H1", "P1"), (d("05-10"), "H1", "P1"), (d("05-10"), "H2", "P2"),
                       (d("05-03"), "H1", "P3"), (d("05-10"), "H2", "P3"), (d("05-12"), "H2", "P3"),
                       (d("05-12"), "H2", "P5")],
        "symptom": [("fever", 0), ("rash", 0), ("cough", 0), ("anaphylaxis", 1)],
        "diagnosis": [("P1", "fever", "2021-05-03"), ("P1", "fever", "2021-05-11"), ("P1", "anaphylaxis", "2021-05-10"),
                      ("P2", "anaphylaxis", "2021-05-11"), ("P3", "rash", "2021-05-04"), ("P4", "fever", "2021-05-20")],
    }
    return Tables({name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()})
