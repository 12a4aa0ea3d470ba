"""A small hand-written star with the cases clean data hides.

All names and values are made up for the tests: an orphan patient (99), an
orphan doctor (99), an unknown service code (S999), a missing service, a
patient with no age or region, a tie between payment methods, and visits on
quarter and year boundaries. Every encounter has one billed version, except
visit 8, whose latest version is void, and visit 1, which also has an older
open version and an exact re-send.
"""

from __future__ import annotations

import datetime as dt

from starcube.sources.tables import SCHEMAS

PATIENTS = [
    (1, "P1", 60, "Female", "Nairobi", "Urban", "Private_A"),
    (2, "P2", 59, "Male", "Kiambu", "Rural", "NHIF"),
    (3, "P3", None, "Female", None, "Urban", "Private_B"),
    (4, "P4", 1, "Non-Binary", "Nairobi", "Rural", "Self_Pay"),
]
DOCTORS = [(1, "Dr. A", "Obstetrician"), (2, "Dr. B", "Cardiologist"), (3, "Dr. C", "Cardiologist")]
SERVICES = [
    ("S001", "Consultation", "First talk", 3100),
    ("S006", "Treatment", "Pill box", 870),
    ("S007", "Maternity", "Birth room", 61300),
    ("S012", "Inpatient", "Night watch", 28700),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


_FACT = [
    (1, 1, 1, "2023-01-01 00:00:00", "Maternity", "Insurance", 2, 72500, 1, "S007"),
    (2, 1, 2, "2023-04-01 00:00:00", "Emergency Room", "Insurance", 0, 0, 0, "S001"),
    (3, 2, 2, "2023-03-31 23:00:00", "General Outpatient", "Mobile Money", 0, 2500, 0, "S001"),
    (4, 2, 2, "2024-01-15 08:00:00", "General Outpatient", "Personal Cash", 0, 2501, 0, "S999"),
    (5, 3, 1, "2023-06-30 23:00:00", "Emergency Room", "Insurance", 1, 43500, 1, "S012"),
    (6, 99, 1, "2023-08-10 12:00:00", "General Outpatient", "Mobile Money", 0, 4000, 0, None),
    (7, 1, 99, "2023-12-31 23:00:00", "General Outpatient", "Mobile Money", 0, 3700, 0, "S006"),
]


def encounters() -> list[tuple]:
    rows = []
    for r in _FACT:
        recorded = ts(r[3]) + dt.timedelta(days=1)
        rows.append((r[0], r[1], r[2], ts(r[3]), *r[4:], "billed", recorded))
    first = _FACT[0]
    # An older open version of visit 1 and an exact re-send of its bill.
    rows.append((1, 1, 1, ts(first[3]), "Maternity", "Insurance", None, None, None, None,
                 "open", ts(first[3])))
    rows.append(rows[0])
    # Visit 8: billed, then voided later.
    bill = (8, 4, 3, ts("2023-05-05 10:00:00"), "Maternity", "Insurance", 3, 90000, 1, "S007")
    rows.append((*bill, "billed", ts("2023-05-06 10:00:00")))
    rows.append((*bill, "void", ts("2023-05-09 10:00:00")))
    return rows


CHARGE_LINES = [
    (1, 0, "S001", 1), (1, 1, "S007", 1), (1, 1, "S007", 1),
    (3, 0, "S001", 1),
    (4, 0, "S001", 1), (4, 1, "s006", 1),
    (5, 0, "S012", 1),
    (7, 0, "S001", 1), (7, 1, "S006", 1),
    (42, 0, "S001", 1),
]


SERVICE_LOG = [
    (1, 1, "S007", ts("2023-01-01 09:00:00")), (2, 1, "S001", ts("2023-01-02 09:00:00")),
    (2, 1, "S001", ts("2023-01-02 09:00:00")), (3, 3, "S001", ts("2023-03-31 23:30:00")),
    (4, 3, "S006", ts("2023-04-01 00:00:00")), (5, 5, None, ts("2023-06-30 23:30:00")),
    (6, 42, "S012", ts("2023-07-01 08:00:00")), (7, 7, "s006", ts("2023-12-31 23:30:00")),
]


def write_star(spark, folder: str) -> str:
    """Write the raw tables as Parquet below ``folder`` and return it."""
    data = {"patients": PATIENTS, "doctors": DOCTORS, "services": SERVICES,
            "encounters": encounters(), "charge_lines": CHARGE_LINES,
            "service_log": SERVICE_LOG}
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
