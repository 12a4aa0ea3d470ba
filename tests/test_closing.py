"""Month-end reports over hand-written visits with late, corrected and void versions."""

import pytest

from fixtures import ts
from starcube.plans import billing, closing
from starcube.plans.hospital import HospitalStar
from starcube.sources.tables import SCHEMAS, RawTables


def visit(number, date, wing, stay, bill, status, recorded):
    return (number, 1, 1, ts(date), wing, "Insurance", stay, bill, None, None, status, ts(recorded))


# Made-up visits: 1 is billed late and corrected downwards, 2 is voided, 3 stays
# open, 4 has a bill dated before its visit and no amount.
ENCOUNTERS = [
    visit(1, "2023-01-10 08:00:00", "A", None, None, "open", "2023-01-10 08:00:00"),
    visit(1, "2023-01-10 08:00:00", "A", 2, 100, "billed", "2023-03-05 08:00:00"),
    visit(1, "2023-01-10 08:00:00", "A", 2, 100, "billed", "2023-03-05 08:00:00"),
    visit(1, "2023-01-10 08:00:00", "A", 2, 80, "billed", "2023-05-01 00:00:00"),
    visit(2, "2023-01-31 23:59:59", "A", 1, 60, "billed", "2023-01-31 23:59:59"),
    visit(2, "2023-01-31 23:59:59", "A", 1, 60, "void", "2023-04-30 23:59:59"),
    visit(3, "2023-02-01 00:00:00", None, None, None, "open", "2023-02-01 00:00:00"),
    visit(4, "2023-05-02 00:00:00", None, 1, None, "billed", "2023-04-30 00:00:00"),
]
LOG = [(1, 1, "S1", ts("2023-01-10 09:00:00")), (1, 1, "S1", ts("2023-01-10 09:00:00")),
       (2, 1, "S2", ts("2023-01-11 09:00:00")), (3, 3, "S1", ts("2023-03-31 23:59:59")),
       (4, 2, "S1", ts("2023-02-01 00:00:00")), (5, 77, "S1", ts("2023-02-01 00:00:00")),
       (6, 4, None, ts("2023-02-05 00:00:00"))]
LINES = [(1, 0, "S1", 3), (1, 0, "S1", 3), (4, 0, "S2", 1), (2, 0, "S1", 9)]


@pytest.fixture(scope="module")
def star(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return HospitalStar.from_tables(RawTables(
        table("patients", []), table("doctors", []),
        table("services", [("S1", "c", "one", 10), ("S2", "c", "no price", None)]),
        table("encounters", ENCOUNTERS), table("charge_lines", LINES), table("service_log", LOG)))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revenue_as_known_at_each_month_end(spark, star):
    got = rows(closing.revenue_development(spark, star))
    assert got == [
        ("2023-01", "2023-01", 1, 60, 75.0), ("2023-01", "2023-02", 1, 60, 75.0),
        ("2023-01", "2023-03", 2, 160, 200.0), ("2023-01", "2023-04", 1, 100, 125.0),
        ("2023-01", "2023-05", 1, 80, 100.0),
        ("2023-02", "2023-02", 0, 0, None), ("2023-02", "2023-03", 0, 0, None),
        ("2023-02", "2023-04", 0, 0, None), ("2023-02", "2023-05", 0, 0, None),
        ("2023-05", "2023-05", 1, 0, None)]


def test_accrual_follows_the_state_at_month_end(spark, star):
    # Visit 1 is unbilled until March; visit 4 until April; 77 is no known visit.
    assert rows(closing.month_end_accrual(spark, star)) == [
        ("2023-01", 10, 10, 1), ("2023-02", 20, 10, 2), ("2023-03", 10, 10, 2)]


def test_census_counts_nights(spark, star):
    import datetime as dt
    may = dt.date(2023, 5, 2)
    assert rows(closing.ward_census(spark, star)) == [
        (dt.date(2023, 1, 10), "A", 1, 0, 1), (dt.date(2023, 1, 11), "A", 0, 0, 1),
        (dt.date(2023, 1, 12), "A", 0, 1, 0),
        (may, None, 1, 0, 1), (may + dt.timedelta(1), None, 0, 1, 0)]


def test_capture_compares_units_of_billed_visits(spark, star):
    assert rows(billing.charge_capture(spark, star)) == [
        (1, "S1", 1, 3, -2, -20), (1, "S2", 1, 0, 1, None), (4, "S2", 0, 1, -1, None)]


def test_empty_feeds_give_no_months(spark, star):
    tables = star.tables
    empty = HospitalStar.from_tables(RawTables(
        tables.patients, tables.doctors, tables.services, tables.encounters.limit(0),
        tables.charge_lines.limit(0), tables.service_log.limit(0)))
    for report in (closing.revenue_development, closing.month_end_accrual, closing.ward_census, billing.charge_capture):
        assert report(spark, empty).collect() == []
