"""Corrections, episodes, claims and the research extract over made-up visits."""

import datetime as dt
import tempfile
from collections import Counter

from fixtures import ts, write_star
from starcube.plans import releases, visits
from starcube.plans.hospital import HospitalStar, open_star
from starcube.sources.tables import FACT_COLUMNS, SCHEMAS, RawTables


def star_of(spark, **rows):
    return HospitalStar.from_tables(RawTables(**{
        name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}))


def visit(number, patient, doctor, date, stay, bill, status="billed", recorded="2024-01-01 00:00:00", wing="W"):
    return (number, patient, doctor, ts(date), wing, "Insurance", stay, bill, None, None, status, ts(recorded))


def test_log_lists_changes_after_the_first_bill_only(spark):
    day = "2023-01-01 08:05:00"
    star = star_of(spark, encounters=[
        visit(1, 1, 1, day, None, None, "open", "2023-01-01 09:00:00"),
        visit(1, 1, 1, day, 1, 10, "billed", "2023-01-02 09:00:00"),
        visit(1, 1, 1, day, 1, 10, "billed", "2023-01-02 09:00:00"),
        visit(1, 1, 1, "2023-01-01 08:06:00", None, 10, "void", "2023-01-03 09:00:00", wing="w"),
        visit(2, 1, 1, day, None, None, "open", "2023-01-04 09:00:00")])
    got = {r["column_name"]: (r["old_value"], r["new_value"]) for r in visits.correction_log(spark, star).collect()}
    assert got == {"date": ("2023-01-01 08:05:00", "2023-01-01 08:06:00"), "wing": ("W", "w"),
                   "stay_duration_days": ("1", None), "status": ("billed", "void")}


def test_episodes_follow_the_latest_end(spark):
    patients = [(1, "P1", None, None, None, None, None), (2, "UNIDENTIFIED WALK-IN", None, None, None, None, None)]
    star = star_of(spark, patients=patients, encounters=[
        visit(1, 1, 1, "2023-01-01 08:00:00", 20, 5), visit(2, 1, 2, "2023-01-02 08:00:00", None, None),
        visit(3, 1, 1, "2023-02-20 23:00:00", -3, 7),  # 30 days after the first stay ended
        visit(4, 1, 1, "2023-03-23 00:00:00", 0, 1), visit(5, 2, 1, "2023-01-01 08:00:00", 0, 1),
        visit(6, 9, 1, "2023-01-01 08:00:00", 0, 1)])
    got = sorted(tuple(r) for r in visits.care_episodes(spark, star).collect())
    day = dt.date
    assert got == [(1, day(2023, 1, 1), day(2023, 2, 20), 3, 2, 12), (1, day(2023, 3, 23), day(2023, 3, 23), 1, 1, 1),
                   (9, day(2023, 1, 1), day(2023, 1, 1), 1, 1, 1)]


def test_claims_are_split_into_ready_and_held_back(spark):
    target = tempfile.mkdtemp(prefix="starcube-claims-")
    star = open_star(spark, write_star(spark, tempfile.mkdtemp(prefix="starcube-claims-")))
    star = star.with_fact(star.fact.selectExpr(
        "* EXCEPT (total_bill_ksh)", "IF(encounter_id = 1, 64400L, total_bill_ksh) AS total_bill_ksh"))
    for _ in range(2):  # a second run replaces the files of the first
        claims = {r["encounter_id"]: r["problem"] for r in releases.insurance_claims(spark, star, target).collect()}
        ready, held = spark.read.json(f"{target}/ready"), spark.read.json(f"{target}/held_back")
        assert {r["encounter_id"] for r in ready.collect()} == {i for i, p in claims.items() if p is None}
        assert {(r["encounter_id"], r["problem"]) for r in held.collect()} == {(i, p) for i, p in claims.items() if p}
    claim = ready.first()
    assert (claim["insurer"], [line["service_id"] for line in claim["lines"]]) == ("Private_A", ["S001", "S007"])
    assert claims == {1: None, 2: "no lines", 5: "bill differs"}


def test_extract_shows_no_small_group(spark, data_root):
    star = open_star(spark, f"{data_root}/sf0.01")
    target = tempfile.mkdtemp(prefix="starcube-extract-")
    got = releases.research_extract(spark, star, target)
    assert not set(got.columns) & {"encounter_id", "patient_id", "doctor_id", "date", "name"}
    assert set(FACT_COLUMNS) & set(got.columns)
    patients = star.tables.patients.join(star.fact, "patient_id", "left_semi").selectExpr(
        "patient_id", "gender", "region", "residence_type", "IF(age BETWEEN 0 AND 119, int(floor(age / 10) * 10), NULL) AS age_band")
    shown = Counter()
    for r in releases.coarse_groups(patients).collect():
        shown[r["shown"] and tuple(r["shown"])] += r["patients"]
    left_out = shown.pop(None, 0)
    assert min(shown.values()) >= 10 and sum(shown.values()) + left_out == patients.count()
