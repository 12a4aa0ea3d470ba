"""Reports over the hand-written star: orphans, nulls, ties, boundaries, cross-filters."""

import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import write_star
from starcube.functions import calendar as cal
from starcube.plans import billing, pivots, reports, rollups, slices, warehouse, workbook


@pytest.fixture(scope="module")
def star_dir(spark):
    return write_star(spark, tempfile.mkdtemp(prefix="starcube-edge-"))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_billed_fact_keeps_latest_billed_version(spark, star_dir):
    totals = one(warehouse.warehouse_totals(spark, star_dir))
    assert totals["encounters"] == 7  # visit 8 is void at its latest version
    assert totals["revenue"] == 128701


def test_left_star_keeps_orphans(spark, star_dir):
    cube = warehouse.cube_table(spark, star_dir)
    assert cube.count() == 7
    assert one(rollups.revenue_by_country(spark, star_dir))["revenue"] == 128701


def test_detail_view_drops_patient_and_doctor_orphans(spark, star_dir):
    view = warehouse.encounter_details_view(spark, star_dir)
    assert view.count() == 5
    assert one(view.agg(F.sum("total_bill_ksh")))[0] == 121001


def test_orphan_audit(spark, star_dir):
    got = {r["foreign_key"]: (r["orphan_rows"], r["orphan_keys"])
           for r in warehouse.orphan_audit(spark, star_dir).collect()}
    assert got == {"patient_id": (1, 1), "doctor_id": (1, 1), "primary_service_id": (1, 1),
                   "charge_lines.encounter_id": (1, 1)}


def test_null_region_is_its_own_group(spark, star_dir):
    got = {r["region"]: r["revenue"] for r in rollups.revenue_by_region(spark, star_dir).collect()}
    assert got == {"Nairobi": 76200, "Kiambu": 5001, None: 47500}


def test_empty_member_list_keeps_nothing(spark, star_dir):
    row = one(slices.dice_kpis(spark, star_dir, wings=[]))
    assert (row["encounters"], row["revenue"], row["avg_bill"]) == (0, 0, None)


def test_age_range_drops_null_ages_and_orphans(spark, star_dir):
    assert one(slices.dice_kpis(spark, star_dir))["encounters"] == 5


def test_null_inside_member_list_matches_null(spark, star_dir):
    row = one(slices.dice_kpis(spark, star_dir, regions=[None], age_range=None))
    assert row["encounters"] == 2  # patient 3 (no region) and the orphan visit


def test_ties_break_on_key(spark, star_dir):
    first = reports.payment_mix(spark, star_dir).first()
    assert (first["payment_method"], first["encounters"]) == ("Insurance", 3)


def test_pivot_rounds_half_to_even_and_fills_zero(spark, star_dir):
    rows = {r["region"]: r for r in pivots.pivot_region_gender(spark, star_dir).collect()}
    assert rows["Kiambu"]["male"] == 2500.0
    assert rows["Kiambu"]["female"] == 0.0
    assert None not in rows


def test_quarter_with_and_without_year(spark, star_dir):
    assert one(slices.slice_kpis(spark, star_dir, dim="quarter", value=1))["encounters"] == 3
    totals = [r for r in slices.slice_quarter(spark, star_dir, 2023, 1).collect() if r["is_total"]]
    assert totals[0]["encounters"] == 2


def test_mean_age_by_encounter_and_inpatient_stay(spark, star_dir):
    row = one(reports.overview(spark, star_dir))
    assert row["mean_age"] == pytest.approx(59.6)
    assert row["avg_inpatient_stay"] == pytest.approx(1.5)
    assert row["inpatient_pct"] == pytest.approx(200 / 7)


def test_elderly_er_boundaries(spark, star_dir):
    row = one(slices.dice_elderly_er(spark, star_dir, year=2023))
    assert (row["encounters"], row["revenue"]) == (1, 0)


def test_specialty_counts_doctors_with_encounters(spark, star_dir):
    rows = {r["specialty"]: r for r in reports.specialty_performance(spark, star_dir).collect()}
    assert (rows["Cardiologist"]["doctors"], rows["Cardiologist"]["encounters"]) == (1, 3)


def test_weekday_number_sunday_is_zero(spark):
    df = spark.createDataFrame([("2023-01-01 00:00:00",)], "t STRING")
    assert df.select(cal.weekday_number(cal.parse_timestamp("t"))).first()[0] == "0"


def test_cross_filter_compares_pairs(spark, star_dir):
    picked = [("Female", "Kiambu"), ("Male", "Nairobi")]
    assert workbook.admission_trends(spark, star_dir, selected=picked).count() == 0
    both = [("Female", "Nairobi"), ("Male", "Kiambu")]
    got = workbook.admission_trends(spark, star_dir, selected=both)
    assert one(got.agg(F.sum("encounters")))[0] == 5


def test_bill_from_lines(spark, star_dir):
    bills = {r["encounter_id"]: r for r in billing.bill_encounters(spark, star_dir).collect()}
    assert bills[1]["total_bill_ksh"] == 64400  # the re-sent line counts once
    assert bills[1]["primary_service_id"] == "S007"
    assert (bills[2]["line_count"], bills[2]["primary_service_id"]) == (0, "S001")
    assert (bills[4]["unpriced_lines"], bills[4]["total_bill_ksh"]) == (1, 3100)
    assert bills[5]["primary_service_id"] == "S012"


def test_levels_add_up(spark, star_dir):
    levels = rollups.operations_rollup_levels(spark, star_dir).collect()
    by_level = {}
    for r in levels:
        by_level.setdefault(r["level"], 0)
        by_level[r["level"]] += r["revenue"]
    assert set(by_level.values()) == {128701}
    assert len([r for r in levels if r["level"] == "total"]) == 1
