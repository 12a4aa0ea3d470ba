"""Loads into a stored warehouse and answers precomputed from it."""

import tempfile

import pytest

from fixtures import write_star
from starcube.operators.filters import Equals, Members
from starcube.operators.measures import total
from starcube.plans import aggregates, reports, rollups
from starcube.plans import warehouse as wh_jobs
from starcube.plans.hospital import open_star


@pytest.fixture(scope="module")
def star_dir(spark):
    return write_star(spark, tempfile.mkdtemp(prefix="starcube-loads-"))


@pytest.fixture(scope="module")
def wh(spark, star_dir):
    root = tempfile.mkdtemp(prefix="starcube-loads-")
    wh_jobs.load_warehouse(spark, open_star(spark, star_dir), root, None)
    return wh_jobs.new_warehouse(spark.newSession(), root, None)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stored_cube_answers_like_the_fact(spark, star_dir, wh):
    aggregates.store_cube(wh)
    star = open_star(spark, star_dir)
    revenue, fact_revenue = total("revenue", "revenue"), total("total_bill_ksh", "revenue")
    level = aggregates.cube_level
    assert rows(level(wh, ["region"]).aggregate(["region"], [revenue])) == rows(
        star.cube.aggregate(["region"], [fact_revenue]))
    sliced = level(wh, ["wing", "specialty"]).where(Equals("wing", "General Outpatient"))
    assert rows(sliced.aggregate(["specialty"], [revenue])) == rows(
        star.cube.where(Equals("wing", "General Outpatient")).aggregate(["specialty"], [fact_revenue]))
    diced = level(wh, ["gender", "wing", "payment_method"]).where(
        Members("gender", ["Female"]), Members("payment_method", ["Insurance"]))
    assert rows(diced.aggregate(["wing"], [revenue])) == [("Emergency Room", 43500), ("Maternity", 72500)]
    pivot = level(wh, ["wing", "payment_method"]).pivot(["wing"], "payment_method", ["Insurance"], revenue)
    assert ("Maternity", 72500) in rows(pivot)
    plan = diced.aggregate(["wing"], [revenue])._jdf.queryExecution().executedPlan().toString()
    assert "encounter_cube" in plan and "fact_encounters" not in plan and "PartitionFilters: [isnotnull(level" in plan
    with pytest.raises(KeyError):
        level(wh, ["doctor_name"])


def test_dashboard_reads_stored_tables_and_adds_up(wh):
    board = aggregates.refresh_dashboard(wh)
    sums = {r[0]: (r[1], r[2]) for r in board.groupBy("report").agg({"revenue": "sum", "encounters": "sum"}).selectExpr(
        "report", "`sum(revenue)`", "`sum(encounters)`").collect()}
    assert len(sums) == 14 and set(sums.values()) == {(121001, 5)}


def test_reports_run_on_the_stored_star(spark, star_dir, wh):
    stored = wh_jobs.stored_star(wh)
    for report in (reports.overview, rollups.drill_specialty, rollups.revenue_quarterly):
        assert rows(report(wh.spark, stored)) == rows(report(spark, star_dir))
