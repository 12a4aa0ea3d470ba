"""Streaming feed with a restart, approximate figures, and the data-dependent pivot."""

import math
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import duckdb_over, rows_of_duckdb
from fixtures import write_star
from starcube.plans import pivots, reports
from starcube.plans.hospital import open_star
from starcube.plans.warehouse import merged_fact
from starcube.sources.tables import FACT_COLUMNS
from starcube.streaming.feed import run_feed


@pytest.fixture(scope="module")
def star_dir(spark):
    return write_star(spark, tempfile.mkdtemp(prefix="starcube-stream-"))


def test_stream_survives_restart_and_late_versions(spark, star_dir):
    run = tempfile.mkdtemp(prefix="starcube-feed-")
    feed, target, ckpt = f"{run}/feed", f"{run}/table", f"{run}/ckpt"
    star = open_star(spark, star_dir)
    enc = star.tables.encounters
    # Newest versions first, so older ones arrive late after the restart.
    enc.filter("status <> 'open'").coalesce(1).write.mode("append").parquet(feed)
    first = merged_fact(run_feed(spark, feed, target, ckpt, max_files_per_trigger=1))
    expected = sorted(tuple(r) for r in star.fact.select(*FACT_COLUMNS).collect())
    assert sorted(tuple(r) for r in first.collect()) == expected
    enc.filter("status = 'open'").coalesce(1).write.mode("append").parquet(feed)
    second = merged_fact(run_feed(spark, feed, target, ckpt, max_files_per_trigger=1))
    assert sorted(tuple(r) for r in second.collect()) == expected


def test_stream_daily_revenue_matches_batch(spark, star_dir):
    run = tempfile.mkdtemp(prefix="starcube-feed-")
    enc = open_star(spark, star_dir).tables.encounters
    enc.repartition(3).write.mode("append").parquet(f"{run}/feed")
    got = run_feed(spark, f"{run}/feed", f"{run}/t", f"{run}/c", daily=True, max_files_per_trigger=1)
    assert got.table("daily_revenue").agg(F.sum("revenue")).first()[0] == 128701
    assert got.table("daily_revenue").count() == 7

    def files():
        return {p.parent.name: {q.name for q in p.parent.iterdir()} for p in Path(run, "t").glob("*/visit_month=*/*.parquet")}

    # A correction of one visit rewrites its month and no other.
    before = files()
    enc.filter("encounter_id = 4").selectExpr("* EXCEPT (total_bill_ksh, recorded_at)", "1L AS total_bill_ksh",
        "recorded_at + INTERVAL 9 DAY AS recorded_at").write.mode("append").parquet(f"{run}/feed")
    got = run_feed(spark, f"{run}/feed", f"{run}/t", f"{run}/c", daily=True)
    assert got.table("daily_revenue").agg(F.sum("revenue")).first()[0] == 128701 - 2501 + 1
    assert {month for month, names in files().items() if names != before[month]} == {"visit_month=2024-01"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_monthly_patients_within_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r["month"]: r for r in reports.approx_monthly_patients(spark, path).collect()}
    exact = rows_of_duckdb(duckdb_over(path), """
        WITH l AS (SELECT encounter_id, max(recorded_at) AS m FROM encounters GROUP BY 1),
        f AS (SELECT DISTINCT e.* FROM encounters e JOIN l ON e.encounter_id = l.encounter_id
              AND e.recorded_at = l.m WHERE e.status = 'billed')
        SELECT strftime(date, '%Y-%m'), count(*), count(DISTINCT patient_id) FROM f GROUP BY 1""")[1]
    assert len(got) == len(exact)
    for month, rows, patients in exact:
        row = got[month]
        assert row["encounters"] == rows
        if patients < 100:
            assert row["approx_patients"] == patients
        else:
            assert abs(row["approx_patients"] - patients) <= 0.05 * patients


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_bill_quantiles_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    star = open_star(spark, path)
    bills = {}
    for r in star.fact.select("wing", "total_bill_ksh").dropna(subset=["total_bill_ksh"]).collect():
        bills.setdefault(r["wing"], []).append(r["total_bill_ksh"])
    got = reports.approx_bill_quantiles(spark, path).collect()
    assert {r["wing"] for r in got} == set(bills)
    for r in got:
        values = sorted(bills[r["wing"]])
        n = len(values)
        assert r["bills"] == n
        for q, col in ((0.5, "p50_bill"), (0.9, "p90_bill")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, f"{col} is not a bill of the wing"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_month_wing_status_pivot_against_brute_force(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = pivots.pivot_month_wing_status(spark, path)
    fact = open_star(spark, path).fact.collect()
    cells, months = {}, set()
    for r in fact:
        months.add(r["date"].month)
        status = {1: "inpatient", 0: "outpatient"}.get(r["is_inpatient"])
        wing = {"General Outpatient": "general_outpatient", "Maternity": "maternity",
                "Emergency Room": "emergency_room"}.get(r["wing"])
        if wing and status:
            key = (r["date"].month, f"{wing}_{status}")
            cells[key] = cells.get(key, 0) + (r["total_bill_ksh"] or 0)
    # Pairs that never occur have a column too.
    assert set(got.columns) == {"month"} | {
        f"{wing}_{status}" for wing in ("general_outpatient", "maternity", "emergency_room")
        for status in ("outpatient", "inpatient")}
    rows = {r["month"]: r for r in got.collect()}
    assert set(rows) == months
    for (month, name), value in cells.items():
        assert rows[month][name] == value


def test_custom_pivot_checks_axes(spark, data_root):
    path = f"{data_root}/sf0.001"
    with pytest.raises(ValueError):
        pivots.pivot_custom(spark, path, rows="wing", column="wing")
    out = pivots.pivot_custom(spark, path, rows="region", column="gender", agg="count",
                              value="encounter_id")
    total = out.select(sum(F.col(c) for c in out.columns if c != "region")).collect()
    assert sum(r[0] for r in total) > 0
