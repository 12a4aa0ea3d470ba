"""Warehouse jobs: validation before writes, repeatable builds, changes, files, merges."""

import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import write_star
from starcube.plans import warehouse as wh_jobs
from starcube.plans.hospital import open_star
from starcube.sources.tables import FACT_COLUMNS


@pytest.fixture(scope="module")
def star_dir(spark):
    return write_star(spark, tempfile.mkdtemp(prefix="starcube-wh-"))


def fact_rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_build_is_repeatable_over_existing_tables_and_views(spark, star_dir):
    target = tempfile.mkdtemp(prefix="starcube-dw-")
    star = open_star(spark, star_dir)
    first = wh_jobs.load_warehouse(spark, star, target)
    rows1 = fact_rows(first.table("fact_encounters"))
    views1 = sorted(tuple(r) for r in first.table("vw_revenue_by_wing").collect())
    second = wh_jobs.load_warehouse(spark, star, target)
    assert fact_rows(second.table("fact_encounters")) == rows1
    assert sorted(tuple(r) for r in second.table("vw_revenue_by_wing").collect()) == views1
    assert second.table("vw_encounter_details").count() == 5


def test_update_and_delete_report_counts(spark, star_dir):
    star = open_star(spark, star_dir)
    fact = star.fact.withColumn(
        "is_inpatient", F.when(F.col("encounter_id").isin(1, 2), None).otherwise(
            F.col("is_inpatient")))
    wh = wh_jobs.stored_fact(spark, star.with_fact(fact))
    assert wh_jobs.fill_inpatient_flag(wh).updated == 2
    flags = {r["encounter_id"]: r["is_inpatient"] for r in wh.table("fact_encounters").collect()}
    assert (flags[1], flags[2]) == (1, 0)
    assert wh_jobs.fill_inpatient_flag(wh).updated == 0
    assert wh_jobs.purge_before(wh, "2023-07-01 00:00:00").deleted == 4
    assert wh.table("fact_encounters").count() == 3


def test_csv_round_trip_and_failfast(spark, star_dir):
    target = tempfile.mkdtemp(prefix="starcube-csv-")
    star = open_star(spark, star_dir)
    paths = wh_jobs.export_tables(spark, star, target)
    paths = wh_jobs.export_tables(spark, star, target)  # overwrites the first export
    back = wh_jobs.import_fact_csv(spark, paths["fact_encounters"])
    assert fact_rows(back) == fact_rows(star.fact)
    bad = tempfile.mkdtemp(prefix="starcube-csv-") + "/bad.csv"
    with open(bad, "w") as fh:
        # A made-up malformed export: text in a numeric column.
        fh.write(",".join(FACT_COLUMNS) + "\r\n")
        fh.write("x,1,1,2023-01-01 00:00:00,Maternity,Insurance,0,10,0,S001\r\n")
    with pytest.raises(Exception):
        wh_jobs.import_fact_csv(spark, bad).collect()
    renamed = tempfile.mkdtemp(prefix="starcube-csv-") + "/header.csv"
    with open(renamed, "w") as fh:
        fh.write("id," + ",".join(FACT_COLUMNS[1:]) + "\n")
        fh.write("1,1,1,2023-01-01 00:00:00,Maternity,Insurance,0,10,0,S001\n")
    with pytest.raises(Exception):
        wh_jobs.import_fact_csv(spark, renamed).collect()


def test_clustered_fact_prunes_months(spark, star_dir):
    target = tempfile.mkdtemp(prefix="starcube-clu-") + "/fact"
    stored = wh_jobs.write_clustered(spark, star_dir, target)
    assert stored.select("visit_month").distinct().count() == 7
    scan = wh_jobs.scan_months(spark, target, "2023-03", "2023-04")
    assert sorted(r["encounter_id"] for r in scan.collect()) == [2, 3]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "visit_month" in plan


def test_merge_is_idempotent_and_ignores_older_versions(spark, star_dir):
    star = open_star(spark, star_dir)
    enc = star.tables.encounters
    wh = wh_jobs.new_warehouse(spark, tempfile.mkdtemp(prefix="starcube-merge-"))
    report = wh_jobs.merge_encounter_versions(wh, enc)
    assert report.inserted == 7
    again = wh_jobs.merge_encounter_versions(wh, enc)
    assert (again.inserted, again.updated, again.deleted) == (0, 0, 0)
    older = enc.filter("status = 'open'")  # an old version arriving late
    late = wh_jobs.merge_encounter_versions(wh, older)
    assert (late.inserted, late.updated, late.deleted) == (0, 0, 0)
    assert fact_rows(wh_jobs.merged_fact(wh)) == fact_rows(star.fact)


def test_merge_applies_void_and_correction(spark, star_dir):
    star = open_star(spark, star_dir)
    enc = star.tables.encounters
    wh = wh_jobs.new_warehouse(spark, tempfile.mkdtemp(prefix="starcube-merge-"))
    wh_jobs.merge_encounter_versions(wh, enc.filter("status <> 'void'"))
    assert wh.table("fact_encounters").filter("encounter_id = 8").count() == 1
    report = wh_jobs.merge_encounter_versions(wh, enc.filter("status = 'void'"))
    assert report.deleted == 1
    fix = (enc.filter("encounter_id = 3 AND status = 'billed'")
              .withColumn("total_bill_ksh", F.lit(2600).cast("bigint"))
              .withColumn("recorded_at", F.col("recorded_at") + F.expr("INTERVAL 1 DAY")))
    assert wh_jobs.merge_encounter_versions(wh, fix).updated == 1
    row = wh.table("fact_encounters").filter("encounter_id = 3").first()
    assert row["total_bill_ksh"] == 2600


def test_sessions_change_one_warehouse_in_turn(spark, star_dir):
    """Sessions A, B and A again correct, insert and purge in the same month."""
    root, star = tempfile.mkdtemp(prefix="starcube-dw-"), open_star(spark, star_dir)
    a = wh_jobs.load_warehouse(spark, star, root, None)
    b = wh_jobs.new_warehouse(spark.newSession(), root, None)
    fix = open_star(b.spark, star_dir).tables.encounters.filter("encounter_id = 4").selectExpr(
        "* EXCEPT (total_bill_ksh, recorded_at)", "77L AS total_bill_ksh", "recorded_at + INTERVAL 9 DAY AS recorded_at")
    assert wh_jobs.merge_encounter_versions(b, fix).updated == 1
    b.spark.sql(f"INSERT INTO {b.qualified('fact_encounters')} (encounter_id, patient_id, doctor_id, date, total_bill_ksh) "
                "VALUES (300, 1, 1, TIMESTAMP_NTZ '2024-01-20 10:00:00', 6)")
    b.create_view("vw_large", "SELECT encounter_id FROM {db}.fact_encounters WHERE total_bill_ksh > 70000")
    visit = "SELECT {}L AS encounter_id, 1L AS patient_id, 1L AS doctor_id, TIMESTAMP_NTZ'2024-01-21 10:00:00' AS date, 5L AS total_bill_ksh"
    # The handle that A still holds, and the folder opened again, both see B's changes.
    wh_jobs.insert_encounters(a, spark.sql(visit.format(301)))
    again = wh_jobs.new_warehouse(spark, root, None)
    wh_jobs.insert_encounters(again, spark.sql(visit.format(302)))
    for wh in (a, b, again):
        bills = {r["encounter_id"]: r["total_bill_ksh"] for r in wh_jobs.merged_fact(wh).collect()}
        assert len(bills) == 10 and (bills[4], bills[300], bills[301], bills[302]) == (77, 6, 5, 5)
    assert [r[0] for r in again.table("vw_large").collect()] == [1]
    assert again.table("vw_revenue_by_wing").count() > 0
    again.spark.sql(f"INSERT INTO {again.qualified('fact_encounters')} (encounter_id) VALUES (400)")
    assert again.table("fact_encounters").filter("encounter_id = 400").first()["stay_duration_days"] == 0


def test_run_sql_sees_tables_and_views(spark, star_dir):
    out = wh_jobs.run_sql(spark, star_dir, "SELECT count(*) AS n FROM vw_encounter_details")
    assert out.first()["n"] == 5
    out = wh_jobs.run_sql(spark, star_dir, "SELECT count(*) AS n FROM charge_lines WHERE "
                          "encounter_id = :e", args={"e": 1})
    assert out.first()["n"] == 3


def test_clustered_files_are_sorted_by_date(spark, data_root):
    import glob

    import pyarrow.parquet as pq

    target = tempfile.mkdtemp(prefix="starcube-clu-") + "/fact"
    wh_jobs.write_clustered(spark, f"{data_root}/sf0.001", target)
    files = glob.glob(f"{target}/visit_month=*/*.parquet")
    assert files
    for path in files:
        dates = pq.read_table(path, columns=["date"]).column("date").to_pylist()
        assert dates == sorted(dates)
        month = path.split("visit_month=")[1][:7]
        assert all(d.strftime("%Y-%m") == month for d in dates)


def test_csv_round_trip_of_odd_tables(spark, data_root):
    from starcube.sources.tables import PATIENTS

    star = open_star(spark, f"{data_root}/odd")
    paths = wh_jobs.export_tables(spark, star, tempfile.mkdtemp(prefix="starcube-csv-"))
    back = wh_jobs.read_csv(spark, paths["dim_patients"], PATIENTS)
    # Empty text and null both export as an empty field; compare with that folded.
    def fold(rows):
        return sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert fold(back.collect()) == fold(star.tables.patients.collect())
    fact = wh_jobs.import_fact_csv(spark, paths["fact_encounters"])
    assert fold(fact.collect()) == fold(star.fact.select(*FACT_COLUMNS).collect())


def test_sql_insert_takes_declared_defaults(spark, star_dir):
    wh = wh_jobs.load_warehouse(spark, open_star(spark, star_dir),
                                tempfile.mkdtemp(prefix="starcube-dw-"))
    spark.sql(f"INSERT INTO {wh.qualified('fact_encounters')} "
              "(encounter_id, patient_id, doctor_id, date, total_bill_ksh) "
              "VALUES (100, 1, 1, TIMESTAMP_NTZ '2024-02-01 10:00:00', 2500)")
    row = wh.table("fact_encounters").filter("encounter_id = 100").first()
    assert (row["stay_duration_days"], row["is_inpatient"], row["wing"]) == (0, 0, None)


def test_run_sql_accepts_strftime(spark, star_dir):
    from starcube.plans import reports
    query = ("SELECT strftime('%Y-%m', date) AS month, sum(total_bill_ksh) AS revenue, "
             "count(*) AS encounters FROM fact_encounters GROUP BY strftime('%Y-%m', date)")
    got = sorted(tuple(r) for r in wh_jobs.run_sql(spark, star_dir, query).collect())
    want = sorted(tuple(r) for r in reports.monthly_trend(spark, star_dir).collect())
    assert got == want
    days = wh_jobs.run_sql(spark, star_dir, "SELECT strftime('%w', date) AS d FROM "
                           "fact_encounters WHERE encounter_id = 1").first()["d"]
    assert days == "0"


def test_jobs_share_one_stored_fact(spark, star_dir):
    """Build, merge, insert, update, purge, reopen and rebuild on one warehouse."""
    root, star = tempfile.mkdtemp(prefix="starcube-dw-"), open_star(spark, star_dir)
    wh = wh_jobs.load_warehouse(spark, star, root)
    stored = lambda w: {r["encounter_id"]: r for r in wh_jobs.merged_fact(w).collect()}
    built = stored(wh)
    assert len(built) == 7 and wh_jobs.merge_encounter_versions(wh, star.tables.encounters).inserted == 0

    newer = star.tables.encounters.filter("encounter_id = 3").selectExpr(
        "* EXCEPT (total_bill_ksh, recorded_at)", "77L AS total_bill_ksh", "recorded_at + INTERVAL 9 DAY AS recorded_at")
    assert wh_jobs.merge_encounter_versions(wh, newer).updated == 1
    wh_jobs.insert_encounters(wh, spark.sql(
        "SELECT 200L AS encounter_id, 1L AS patient_id, 1L AS doctor_id, TIMESTAMP_NTZ'2024-02-01 10:00:00' AS date, 5L AS total_bill_ksh"))
    spark.sql(f"INSERT INTO {wh.qualified('fact_encounters')} (encounter_id, patient_id, doctor_id, date, total_bill_ksh) "
              "VALUES (201, 1, 1, TIMESTAMP_NTZ '2024-02-03 10:00:00', 6)")
    assert stored(wh)[3]["total_bill_ksh"] == 77 and set(stored(wh)) == {*built, 200, 201}
    wh_jobs.fill_inpatient_flag(wh)
    old = [i for i, r in built.items() if str(r["date"]) < "2023-04-01"]
    assert wh_jobs.purge_before(wh, "2023-04-01 00:00:00").deleted == len(old) > 0
    left = stored(wh)
    assert set(left) == {*built, 200, 201} - set(old)

    # A catalog that has never seen the warehouse, as in a later session.
    later = wh_jobs.new_warehouse(spark, root, None)
    assert stored(later) == left
    again = wh_jobs.merge_encounter_versions(later, star.tables.encounters.filter("encounter_id = 4").selectExpr(
        "* EXCEPT (status, recorded_at)", "'void' AS status", "recorded_at + INTERVAL 9 DAY AS recorded_at"))
    assert again.deleted == 1 and set(stored(later)) == set(left) - {4}
    assert stored(wh_jobs.load_warehouse(spark, star, root)) == built


def test_import_fails_even_if_the_bad_field_is_not_read(spark):
    folder = tempfile.mkdtemp(prefix="starcube-csv-")
    columns = ",".join(FACT_COLUMNS)
    with open(f"{folder}/fact.csv", "w", encoding="utf-8") as out:
        out.write(f"{columns}\nx{',' * (len(FACT_COLUMNS) - 1)}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        wh_jobs.import_fact_csv(spark, folder).count()


def test_readmissions_follow_an_inpatient_stay(spark):
    """Made-up visits: a stay, then visits during it, within 30 days and later."""
    from starcube.plans.reports import readmissions
    star = open_star(spark, fixtures_star(spark))
    day = "TIMESTAMP_NTZ'2023-01-01 08:00:00' + make_dt_interval({})"
    visits = [(1, 1, 0, 2), (2, 1, 1, 0), (3, 1, 32, 0), (4, 1, 33, 0), (5, 2, 0, 0), (6, 2, 3, 0), (7, 9, 0, 2), (8, 9, 5, 0)]
    fact = spark.sql(" UNION ALL ".join(
        f"SELECT {i}L AS encounter_id, {p}L AS patient_id, 'W' AS wing, {day.format(d)} AS date, {s}L AS stay_duration_days"
        for i, p, d, s in visits))
    got = readmissions(spark, star.with_fact(fact)).first()
    assert (got["visits"], got["readmissions"]) == (8, 1)


def fixtures_star(spark):
    return write_star(spark, tempfile.mkdtemp(prefix="starcube-star-"))
