"""Warehouse jobs of the hospital star: load, audit, views, exports and changes.

``build_warehouse`` is the full refresh: it validates the raw tables, writes
the three dimensions and the billed fact as warehouse tables, audits orphan
foreign keys (a warning, not a failure) and defines the two views. It can
run again over existing tables and views. The other jobs work on a built
warehouse or on the billed fact directly.

Outputs go below the folder the session names in ``spark.checkpoint.dir``
unless a target folder is given.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions import calendar as cal
from starcube.operators.cube import Cube
from starcube.operators.versions import latest_versions
from starcube.plans.hospital import (
    BILLED_FACT_SQL, HospitalStar, open_star, open_tables, star_cube)
from starcube.session import new_run_dir
from starcube.sources.tables import ENCOUNTERS, FACT, FACT_COLUMNS, RawTables
from starcube.sources.warehouse import ChangeReport, Warehouse, validate, violation_counts

log = logging.getLogger(__name__)

DATABASE = "hospital_dw"
FACT_TABLE = "fact_encounters"
VERSIONS_TABLE = "encounter_versions"
MONTH = "visit_month"
# Columns that must hold a value in each warehouse table.
REQUIRED = {
    "patients": ("patient_id", "name"),
    "doctors": ("doctor_id", "doctor_name"),
    "services": ("service_id", "service_name"),
    FACT_TABLE: ("patient_id", "doctor_id", "date", "total_bill_ksh"),
}
KEYS = {"patients": ("patient_id",), "doctors": ("doctor_id",), "services": ("service_id",),
        FACT_TABLE: ("encounter_id",)}
# Defaults of omitted fact columns on insert.
FACT_DEFAULTS = {"stay_duration_days": 0, "is_inpatient": 0}

ENCOUNTER_DETAILS_VIEW = "vw_encounter_details"
REVENUE_BY_WING_VIEW = "vw_revenue_by_wing"


def encounter_details(fact: DataFrame, patients: DataFrame, doctors: DataFrame,
                      services: DataFrame) -> DataFrame:
    """Each encounter with patient, doctor and primary-service attributes.

    Inner joins to patients and doctors drop orphan rows; the service join
    is left, so an unknown or missing service gives null service columns.
    """
    cube: Cube = (star_cube(fact, patients, doctors, services)
                  .join_type("patients", "inner").join_type("doctors", "inner"))
    rows = cube.rows(["encounter_id", "date", "wing", "payment_method", "total_bill_ksh",
                      "stay_duration_days", "is_inpatient", "name", "age", "gender", "region",
                      "residence_type", "insurance_provider", "doctor_name", "specialty",
                      "service_name", "category", "unit_cost_ksh"])
    return (rows.withColumnRenamed("name", "patient_name")
                .withColumnRenamed("category", "service_category"))


def revenue_by_wing(fact: DataFrame) -> DataFrame:
    """Encounters, revenue, average bill and inpatient count per wing."""
    return fact.groupBy("wing").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_bill_ksh").alias("total_revenue"),
        F.avg("total_bill_ksh").cast("double").alias("avg_bill"),
        F.count_if(F.col("is_inpatient") == 1).alias("inpatient_count"))


# The two views, as SQL over the warehouse tables.
ENCOUNTER_DETAILS_VIEW_QUERY = """
SELECT f.encounter_id, f.date, f.wing, f.payment_method, f.total_bill_ksh, f.stay_duration_days,
       f.is_inpatient, p.name AS patient_name, p.age, p.gender, p.region, p.residence_type,
       p.insurance_provider, d.doctor_name, d.specialty, s.service_name,
       s.category AS service_category, s.unit_cost_ksh
FROM {db}.fact_encounters f
JOIN {db}.patients p ON f.patient_id = p.patient_id
JOIN {db}.doctors d ON f.doctor_id = d.doctor_id
LEFT JOIN {db}.services s ON f.primary_service_id = s.service_id"""

REVENUE_BY_WING_VIEW_QUERY = """
SELECT wing, count(*) AS encounter_count, sum(total_bill_ksh) AS total_revenue,
       CAST(avg(total_bill_ksh) AS DOUBLE) AS avg_bill,
       count_if(is_inpatient = 1) AS inpatient_count
FROM {db}.fact_encounters GROUP BY wing"""


def define_views(wh: Warehouse) -> None:
    """Create or replace the detail and wing summary views over the warehouse tables."""
    wh.create_view(ENCOUNTER_DETAILS_VIEW, ENCOUNTER_DETAILS_VIEW_QUERY)
    wh.create_view(REVENUE_BY_WING_VIEW, REVENUE_BY_WING_VIEW_QUERY)


def new_warehouse(spark: SparkSession, target: str | None,
                  database: str | None = DATABASE) -> Warehouse:
    """A warehouse in ``target`` (default: a fresh folder below the shared folder).

    ``database=None`` names a catalog database of its own for this run, for
    scratch warehouses that must not repoint the shared ``hospital_dw`` names.
    """
    root = target or new_run_dir(spark, "warehouse")
    if database is None:
        database = f"{DATABASE}_{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, root, database)


def load_warehouse(spark: SparkSession, star: HospitalStar, target: str | None = None,
                   database: str | None = DATABASE, required: Mapping[str, Sequence[str]] = REQUIRED
                   ) -> Warehouse:
    """Full refresh of the warehouse from a star of raw tables.

    Every table is validated before the first write, so a bad input leaves
    an existing warehouse as it was. The fact's validation reads only the
    columns it tests; its rows are written once, and audited as stored.
    ``required`` names the columns per table that must hold a value.
    """
    t = star.tables
    dimensions = {"patients": t.patients, "doctors": t.doctors, "services": t.services}
    for name, df in dimensions.items():
        validate(df, name, KEYS[name], required.get(name, ()))
    validate(star.fact, FACT_TABLE, (), required.get(FACT_TABLE, ()))  # one row per visit by construction
    wh = new_warehouse(spark, target, database)
    for name, df in dimensions.items():
        wh.write(name, df)
    write_fact(wh, star.fact, latest_versions(t.encounters, "encounter_id", "recorded_at"))
    warn_of_orphans(foreign_key_orphans(stored_star(wh)))
    define_views(wh)
    return wh


def warn_of_orphans(audit: DataFrame) -> None:
    for row in audit.collect():
        if row["orphan_rows"]:
            log.warning("%d rows (%d keys) of %s have no match", row["orphan_rows"],
                        row["orphan_keys"], row["foreign_key"])


def stored_star(wh: Warehouse) -> HospitalStar:
    """The star over the stored dimensions and fact, for any report on the cube.

    The encounter feed and its lines are no warehouse tables; reports that
    need them read the raw folder.
    """
    return HospitalStar(RawTables(*[wh.table(n) for n in ("patients", "doctors", "services")]), merged_fact(wh))


def build_warehouse(spark: SparkSession, source: str | HospitalStar,
                    target: str | None = None) -> DataFrame:
    """Full refresh; returns the fact table as written."""
    return merged_fact(load_warehouse(spark, open_star(spark, source), target))


# Rules that a load checks: key columns and columns that must hold a value, per raw table.
RAW_RULES = {
    "patients": (("patient_id",), ("name",)),
    "doctors": (("doctor_id",), ("doctor_name",)),
    "services": (("service_id",), ("service_name",)),
    "encounters": (("encounter_id", "recorded_at"), ("patient_id", "doctor_id", "date")),
    "charge_lines": (("encounter_id", "position"), ()),
}


def check_constraints(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Key and not-null violations per table and rule, zero counts included.

    Each table is read once: nulls are counted per key on the way to finding
    repeated keys.
    """
    tables = open_tables(spark, source).as_dict()
    reports = []
    for table, (key, required) in RAW_RULES.items():
        counts = violation_counts(tables[table], key, required)
        rules = [("duplicate_key", ",".join(key), "repeated_keys"), *[("not_null", c, c) for c in required]]
        reports.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(columns).alias("column_name"), F.col(count).alias("violations"))
            for rule, columns, count in rules])).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, reports)


def orphans(rows: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and distinct keys per foreign key with no referenced row; nulls are no orphans.

    ``references`` maps each foreign key column of ``rows`` to the referenced
    table and its key. The rows are read once, whatever the number of keys,
    and counted per key value before the join: a key held by a large share of
    the rows cannot skew it. A key is tagged with its column and compared as text.
    """
    def tagged(column: str, value: str):
        return F.struct(F.lit(column).alias("foreign_key"), F.col(value).cast("string").alias("key"))

    used = (rows.select(F.explode(F.array(*[tagged(c, c) for c in references])).alias("k")).select("k.*")
                .groupBy("foreign_key", "key").agg(F.count(F.lit(1)).alias("_rows")))
    known = reduce(DataFrame.unionByName, [
        table.select(tagged(column, key).alias("k")).select("k.*") for column, (table, key) in references.items()])
    missing = used.filter(F.col("key").isNotNull()).join(known, ["foreign_key", "key"], "left_anti")
    counted = missing.groupBy().agg(*[
        F.struct(F.coalesce(F.sum(F.when(F.col("foreign_key") == c, F.col("_rows"))), F.lit(0).cast("bigint")).alias("orphan_rows"),
                 F.count_if(F.col("foreign_key") == c).alias("orphan_keys")).alias(c) for c in references])
    return counted.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("foreign_key"), F.col(c)["orphan_rows"].alias("orphan_rows"),
                 F.col(c)["orphan_keys"].alias("orphan_keys")) for c in references])).alias("r")).select("r.*")


def foreign_key_orphans(star: HospitalStar) -> DataFrame:
    """Fact rows whose patient, doctor or primary service is unknown."""
    t = star.tables
    return orphans(star.fact, {"patient_id": (t.patients, "patient_id"), "doctor_id": (t.doctors, "doctor_id"),
                               "primary_service_id": (t.services, "service_id")})


def orphan_audit(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Fact rows and charge lines whose foreign key matches nothing."""
    star = open_star(spark, source)
    lines = orphans(star.tables.charge_lines, {"encounter_id": (star.tables.encounters, "encounter_id")})
    return foreign_key_orphans(star).unionByName(
        lines.withColumn("foreign_key", F.lit("charge_lines.encounter_id")))


def table_counts(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Stored row count of the dimensions, the feed and its lines, and of the billed fact."""
    star = open_star(spark, source)
    tables = star.tables.as_dict()
    parts = [tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name in ("patients", "doctors", "services", "encounters", "charge_lines")]
    parts.append(star.fact.agg(F.lit(FACT_TABLE).alias("table_name"),
                               F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def warehouse_totals(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Encounters, revenue and average bill of the fact, printed after a load."""
    fact = open_star(spark, source).fact
    return fact.agg(F.count(F.lit(1)).alias("encounters"),
                    F.coalesce(F.sum("total_bill_ksh"), F.lit(0).cast("bigint")).alias("revenue"),
                    F.avg("total_bill_ksh").cast("double").alias("avg_bill"))


def encounter_details_view(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """The detail view, defined as vw_encounter_details for the session; nothing is stored."""
    register_views(spark, open_star(spark, source))
    return spark.table(ENCOUNTER_DETAILS_VIEW)


def revenue_by_wing_view(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """The wing summary view, defined as vw_revenue_by_wing for the session; nothing is stored."""
    register_views(spark, open_star(spark, source))
    return spark.table(REVENUE_BY_WING_VIEW)


CUBE_COLUMNS = FACT_COLUMNS + [
    "name", "age", "gender", "region", "residence_type", "insurance_provider", "doctor_name",
    "specialty", "category", "service_name", "unit_cost_ksh", "year", "quarter", "month",
    "visit_date", "month_name", "day_name"]


def materialize_cube(spark: SparkSession, star: HospitalStar, target: str | None = None
                     ) -> DataFrame:
    """Write the denormalised, calendar-enriched cube once and return the stored table.

    Reports can then run on it through ``star.with_fact(stored)``: its
    dimension columns are already present, so no join runs again.
    """
    path = target or new_run_dir(spark, "cube")
    star.cube.rows(CUBE_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cube_table(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """The cube materialised once for reuse, read back from storage."""
    return materialize_cube(spark, open_star(spark, source))


# ----------------------------------------------------------------------------
# Files: CSV exchange and the month-partitioned fact
# ----------------------------------------------------------------------------
# Header line, standard quoting (a quote inside a field is doubled), and
# white space kept as stored: the writer would otherwise trim it.
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": cal.TIMESTAMP_FORMAT,
               "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, for BI tools; replaces an earlier export at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV with a declared schema; a malformed field or header fails the read."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
                 .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))


def export_tables(spark: SparkSession, star: HospitalStar, target: str) -> dict[str, str]:
    """Export the fact and the three dimensions as CSV folders below ``target``."""
    t = star.tables
    outputs = {FACT_TABLE: star.fact, "dim_patients": t.patients, "dim_doctors": t.doctors,
               "dim_services": t.services}
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{target.rstrip('/')}/{name}"
        write_csv(df, paths[name])
    return paths


def export_csv(spark: SparkSession, source: str | HospitalStar,
               target: str | None = None) -> DataFrame:
    """Export the warehouse as CSV; return the fact export read back as text."""
    target = target or new_run_dir(spark, "export")
    paths = export_tables(spark, open_star(spark, source), target)
    text_schema = ", ".join(f"`{c}` STRING" for c in FACT_COLUMNS)
    return spark.read.schema(text_schema).options(**CSV_OPTIONS).csv(paths[FACT_TABLE])


def import_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load an exported fact CSV with the declared fact schema (no inference).

    The typed rows are written once, which converts every field: a malformed
    one fails the load even if a later query would not read it.
    """
    stored = new_run_dir(spark, "import")
    read_csv(spark, path, FACT).write.parquet(stored)
    return spark.read.schema(FACT).parquet(stored)


def write_clustered(spark: SparkSession, source: str | HospitalStar,
                    target: str | None = None) -> DataFrame:
    """Write the fact partitioned by visit month, sorted by date; return it read back.

    Rows are range-partitioned on date, so each task holds a contiguous
    period and writes one sorted file per month it spans: no task gets a
    whole month, and a month's files are already in date order.
    """
    path = target or new_run_dir(spark, "fact_by_month")
    fact = open_star(spark, source).fact.withColumn("visit_month", cal.month_text("date"))
    (fact.repartitionByRange("date")
         .sortWithinPartitions("visit_month", "date")
         .write.mode("overwrite").partitionBy("visit_month").parquet(path))
    return read_clustered(spark, path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in FACT.fields]
                       + ["visit_month STRING"])
    return spark.read.schema(schema).parquet(path)


def scan_months(spark: SparkSession, path: str, first_month: str, last_month: str) -> DataFrame:
    """Fact rows of visit months first to last ('yyyy-MM'), read from those folders only."""
    stored = read_clustered(spark, path)
    in_range = (F.col("visit_month") >= first_month) & (F.col("visit_month") <= last_month)
    return stored.filter(in_range).select(*FACT_COLUMNS)


def scan_fact_range(spark: SparkSession, source: str | HospitalStar,
                    first_month: str = "2024-01", last_month: str = "2024-03") -> DataFrame:
    """Store the month-partitioned fact, then read back only the requested months."""
    path = new_run_dir(spark, "fact_by_month")
    write_clustered(spark, source, path)
    return scan_months(spark, path, first_month, last_month)


# ----------------------------------------------------------------------------
# Changes to the stored fact
# ----------------------------------------------------------------------------
def stored_fact(spark: SparkSession, star: HospitalStar, target: str | None = None,
                database: str | None = None) -> Warehouse:
    """A warehouse holding just the billed fact table.

    Without a database name it gets a catalog database of its own.
    """
    wh = new_warehouse(spark, target, database)
    write_fact(wh, star.fact)
    return wh


def write_fact(wh: Warehouse, fact: DataFrame, versions: DataFrame | None = None) -> None:
    """Store the whole fact by visit month, and the latest version seen of each visit.

    Every job that changes the fact relies on this one layout.
    """
    month = cal.month_text("date")
    wh.write(FACT_TABLE, fact.select(*FACT_COLUMNS, month.alias(MONTH)), MONTH, FACT_DEFAULTS)
    if versions is None:
        if not wh.exists(VERSIONS_TABLE):
            return  # the first merge makes it
        versions = wh.spark.createDataFrame([], ENCOUNTERS)
    wh.write(VERSIONS_TABLE, versions.select("encounter_id", "recorded_at", "status", month.alias(MONTH)), MONTH)


def settle_inserted_rows(wh: Warehouse) -> None:
    """Move rows that a SQL insert left without a visit month to the month of their date.

    A move that was cut short is completed by the next one: rows that have
    reached their month are not added again.
    """
    if not wh.exists(FACT_TABLE):
        return
    fact = wh.table(FACT_TABLE)
    if None not in wh.partitions(FACT_TABLE):
        return
    loose = fact.filter(F.col(MONTH).isNull()).withColumn(MONTH, cal.month_text("date"))
    settled = fact.filter(F.col(MONTH).isNotNull()).select("encounter_id", MONTH)
    moved = loose.join(settled, ["encounter_id", MONTH], "left_anti")
    wh.append(FACT_TABLE, moved)
    wh.replace_partitions(FACT_TABLE, fact.filter("false"), [None], written=())


def insert_encounters(wh: Warehouse, rows: DataFrame) -> ChangeReport:
    """Append new encounters to the fact; omitted stay and flag default to 0."""
    settle_inserted_rows(wh)
    rows = rows.withColumn(MONTH, cal.month_text("date"))
    return wh.insert(FACT_TABLE, rows, KEYS[FACT_TABLE], REQUIRED[FACT_TABLE], FACT_DEFAULTS)


def fill_inpatient_flag(wh: Warehouse) -> ChangeReport:
    """Set a missing inpatient flag from the stay: 1 when the stay is above 0, else 0."""
    settle_inserted_rows(wh)
    stay = F.col("stay_duration_days")
    return wh.update(FACT_TABLE,
                     {"is_inpatient": F.when(stay > 0, F.lit(1)).otherwise(F.lit(0))},
                     F.col("is_inpatient").isNull() & stay.isNotNull())


def purge_before(wh: Warehouse, cutoff: str) -> ChangeReport:
    """Delete visits before a retention cutoff 'yyyy-MM-dd HH:mm:ss'."""
    settle_inserted_rows(wh)
    return wh.delete(FACT_TABLE, F.col("date") < F.lit(cutoff).cast("timestamp_ntz"))


def update_rows(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Fill the missing inpatient flags of the stored fact; return the table after it."""
    wh = stored_fact(spark, open_star(spark, source))
    report = fill_inpatient_flag(wh)
    log.info("update_rows: %s", report)
    return merged_fact(wh)


def delete_rows(spark: SparkSession, source: str | HospitalStar,
                cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Purge visits before the cutoff from the stored fact; return the table after it."""
    wh = stored_fact(spark, open_star(spark, source))
    report = purge_before(wh, cutoff)
    log.info("delete_rows: %s", report)
    return merged_fact(wh)


# ----------------------------------------------------------------------------
# Incremental merge of encounter versions
# ----------------------------------------------------------------------------


def merge_encounter_versions(wh: Warehouse, batch: DataFrame) -> ChangeReport:
    """Merge newly recorded encounter versions into the stored fact by encounter_id.

    The warehouse keeps, next to the fact, the latest (recorded_at, status)
    seen per visit. A batch version wins only if it is newer than that, so
    late older versions change nothing and merging a batch twice is a no-op.
    A winning billed version inserts or replaces the visit's fact row; a
    winning open or void version removes it.

    Both tables are partitioned by visit month, which never changes between
    versions of a visit. Only the months holding winning versions are read
    and rewritten; a batch of recent corrections therefore costs a few
    months, not the whole table. The versions are noted after the fact, so a
    merge that was cut short is completed by running it again.
    """
    if not wh.exists(VERSIONS_TABLE):
        fact = merged_fact(wh) if wh.exists(FACT_TABLE) else wh.spark.createDataFrame([], FACT)
        write_fact(wh, fact, wh.spark.createDataFrame([], ENCOUNTERS))
    settle_inserted_rows(wh)
    incoming = latest_versions(batch, "encounter_id", "recorded_at").withColumn(
        MONTH, cal.month_text("date"))
    batch_months = [r[0] for r in batch.select(cal.month_text("date")).distinct().collect()]
    seen = wh.table(VERSIONS_TABLE).filter(F.col(MONTH).isin(batch_months))
    newer = (incoming.join(seen.select("encounter_id", F.col("recorded_at").alias("_seen_at")),
                           "encounter_id", "left")
                     .filter(F.col("_seen_at").isNull() | (F.col("recorded_at") > F.col("_seen_at")))
                     .drop("_seen_at"))
    # Cut the lineage once: the winners are read several times below, and must
    # not be recomputed against tables this merge is about to switch.
    newer = newer.checkpoint(eager=True)
    fact = wh.table(FACT_TABLE).filter(F.col(MONTH).isin(batch_months))
    # One pass per touched month: what the winners do to the stored rows, and
    # how many rows each month keeps (a month left empty is dropped).
    stored = fact.select("encounter_id", MONTH).withColumn("_stored", F.lit(True))
    outcome = newer.select("encounter_id", MONTH, "status").join(
        stored, ["encounter_id", MONTH], "full")
    billed = F.col("status") == "billed"
    was = F.col("_stored").isNotNull()
    per_month = outcome.groupBy(MONTH).agg(
        F.count_if(billed & ~was).alias("ins"),
        F.count_if(billed & was).alias("upd"),
        F.count_if(F.col("status").isNotNull() & ~billed & was).alias("del"),
        F.count_if(billed | F.col("status").isNull()).alias("left"),
        F.count("status").alias("winners")).filter("winners > 0").collect()
    months = [r[MONTH] for r in per_month]
    if not months:
        return ChangeReport(FACT_TABLE)
    fact, seen = (df.filter(F.col(MONTH).isin(months)) for df in (fact, seen))
    counts = {k: sum(r[k] for r in per_month) for k in ("ins", "upd", "del")}
    kept = [r[MONTH] for r in per_month if r["left"]]
    winners = newer.select("encounter_id")
    new_fact = (fact.join(winners, "encounter_id", "left_anti")
                    .unionByName(newer.filter(F.col("status") == "billed")
                                      .select(*FACT_COLUMNS, MONTH)))
    new_seen = (seen.join(winners, "encounter_id", "left_anti")
                    .unionByName(newer.select("encounter_id", "recorded_at", "status", MONTH)))
    wh.replace_partitions(FACT_TABLE, new_fact, months, written=kept)
    wh.replace_partitions(VERSIONS_TABLE, new_seen, months, written=months)
    report = ChangeReport(FACT_TABLE, inserted=counts["ins"], updated=counts["upd"],
                          deleted=counts["del"])
    log.info("merged batch into %d months: %s", len(months), report)
    return report


def merged_fact(wh: Warehouse) -> DataFrame:
    """The stored fact with its ten columns, without the partition column."""
    return wh.table(FACT_TABLE).select(*FACT_COLUMNS)


def run_sql(spark: SparkSession, source: str | HospitalStar,
            query: str = "SELECT * FROM vw_revenue_by_wing", args: dict | None = None
            ) -> DataFrame:
    """Run an ad hoc SQL statement over the raw tables, the fact and the two views.

    The raw tables, the billed fact (``fact_encounters``) and the views are
    registered as temporary views for this session; the statement runs in
    Spark SQL and its rows come back as a DataFrame.
    """
    star = open_star(spark, source)
    register_views(spark, star)
    return spark.sql(query, args=args)


# strftime(format, timestamp) for ad hoc SQL written with C-style date formats:
# %Y year, %m month, %d day, %H hour, %M minute, %S second, and %w alone for the
# weekday number '0' (Sunday) to '6'.
STRFTIME_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION strftime(fmt STRING, ts TIMESTAMP_NTZ)
RETURNS STRING
RETURN CASE WHEN fmt = '%w' THEN CAST(dayofweek(ts) - 1 AS STRING)
            ELSE date_format(ts, replace(replace(replace(replace(replace(replace(
                 fmt, '%Y', 'yyyy'), '%m', 'MM'), '%d', 'dd'), '%H', 'HH'), '%M', 'mm'),
                 '%S', 'ss')) END"""


def register_views(spark: SparkSession, star: HospitalStar) -> None:
    """Temporary views: raw tables by name, the fact, and the two warehouse views.

    Also registers ``strftime`` so date formatting written for other SQL
    dialects runs unchanged.
    """
    spark.sql(STRFTIME_FUNCTION)
    for name, df in star.tables.as_dict().items():
        df.createOrReplaceTempView(name)
    star.fact.createOrReplaceTempView(FACT_TABLE)
    t = star.tables
    encounter_details(star.fact, t.patients, t.doctors, t.services).createOrReplaceTempView(
        ENCOUNTER_DETAILS_VIEW)
    revenue_by_wing(star.fact).createOrReplaceTempView(REVENUE_BY_WING_VIEW)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ----------------------------------------------------------------------------
BUILD_WAREHOUSE_SQL = f"WITH {BILLED_FACT_SQL} SELECT * FROM f"

CHECK_CONSTRAINTS_SQL = """
WITH d AS (
  SELECT 'patients' AS table_name, 'duplicate_key' AS rule, 'patient_id' AS column_name,
         (SELECT count(*) FROM (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'patients', 'not_null', 'name', (SELECT count(*) FROM patients WHERE name IS NULL)
  UNION ALL SELECT 'doctors', 'duplicate_key', 'doctor_id',
         (SELECT count(*) FROM (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'doctors', 'not_null', 'doctor_name',
         (SELECT count(*) FROM doctors WHERE doctor_name IS NULL)
  UNION ALL SELECT 'services', 'duplicate_key', 'service_id',
         (SELECT count(*) FROM (SELECT service_id FROM services WHERE service_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'services', 'not_null', 'service_name',
         (SELECT count(*) FROM services WHERE service_name IS NULL)
  UNION ALL SELECT 'encounters', 'duplicate_key', 'encounter_id,recorded_at',
         (SELECT count(*) FROM (SELECT encounter_id, recorded_at FROM encounters
                                WHERE encounter_id IS NOT NULL AND recorded_at IS NOT NULL
                                GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 'encounters', 'not_null', 'patient_id',
         (SELECT count(*) FROM encounters WHERE patient_id IS NULL)
  UNION ALL SELECT 'encounters', 'not_null', 'doctor_id',
         (SELECT count(*) FROM encounters WHERE doctor_id IS NULL)
  UNION ALL SELECT 'encounters', 'not_null', 'date',
         (SELECT count(*) FROM encounters WHERE date IS NULL)
  UNION ALL SELECT 'charge_lines', 'duplicate_key', 'encounter_id,position',
         (SELECT count(*) FROM (SELECT encounter_id, position FROM charge_lines
                                WHERE encounter_id IS NOT NULL AND position IS NOT NULL
                                GROUP BY 1, 2 HAVING count(*) > 1)))
SELECT * FROM d"""

ORPHAN_AUDIT_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT 'patient_id' AS foreign_key, count(*) AS orphan_rows, count(DISTINCT patient_id) AS orphan_keys
FROM f WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients
                                                          WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'doctor_id', count(*), count(DISTINCT doctor_id)
FROM f WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors
                                                        WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT 'primary_service_id', count(*), count(DISTINCT primary_service_id)
FROM f WHERE primary_service_id IS NOT NULL
  AND primary_service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)
UNION ALL
SELECT 'charge_lines.encounter_id', count(*), count(DISTINCT encounter_id)
FROM charge_lines WHERE encounter_id IS NOT NULL
  AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)"""

TABLE_COUNTS_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'doctors', count(*) FROM doctors
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'charge_lines', count(*) FROM charge_lines
UNION ALL SELECT 'fact_encounters', count(*) FROM f"""

WAREHOUSE_TOTALS_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT count(*) AS encounters, coalesce(sum(total_bill_ksh), 0) AS revenue,
       avg(total_bill_ksh) AS avg_bill FROM f"""

ENCOUNTER_DETAILS_VIEW_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT f.encounter_id, f.date, f.wing, f.payment_method, f.total_bill_ksh, f.stay_duration_days,
       f.is_inpatient, p.name AS patient_name, p.age, p.gender, p.region, p.residence_type,
       p.insurance_provider, d.doctor_name, d.specialty, s.service_name,
       s.category AS service_category, s.unit_cost_ksh
FROM f JOIN patients p ON f.patient_id = p.patient_id JOIN doctors d ON f.doctor_id = d.doctor_id
LEFT JOIN services s ON f.primary_service_id = s.service_id"""

REVENUE_BY_WING_VIEW_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT wing, count(*) AS encounter_count, sum(total_bill_ksh) AS total_revenue,
       avg(total_bill_ksh) AS avg_bill, count(*) FILTER (WHERE is_inpatient = 1) AS inpatient_count
FROM f GROUP BY wing"""

CUBE_TABLE_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT f.*, p.name, p.age, p.gender, p.region, p.residence_type, p.insurance_provider,
       d.doctor_name, d.specialty, s.category, s.service_name, s.unit_cost_ksh,
       CAST(year(f.date) AS INTEGER) AS year, CAST(quarter(f.date) AS INTEGER) AS quarter,
       CAST(month(f.date) AS INTEGER) AS month, CAST(f.date AS DATE) AS visit_date,
       monthname(f.date) AS month_name, dayname(f.date) AS day_name
FROM f LEFT JOIN patients p ON f.patient_id = p.patient_id
LEFT JOIN doctors d ON f.doctor_id = d.doctor_id
LEFT JOIN services s ON f.primary_service_id = s.service_id"""

EXPORT_CSV_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(encounter_id AS VARCHAR) AS encounter_id, CAST(patient_id AS VARCHAR) AS patient_id,
       CAST(doctor_id AS VARCHAR) AS doctor_id, strftime(date, '%Y-%m-%d %H:%M:%S') AS date,
       wing, payment_method, CAST(stay_duration_days AS VARCHAR) AS stay_duration_days,
       CAST(total_bill_ksh AS VARCHAR) AS total_bill_ksh, CAST(is_inpatient AS VARCHAR) AS is_inpatient,
       primary_service_id
FROM f"""

WRITE_CLUSTERED_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT *, strftime(date, '%Y-%m') AS visit_month FROM f"""

SCAN_FACT_RANGE_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT * FROM f WHERE strftime(date, '%Y-%m') BETWEEN '2024-01' AND '2024-03'"""

UPDATE_ROWS_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT encounter_id, patient_id, doctor_id, date, wing, payment_method, stay_duration_days,
       total_bill_ksh,
       CASE WHEN is_inpatient IS NULL AND stay_duration_days IS NOT NULL
            THEN CAST(CASE WHEN stay_duration_days > 0 THEN 1 ELSE 0 END AS BIGINT)
            ELSE is_inpatient END AS is_inpatient,
       primary_service_id
FROM f"""

DELETE_ROWS_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT * FROM f WHERE NOT coalesce(date < TIMESTAMP '2023-07-01 00:00:00', false)"""
