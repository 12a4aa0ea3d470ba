"""Histories of visits: corrections after billing, and episodes of care per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.functions import calendar as cal
from starcube.plans.hospital import BILLED_FACT_SQL, HospitalStar, open_star, open_tables

# Patient record of unnamed emergency arrivals; its visits belong to different people.
PLACEHOLDER_NAME = "UNIDENTIFIED WALK-IN"
EPISODE_GAP_DAYS = 30


def correction_log(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Every value of a visit that changed after its first bill, old and new, for auditors.

    Each version is compared with the one before it in a single pass over
    the visit's versions. Re-sent copies differ in nothing and leave no trace.
    """
    encounters = open_tables(spark, source).encounters
    columns = [c for c in encounters.columns if c not in ("encounter_id", "recorded_at")]
    texts = [(cal.format_timestamp(c) if c == "date" else F.col(c).cast("string")).alias(c) for c in columns]
    visit = Window.partitionBy("encounter_id")
    order = visit.orderBy("recorded_at")
    versions = encounters.select("encounter_id", "recorded_at", F.struct(*texts).alias("new")).select(
        "encounter_id", "recorded_at", "new", F.lag("new").over(order).alias("old"),
        F.min(F.when(F.col("new.status") == "billed", F.col("recorded_at"))).over(visit).alias("billed_at"))
    changes = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")))
        for c in columns]))
    return versions.filter(F.col("recorded_at") > F.col("billed_at")).select(
        "encounter_id", F.col("recorded_at").alias("changed_at"), F.inline(changes))


def care_episodes(spark: SparkSession, source: str | HospitalStar,
                  gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """A patient's visits joined into episodes, with their length, doctors and cost.

    A visit continues the episode if it starts at most ``gap_days`` after the
    latest end so far. Visits are first summed per patient, day and doctor,
    so the calendar bounds what a patient brings into the time line.
    """
    star = open_star(spark, source)
    unnamed = star.tables.patients.filter(F.col("name") == PLACEHOLDER_NAME).select("patient_id")
    start = cal.calendar_date("date")
    stay = F.greatest(F.coalesce("stay_duration_days", F.lit(0)), F.lit(0)).cast("int")
    days = star.fact.join(unnamed, "patient_id", "left_anti").groupBy(
        "patient_id", start.alias("start_date"), "doctor_id").agg(
        F.max(F.date_add(start, stay)).alias("end_date"), F.count(F.lit(1)).alias("visits"),
        F.sum("total_bill_ksh").alias("revenue"))
    order = Window.partitionBy("patient_id").orderBy("start_date", "doctor_id")
    latest = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start_date") <= F.date_add("_latest", gap_days), 0).otherwise(1)
    numbered = days.withColumn("_latest", latest).withColumn("_opens", opens).withColumn(
        "_episode", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("patient_id", "_episode").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.sum("visits").alias("visits"), F.count_distinct("doctor_id").alias("doctors"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("bigint")).alias("revenue")).drop("_episode")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ----------------------------------------------------------------------------
_LOGGED = ("patient_id", "doctor_id", "date", "wing", "payment_method", "stay_duration_days", "total_bill_ksh",
           "is_inpatient", "primary_service_id", "status")
_PAIRS = "\nUNION ALL ".join(
    f"SELECT n.encounter_id, n.recorded_at AS changed_at, '{c}' AS column_name, "
    + ", ".join(f"strftime({side}.date, '%Y-%m-%d %H:%M:%S')" if c == "date" else f"CAST({side}.{c} AS VARCHAR)" for side in "on")
    + " FROM v n JOIN v o ON o.encounter_id = n.encounter_id AND o.i = n.i - 1" for c in _LOGGED)
CORRECTION_LOG_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY recorded_at) AS i
           FROM (SELECT DISTINCT * FROM encounters)),
c(encounter_id, changed_at, column_name, old_value, new_value) AS ({_PAIRS})
SELECT c.* FROM c WHERE old_value IS DISTINCT FROM new_value AND changed_at > (
  SELECT min(recorded_at) FROM v WHERE v.encounter_id = c.encounter_id AND status = 'billed')"""

CARE_EPISODES_SQL = f"""WITH {BILLED_FACT_SQL},
v AS (SELECT row_number() OVER (ORDER BY encounter_id) AS i, patient_id, doctor_id, total_bill_ksh, CAST(date AS DATE) AS s,
             CAST(date AS DATE) + CAST(greatest(coalesce(stay_duration_days, 0), 0) AS INTEGER) AS e
      FROM f WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE name = 'UNIDENTIFIED WALK-IN')),
h AS (SELECT DISTINCT patient_id, s FROM v a WHERE NOT EXISTS (
        SELECT 1 FROM v b WHERE b.patient_id = a.patient_id AND b.s < a.s AND b.e + 30 >= a.s)),
m AS (SELECT v.*, (SELECT max(h.s) FROM h WHERE h.patient_id = v.patient_id AND h.s <= v.s) AS start_date FROM v)
SELECT patient_id, start_date, max(e) AS end_date, count(*) AS visits, count(DISTINCT doctor_id) AS doctors,
       coalesce(sum(total_bill_ksh), 0) AS revenue
FROM m GROUP BY 1, 2"""
