"""Billing: price charge lines, compute bills from them, reconcile recorded bills.

Charge lines are identified by (encounter_id, position); the billing export
re-sends some lines, and identical copies count once. Prices come from the
service catalog by exact code: 's003' or 'S003 ' match nothing and leave a
line unpriced.

All per-visit work is keyed on encounter_id, so the lines are shuffled once
on that key; de-duplication, line ranking and per-visit sums then run in the
same partitions, and the join to the fact (also partitioned by
encounter_id) needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.operators.versions import latest_versions
from starcube.plans.hospital import BILLED_FACT_SQL, HospitalStar, open_star, open_tables

# Primary service of a visit without charge lines: the base consultation.
DEFAULT_PRIMARY_SERVICE = "S001"


def distinct_lines(charge_lines: DataFrame) -> DataFrame:
    """One row per (encounter_id, position), partitioned by encounter_id."""
    return (charge_lines.repartition("encounter_id")
                        .dropDuplicates(["encounter_id", "position"]))


def priced_lines(charge_lines: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct lines with unit cost and amount (null when the code or price is unknown)."""
    catalog = services.select("service_id", "unit_cost_ksh")
    lines = distinct_lines(charge_lines)
    return (lines.join(catalog, "service_id", "left")
                 .select("encounter_id", "position", "service_id", "quantity", "unit_cost_ksh",
                         (F.col("unit_cost_ksh") * F.col("quantity")).alias("amount_ksh")))


def visit_bills(priced: DataFrame) -> DataFrame:
    """Per visit with lines: line count, unpriced lines, computed bill, primary service.

    The primary service is on the line with the second-lowest position, or
    the only line.
    """
    order = Window.partitionBy("encounter_id").orderBy("position")
    ranked = priced.withColumn("_line_rank", F.row_number().over(order))
    return ranked.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("amount_ksh").isNull()).alias("unpriced_lines"),
        F.coalesce(F.sum("amount_ksh"), F.lit(0).cast("bigint")).alias("computed_bill_ksh"),
        F.coalesce(F.max(F.when(F.col("_line_rank") == 2, F.col("service_id"))),
                   F.max(F.when(F.col("_line_rank") == 1, F.col("service_id"))))
        .alias("line_primary"))


def price_charges(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Each distinct charge line priced at the catalog: unit cost times quantity."""
    tables = open_tables(spark, source)
    return priced_lines(tables.charge_lines, tables.services)


def bill_encounters(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Bill, primary service and inpatient flag of each billed visit, from its lines."""
    star = open_star(spark, source)
    bills = visit_bills(priced_lines(star.tables.charge_lines, star.tables.services))
    fact = star.fact.select("encounter_id", "stay_duration_days")
    joined = fact.join(bills, "encounter_id", "left")
    stay = F.col("stay_duration_days")
    return joined.select(
        "encounter_id",
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        F.coalesce("unpriced_lines", F.lit(0).cast("bigint")).alias("unpriced_lines"),
        F.coalesce("computed_bill_ksh", F.lit(0).cast("bigint")).alias("total_bill_ksh"),
        F.coalesce("line_primary", F.lit(DEFAULT_PRIMARY_SERVICE)).alias("primary_service_id"),
        F.when(stay > 0, F.lit(1)).when(stay == 0, F.lit(0)).cast("bigint").alias("is_inpatient"))


def bill_reconciliation(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Billed visits whose recorded bill is missing or differs from their priced lines."""
    star = open_star(spark, source)
    bills = visit_bills(priced_lines(star.tables.charge_lines, star.tables.services))
    fact = star.fact.select("encounter_id", F.col("total_bill_ksh").alias("recorded_bill_ksh"))
    joined = fact.join(bills, "encounter_id", "left").select(
        "encounter_id", "recorded_bill_ksh",
        F.coalesce("computed_bill_ksh", F.lit(0).cast("bigint")).alias("computed_bill_ksh"),
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"))
    differs = ~F.col("recorded_bill_ksh").eqNullSafe(F.col("computed_bill_ksh"))
    return joined.filter(differs).select(
        "encounter_id", "recorded_bill_ksh", "computed_bill_ksh",
        (F.col("recorded_bill_ksh") - F.col("computed_bill_ksh")).alias("difference_ksh"),
        "line_count")


def current_encounters(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """The current version of every visit, whatever its status."""
    encounters = open_tables(spark, source).encounters
    return latest_versions(encounters, "encounter_id", "recorded_at")


def bill_variance_by_wing(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Per wing and visit month: recorded against line-computed revenue of billed visits.

    Sizes waivers, discounts and missing or repeated lines over time: visits
    whose recorded bill is missing or differs from the priced lines, and the
    net difference where a bill was recorded.
    """
    star = open_star(spark, source)
    bills = visit_bills(priced_lines(star.tables.charge_lines, star.tables.services))
    fact = star.fact.select("encounter_id", "wing", "date", "total_bill_ksh")
    joined = fact.join(bills.select("encounter_id", "computed_bill_ksh"), "encounter_id", "left")
    computed = F.coalesce("computed_bill_ksh", F.lit(0).cast("bigint"))
    recorded = F.col("total_bill_ksh")
    return joined.groupBy("wing", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(~recorded.eqNullSafe(computed)).alias("mismatched_visits"),
        F.coalesce(F.sum(recorded), F.lit(0).cast("bigint")).alias("recorded_revenue"),
        F.sum(computed).alias("computed_revenue"),
        F.coalesce(F.sum(recorded - computed), F.lit(0).cast("bigint")).alias("difference_ksh"))


def unbilled_backlog(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Visits still open at their latest export, per visit month and wing.

    A visit whose bill has not arrived stays open; the backlog shows where
    and since when billing lags.
    """
    encounters = open_tables(spark, source).encounters
    current = latest_versions(encounters.select("encounter_id", "date", "wing", "status",
                                                "recorded_at"), "encounter_id", "recorded_at")
    open_now = current.filter(F.col("status") == "open")
    return open_now.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "wing").agg(
        F.count(F.lit(1)).alias("open_visits"),
        F.to_date(F.min("date")).alias("oldest_visit_date"))


def charge_capture(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Services delivered but not charged on billed visits, or the other way round.

    Deliveries count up and charged units count down in one frame per visit,
    so a single shuffle by visit takes the place of joining the two feeds.
    Entries without a service code are left out.
    """
    star = open_star(spark, source)
    zero = F.lit(0).cast("bigint")
    delivered = star.tables.service_log.select(
        "encounter_id", "service_id", F.lit("log").alias("feed"), F.col("log_id").alias("entry"),
        F.lit(1).cast("bigint").alias("delivered_units"), zero.alias("charged_units"))
    charged = star.tables.charge_lines.select(
        "encounter_id", "service_id", F.lit("lines").alias("feed"), F.col("position").cast("bigint").alias("entry"),
        zero.alias("delivered_units"), F.col("quantity").alias("charged_units"))
    entries = (delivered.unionByName(charged).filter(F.col("service_id").isNotNull())
                        .repartition("encounter_id").dropDuplicates(["encounter_id", "feed", "entry"]))
    units = entries.groupBy("encounter_id", "service_id").agg(
        F.sum("delivered_units").alias("delivered_units"), F.sum("charged_units").alias("charged_units"))
    missed = F.col("delivered_units") - F.col("charged_units")
    differing = units.withColumn("missed_units", missed).filter(F.col("missed_units") != 0)
    billed = differing.join(star.fact.select("encounter_id"), "encounter_id", "left_semi")
    return billed.join(star.tables.services.select("service_id", "unit_cost_ksh"), "service_id", "left").select(
        "encounter_id", "service_id", "delivered_units", "charged_units", "missed_units",
        (F.col("missed_units") * F.col("unit_cost_ksh")).alias("missed_ksh"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ----------------------------------------------------------------------------
_LINES = """l AS (SELECT DISTINCT encounter_id, position, service_id, quantity FROM charge_lines),
pl AS (SELECT l.*, s.unit_cost_ksh, s.unit_cost_ksh * l.quantity AS amount_ksh
       FROM l LEFT JOIN services s ON l.service_id = s.service_id)"""

PRICE_CHARGES_SQL = f"""WITH {_LINES}
SELECT encounter_id, position, service_id, quantity, unit_cost_ksh, amount_ksh FROM pl"""

BILL_ENCOUNTERS_SQL = f"""WITH {BILLED_FACT_SQL}, {_LINES}
SELECT f.encounter_id,
  (SELECT count(*) FROM pl WHERE pl.encounter_id = f.encounter_id) AS line_count,
  (SELECT count(*) FROM pl WHERE pl.encounter_id = f.encounter_id AND amount_ksh IS NULL)
    AS unpriced_lines,
  coalesce((SELECT sum(amount_ksh) FROM pl WHERE pl.encounter_id = f.encounter_id), 0)
    AS total_bill_ksh,
  coalesce((SELECT service_id FROM pl WHERE pl.encounter_id = f.encounter_id
            ORDER BY position LIMIT 1 OFFSET 1),
           (SELECT service_id FROM pl WHERE pl.encounter_id = f.encounter_id
            ORDER BY position LIMIT 1), 'S001') AS primary_service_id,
  CAST(CASE WHEN f.stay_duration_days > 0 THEN 1 WHEN f.stay_duration_days = 0 THEN 0 END
       AS BIGINT) AS is_inpatient
FROM f"""

BILL_RECONCILIATION_SQL = f"""WITH {BILLED_FACT_SQL}, {_LINES},
b AS (SELECT f.encounter_id, f.total_bill_ksh AS recorded_bill_ksh,
        coalesce((SELECT sum(amount_ksh) FROM pl WHERE pl.encounter_id = f.encounter_id), 0)
          AS computed_bill_ksh,
        (SELECT count(*) FROM pl WHERE pl.encounter_id = f.encounter_id) AS line_count
      FROM f)
SELECT encounter_id, recorded_bill_ksh, computed_bill_ksh,
       recorded_bill_ksh - computed_bill_ksh AS difference_ksh, line_count
FROM b WHERE recorded_bill_ksh IS DISTINCT FROM computed_bill_ksh"""

CURRENT_ENCOUNTERS_SQL = """
SELECT DISTINCT e.* FROM encounters e
WHERE e.recorded_at = (SELECT max(x.recorded_at) FROM encounters x
                       WHERE x.encounter_id = e.encounter_id)"""

BILL_VARIANCE_BY_WING_SQL = f"""WITH {BILLED_FACT_SQL}, {_LINES},
b AS (SELECT encounter_id, sum(amount_ksh) AS computed FROM pl GROUP BY 1),
j AS (SELECT f.wing, strftime(f.date, '%Y-%m') AS month, f.total_bill_ksh AS recorded,
             coalesce(b.computed, 0) AS computed
      FROM f LEFT JOIN b ON f.encounter_id = b.encounter_id)
SELECT wing, month, count(*) AS visits,
       count(*) FILTER (WHERE recorded IS DISTINCT FROM computed) AS mismatched_visits,
       coalesce(sum(recorded), 0) AS recorded_revenue, sum(computed) AS computed_revenue,
       coalesce(sum(recorded - computed), 0) AS difference_ksh
FROM j GROUP BY 1, 2"""

UNBILLED_BACKLOG_SQL = """
WITH l AS (SELECT encounter_id, max(recorded_at) AS last_at FROM encounters GROUP BY 1),
c AS (SELECT DISTINCT e.encounter_id, e.date, e.wing, e.status FROM encounters e
      JOIN l ON e.encounter_id = l.encounter_id AND e.recorded_at = l.last_at)
SELECT strftime(date, '%Y-%m') AS month, wing, count(*) AS open_visits,
       CAST(min(date) AS DATE) AS oldest_visit_date
FROM c WHERE status = 'open' GROUP BY 1, 2"""

CHARGE_CAPTURE_SQL = f"""WITH {BILLED_FACT_SQL},
d AS (SELECT encounter_id, service_id, count(*) AS n FROM (SELECT DISTINCT * FROM service_log) GROUP BY 1, 2),
c AS (SELECT encounter_id, service_id, sum(quantity) AS n FROM (SELECT DISTINCT * FROM charge_lines) GROUP BY 1, 2),
b AS (SELECT encounter_id, service_id, coalesce(d.n, 0) AS delivered_units, coalesce(c.n, 0) AS charged_units
      FROM d FULL JOIN c USING (encounter_id, service_id))
SELECT b.*, delivered_units - charged_units AS missed_units,
       (delivered_units - charged_units) * s.unit_cost_ksh AS missed_ksh
FROM b LEFT JOIN services s ON b.service_id = s.service_id
WHERE delivered_units <> charged_units AND b.service_id IS NOT NULL AND b.encounter_id IN (SELECT encounter_id FROM f)"""
