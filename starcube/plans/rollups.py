"""Roll-up and drill-down reports along the time, geography and operations paths.

Roll-up moves to a coarser level (day, month, quarter, year; residence,
region, country); drill-down adds the next key (wing, then payment method,
then doctor specialty) and finally drills through to the fact rows. Keys are
grouped exactly as stored, with null as its own group, so every level adds
up to the one above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions import calendar as cal
from starcube.operators.filters import Equals, optional
from starcube.operators.measures import mean, rows, total
from starcube.plans.hospital import BILLED_FACT_SQL, CUBE_SQL, HospitalStar, open_star

REVENUE = total("total_bill_ksh", "revenue")
ENCOUNTERS = rows("encounters")
AVG_BILL = mean("total_bill_ksh", "avg_bill")


def revenue_daily(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue and encounters per calendar day with visits."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["visit_date"], [REVENUE, ENCOUNTERS])


def revenue_monthly(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue and encounters per year and month, with month name and period label."""
    cube = open_star(spark, source).cube
    out = cube.aggregate(["year", "month"], [REVENUE, ENCOUNTERS])
    name = F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM")
    return (out.select("year", "month", name.alias("month_name"), "revenue", "encounters")
               .withColumn("period", cal.month_period("year", "month_name"))
               .select("year", "month", "month_name", "period", "revenue", "encounters")
               .orderBy("year", "month"))


def revenue_quarterly(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue and encounters per year and quarter, with a '2023-Q1' label."""
    cube = open_star(spark, source).cube
    out = cube.aggregate(["year", "quarter"], [REVENUE, ENCOUNTERS])
    return out.select("year", "quarter", cal.quarter_period("year", "quarter").alias("period"),
                      "revenue", "encounters").orderBy("year", "quarter")


def revenue_yearly(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue and encounters per calendar year."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["year"], [REVENUE, ENCOUNTERS]).orderBy("year")


def revenue_by_residence(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue and encounters per patient region and residence type."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["region", "residence_type"], [REVENUE, ENCOUNTERS])


def revenue_by_region(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue and encounters per patient region; orphans fall in the null region."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["region"], [REVENUE, ENCOUNTERS])


def revenue_by_country(spark: SparkSession, source: str | HospitalStar,
                       country: str = "Kenya") -> DataFrame:
    """The grand total under a constant country label."""
    cube = open_star(spark, source).cube
    out = cube.aggregate([], [REVENUE, ENCOUNTERS])
    return out.select(F.lit(country).alias("country"), "revenue", "encounters")


def drill_wing(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """First drill level: revenue, average bill and encounters per wing."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["wing"], [REVENUE, AVG_BILL, ENCOUNTERS])


def drill_payment(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Second drill level: revenue and encounters per wing and payment method."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["wing", "payment_method"], [REVENUE, ENCOUNTERS])


def drill_specialty(spark: SparkSession, source: str | HospitalStar,
                    wing: str | None = None) -> DataFrame:
    """Third drill level, optionally under one wing: adds doctor specialty.

    Largest revenue first, ties by the keys ascending.
    """
    cube = open_star(spark, source).cube.where(optional(Equals, "wing", wing))
    out = cube.aggregate(["wing", "payment_method", "specialty"], [REVENUE, ENCOUNTERS])
    return out.orderBy(F.desc("revenue"), "wing", "payment_method", "specialty")


def drill_encounters(spark: SparkSession, source: str | HospitalStar,
                     wing: str | None = "Maternity", payment_method: str | None = "Insurance",
                     specialty: str | None = None, n: int = 10) -> DataFrame:
    """Drill-through: the first n matching fact rows by encounter_id."""
    cube = open_star(spark, source).cube.where(
        optional(Equals, "wing", wing), optional(Equals, "payment_method", payment_method),
        optional(Equals, "specialty", specialty))
    columns = ["encounter_id", "patient_id", "doctor_name", "specialty", "date", "wing",
               "payment_method", "total_bill_ksh", "stay_duration_days"]
    return cube.rows(columns).orderBy("encounter_id").limit(n)


def time_rollup_levels(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Day, month, quarter, year and total in one result, tagged by level."""
    cube = open_star(spark, source).cube
    return cube.levels(["year", "quarter", "month", "visit_date"], [REVENUE, ENCOUNTERS],
                       ["day", "month", "quarter", "year", "total"])


def geography_rollup_levels(spark: SparkSession, source: str | HospitalStar,
                            country: str = "Kenya") -> DataFrame:
    """Residence, region and country total in one result, tagged by level."""
    cube = open_star(spark, source).cube
    out = cube.levels(["region", "residence_type"], [REVENUE, ENCOUNTERS],
                      ["residence", "region", "country"])
    return out.select("level", F.lit(country).alias("country"), "region", "residence_type",
                      "revenue", "encounters")


def operations_rollup_levels(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Wing, payment method and specialty levels with subtotals and grand total."""
    cube = open_star(spark, source).cube
    return cube.levels(["wing", "payment_method", "specialty"], [REVENUE, AVG_BILL, ENCOUNTERS],
                       ["specialty", "payment", "wing", "total"])


# ----------------------------------------------------------------------------
# Reference SQL for the reports above (DuckDB dialect).
# ----------------------------------------------------------------------------
_MEASURES = "coalesce(sum(total_bill_ksh), 0) AS revenue, count(*) AS encounters"

REVENUE_DAILY_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(date AS DATE) AS visit_date, {_MEASURES} FROM f GROUP BY 1"""

REVENUE_MONTHLY_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       monthname(min(date)) AS month_name,
       CAST(year(date) AS VARCHAR) || '-' || monthname(min(date)) AS period, {_MEASURES}
FROM f GROUP BY year(date), month(date) ORDER BY 1, 2"""

REVENUE_QUARTERLY_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS VARCHAR) || '-Q' || CAST(quarter(date) AS VARCHAR) AS period, {_MEASURES}
FROM f GROUP BY year(date), quarter(date) ORDER BY 1, 2"""

REVENUE_YEARLY_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(year(date) AS INTEGER) AS year, {_MEASURES} FROM f GROUP BY 1 ORDER BY 1"""

REVENUE_BY_RESIDENCE_SQL = f"""WITH {CUBE_SQL}
SELECT region, residence_type, {_MEASURES} FROM c GROUP BY 1, 2"""

REVENUE_BY_REGION_SQL = f"""WITH {CUBE_SQL}
SELECT region, {_MEASURES} FROM c GROUP BY 1"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT 'Kenya' AS country, {_MEASURES} FROM f"""

DRILL_WING_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT wing, coalesce(sum(total_bill_ksh), 0) AS revenue, avg(total_bill_ksh) AS avg_bill,
       count(*) AS encounters
FROM f GROUP BY 1"""

DRILL_PAYMENT_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT wing, payment_method, {_MEASURES} FROM f GROUP BY 1, 2"""

DRILL_SPECIALTY_SQL = f"""WITH {CUBE_SQL}
SELECT wing, payment_method, specialty, {_MEASURES} FROM c GROUP BY 1, 2, 3
ORDER BY revenue DESC, wing NULLS FIRST, payment_method NULLS FIRST, specialty NULLS FIRST"""

DRILL_ENCOUNTERS_SQL = f"""WITH {CUBE_SQL}
SELECT encounter_id, patient_id, doctor_name, specialty, date, wing, payment_method,
       total_bill_ksh, stay_duration_days
FROM c WHERE wing = 'Maternity' AND payment_method = 'Insurance'
ORDER BY encounter_id LIMIT 10"""

TIME_ROLLUP_LEVELS_SQL = f"""WITH {CUBE_SQL}
SELECT 'day' AS level, year, quarter, month, visit_date, {_MEASURES} FROM c GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'month', year, quarter, month, NULL, {_MEASURES} FROM c GROUP BY 2, 3, 4
UNION ALL
SELECT 'quarter', year, quarter, NULL, NULL, {_MEASURES} FROM c GROUP BY 2, 3
UNION ALL
SELECT 'year', year, NULL, NULL, NULL, {_MEASURES} FROM c GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, {_MEASURES} FROM c"""

GEOGRAPHY_ROLLUP_LEVELS_SQL = f"""WITH {CUBE_SQL}
SELECT 'residence' AS level, 'Kenya' AS country, region, residence_type, {_MEASURES}
FROM c GROUP BY 3, 4
UNION ALL
SELECT 'region', 'Kenya', region, NULL, {_MEASURES} FROM c GROUP BY 3
UNION ALL
SELECT 'country', 'Kenya', NULL, NULL, {_MEASURES} FROM c"""

_OPS = ("coalesce(sum(total_bill_ksh), 0) AS revenue, avg(total_bill_ksh) AS avg_bill, "
        "count(*) AS encounters")
OPERATIONS_ROLLUP_LEVELS_SQL = f"""WITH {CUBE_SQL}
SELECT 'specialty' AS level, wing, payment_method, specialty, {_OPS} FROM c GROUP BY 2, 3, 4
UNION ALL
SELECT 'payment', wing, payment_method, NULL, {_OPS} FROM c GROUP BY 2, 3
UNION ALL
SELECT 'wing', wing, NULL, NULL, {_OPS} FROM c GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, NULL, {_OPS} FROM c"""
