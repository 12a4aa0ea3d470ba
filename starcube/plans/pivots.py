"""Pivot reports: cross-tabs with data values as columns, and their long forms.

Member columns are fixed lists, so a report's schema never depends on the
data and no extra job has to discover members. Cells are conditional
aggregates over one pre-aggregated frame: one shuffle, whatever the number
of columns. Rows with a null row key are dropped, values outside the member
list go in no column, and empty cells are 0 unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.operators.cube import safe_name
from starcube.operators.measures import Measure, mean, rows, total
from starcube.plans.hospital import (
    BILLED_FACT_SQL, CUBE_SQL, GENDERS, PAYMENT_METHODS, WINGS, HospitalStar, open_star)

REVENUE = total("total_bill_ksh", "revenue")
ENCOUNTERS = rows("encounters")
AVG_BILL = mean("total_bill_ksh", "avg_bill")
STATUSES = ("Outpatient", "Inpatient")

# Axes and values a user may pick for a custom pivot.
PIVOT_AXES = ("wing", "specialty", "region", "payment_method", "quarter", "gender", "month")
PIVOT_VALUES = ("total_bill_ksh", "encounter_id", "stay_duration_days")
PIVOT_AGGREGATES = ("sum", "mean", "count")


def pivot_wing_payment(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue with wings as rows and payment methods as columns."""
    cube = open_star(spark, source).cube
    return cube.pivot(["wing"], "payment_method", PAYMENT_METHODS, REVENUE)


def pivot_specialty_quarter(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Encounter counts with specialties as rows and quarters of any year as columns."""
    cube = open_star(spark, source).cube
    return cube.pivot(["specialty"], "quarter", [1, 2, 3, 4], ENCOUNTERS,
                      names=["q1", "q2", "q3", "q4"])


def pivot_region_gender(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Average bill, rounded half to even, with regions as rows and genders as columns."""
    cube = open_star(spark, source).cube
    names = [safe_name(g) for g in GENDERS]
    wide = cube.pivot(["region"], "gender", GENDERS, AVG_BILL, names=names, fill=None)
    return wide.select("region", *[F.coalesce(F.bround(n, 0), F.lit(0.0)).alias(n)
                                   for n in names])


def pivot_region_gender_long(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """The region-by-gender pivot melted to (region, gender, avg_bill), zeros included."""
    wide = pivot_region_gender(spark, source)
    return melt(wide, ["region"], GENDERS, "gender", "avg_bill")


def pivot_month_wing(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue with calendar months (any year) as rows and wings as columns."""
    cube = open_star(spark, source).cube
    return cube.pivot(["month"], "wing", WINGS, REVENUE)


def pivot_month_wing_long(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """The month-by-wing pivot melted to (month, wing, revenue), zeros included."""
    wide = pivot_month_wing(spark, source)
    return melt(wide, ["month"], WINGS, "wing", "revenue")


def melt(wide: DataFrame, ids: list[str], members, name: str, value: str) -> DataFrame:
    """Unpivot member columns (named by :func:`safe_name`) back to member text."""
    columns = [F.col(safe_name(m)).alias(str(m)) for m in members]
    labelled = wide.select(*ids, *columns)
    return labelled.unpivot(ids, [F.col(f"`{m}`") for m in members], name, value)


def inpatient_status(is_inpatient="is_inpatient"):
    """'Inpatient' for 1, 'Outpatient' for 0, otherwise null."""
    flag = F.col(is_inpatient)
    return F.when(flag == 1, F.lit("Inpatient")).when(flag == 0, F.lit("Outpatient"))


def pivot_month_wing_status(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue by calendar month and each pair of wing and inpatient status."""
    cube = open_star(spark, source).cube.with_columns(status=inpatient_status())
    cells = [(f"{safe_name(w)}_{safe_name(s)}", (F.col("wing") == w) & (F.col("status") == s))
             for w in WINGS for s in STATUSES]
    return cube.pivot_cells(["month"], ["wing", "status"], cells, REVENUE)


def pivot_custom(spark: SparkSession, source: str | HospitalStar, rows: str = "wing",
                 column: str = "payment_method", value: str = "total_bill_ksh",
                 agg: str = "sum") -> DataFrame:
    """A user-chosen pivot: any two different axes, sum, mean or count of a value.

    Column members are the non-null members present, sorted; the member
    list is one small distinct aggregate. Empty cells are 0.
    """
    if rows not in PIVOT_AXES or column not in PIVOT_AXES:
        raise ValueError(f"pivot axes must be among {PIVOT_AXES}")
    if rows == column:
        raise ValueError("rows and columns must be different fields")
    if value not in PIVOT_VALUES or agg not in PIVOT_AGGREGATES:
        raise ValueError(f"value must be one of {PIVOT_VALUES}, agg one of {PIVOT_AGGREGATES}")
    cube = open_star(spark, source).cube
    found = cube.aggregate([column], [], drop_null_keys=True).orderBy(column).collect()
    members = [r[column] for r in found]
    names = unique_names([safe_name(m) for m in members], reserved={rows})
    if agg == "sum":
        measure = total(value, "cell")
    elif agg == "mean":
        measure = mean(value, "cell")
    else:
        measure = Measure("cell", "count", where=F.col(value).isNotNull())
    return cube.pivot([rows], column, members, measure, names=names).orderBy(rows)


def unique_names(names: list[str], reserved=()) -> list[str]:
    """Make column names unique ignoring case, by numbering repeats."""
    seen = {r.lower() for r in reserved}
    out = []
    for name in names:
        candidate, n = name, 2
        while candidate.lower() in seen:
            candidate, n = f"{name}_{n}", n + 1
        seen.add(candidate.lower())
        out.append(candidate)
    return out


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ----------------------------------------------------------------------------
PIVOT_WING_PAYMENT_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT wing,
  coalesce(sum(total_bill_ksh) FILTER (WHERE payment_method = 'Insurance'), 0) AS insurance,
  coalesce(sum(total_bill_ksh) FILTER (WHERE payment_method = 'Personal Cash'), 0) AS personal_cash,
  coalesce(sum(total_bill_ksh) FILTER (WHERE payment_method = 'Mobile Money'), 0) AS mobile_money
FROM f WHERE wing IS NOT NULL GROUP BY wing"""

PIVOT_SPECIALTY_QUARTER_SQL = f"""WITH {CUBE_SQL}
SELECT specialty, count(*) FILTER (WHERE quarter = 1) AS q1, count(*) FILTER (WHERE quarter = 2) AS q2,
       count(*) FILTER (WHERE quarter = 3) AS q3, count(*) FILTER (WHERE quarter = 4) AS q4
FROM c WHERE specialty IS NOT NULL GROUP BY specialty"""

PIVOT_REGION_GENDER_SQL = f"""WITH {CUBE_SQL}
SELECT region,
  coalesce(round_even(avg(total_bill_ksh) FILTER (WHERE gender = 'Male'), 0), 0.0) AS male,
  coalesce(round_even(avg(total_bill_ksh) FILTER (WHERE gender = 'Female'), 0), 0.0) AS female,
  coalesce(round_even(avg(total_bill_ksh) FILTER (WHERE gender = 'Non-Binary'), 0), 0.0) AS non_binary
FROM c WHERE region IS NOT NULL GROUP BY region"""

PIVOT_REGION_GENDER_LONG_SQL = f"""WITH {CUBE_SQL},
r AS (SELECT DISTINCT region FROM c WHERE region IS NOT NULL),
g AS (SELECT * FROM (VALUES ('Male'), ('Female'), ('Non-Binary')) t(gender))
SELECT r.region, g.gender,
  coalesce((SELECT round_even(avg(c.total_bill_ksh), 0) FROM c
            WHERE c.region = r.region AND c.gender = g.gender), 0.0) AS avg_bill
FROM r, g"""

PIVOT_MONTH_WING_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(month(date) AS INTEGER) AS month,
  coalesce(sum(total_bill_ksh) FILTER (WHERE wing = 'General Outpatient'), 0) AS general_outpatient,
  coalesce(sum(total_bill_ksh) FILTER (WHERE wing = 'Maternity'), 0) AS maternity,
  coalesce(sum(total_bill_ksh) FILTER (WHERE wing = 'Emergency Room'), 0) AS emergency_room
FROM f GROUP BY 1"""

PIVOT_MONTH_WING_STATUS_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(month(date) AS INTEGER) AS month,
  """ + ",\n  ".join(f"""coalesce(sum(total_bill_ksh) FILTER (WHERE wing = '{wing}' AND is_inpatient = {flag}), 0)
    AS {safe_name(wing)}_{safe_name(status)}""" for wing in WINGS for flag, status in enumerate(STATUSES)) + """
FROM f GROUP BY 1"""

PIVOT_MONTH_WING_LONG_SQL = f"""WITH {BILLED_FACT_SQL},
m AS (SELECT DISTINCT CAST(month(date) AS INTEGER) AS month FROM f),
w AS (SELECT * FROM (VALUES ('General Outpatient'), ('Maternity'), ('Emergency Room')) t(wing))
SELECT m.month, w.wing,
  coalesce((SELECT sum(total_bill_ksh) FROM f WHERE month(f.date) = m.month AND f.wing = w.wing), 0)
    AS revenue
FROM m, w"""
