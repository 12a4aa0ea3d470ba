"""Slice and dice reports.

A slice fixes one dimension to one member; a dice combines equality,
membership and range tests on several dimensions. Comparisons are exact:
'female' is not 'Female', and a null member never equals a value. The
interactive dice takes lists (``None`` for no filter, ``[]`` for no rows)
and an inclusive age range that never admits a null age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.functions.calendar import quarter_bounds
from starcube.operators.cube import Cube
from starcube.operators.filters import Between, Equals, Filter, HalfOpen, Members, timestamp_ntz
from starcube.operators.measures import mean, rows, total
from starcube.plans.hospital import BILLED_FACT_SQL, CUBE_SQL, HospitalStar, open_star

REVENUE = total("total_bill_ksh", "revenue")
ENCOUNTERS = rows("encounters")
AVG_BILL = mean("total_bill_ksh", "avg_bill")
AVG_STAY = mean("stay_duration_days", "avg_stay")

# Dimensions a one-member slice may fix.
SLICE_DIMENSIONS = ("wing", "quarter", "gender", "region", "insurance_provider", "payment_method")


def slice_wing(spark: SparkSession, source: str | HospitalStar,
               wing: str = "Maternity") -> DataFrame:
    """One wing: revenue, average bill, encounters and stay per payment method, with total."""
    cube = open_star(spark, source).cube.where(Equals("wing", wing))
    return cube.aggregate_with_total(["payment_method"], [REVENUE, AVG_BILL, ENCOUNTERS, AVG_STAY])


def slice_quarter(spark: SparkSession, source: str | HospitalStar,
                  year: int = 2023, quarter: int = 1) -> DataFrame:
    """One quarter of one year: revenue and encounters per wing, with total.

    The quarter is a half-open date range on the stored timestamp, so it can
    prune row groups and partitions of a stored fact.
    """
    low, high = quarter_bounds(year, quarter)
    cube = open_star(spark, source).cube.where(
        HalfOpen("date", timestamp_ntz(low), timestamp_ntz(high)))
    return cube.aggregate_with_total(["wing"], [REVENUE, ENCOUNTERS])


def slice_gender(spark: SparkSession, source: str | HospitalStar,
                 gender: str = "Female") -> DataFrame:
    """One patient gender: revenue and encounters per wing, with total."""
    cube = open_star(spark, source).cube.where(Equals("gender", gender))
    return cube.aggregate_with_total(["wing"], [REVENUE, ENCOUNTERS])


def _check_dim(dim: str) -> None:
    if dim not in SLICE_DIMENSIONS:
        raise ValueError(f"cannot slice on {dim!r}; choose one of {SLICE_DIMENSIONS}")


def slice_kpis(spark: SparkSession, source: str | HospitalStar,
               dim: str = "wing", value="Maternity") -> DataFrame:
    """Key figures of a one-member slice, with its share of all cube rows.

    One pass: partials per member of ``dim``, then the slice's figures and
    the all-rows count come out of one global aggregate.
    """
    _check_dim(dim)
    cube = open_star(spark, source).cube
    part = cube.partials([dim], [REVENUE, AVG_BILL])
    hit = F.coalesce(F.col(dim) == F.lit(value), F.lit(False))
    encounters = F.coalesce(F.sum(F.when(hit, F.col("_rows"))), F.lit(0).cast("bigint"))
    all_rows = F.sum("_rows")
    return part.agg(
        encounters.alias("encounters"),
        REVENUE.combine(restrict=hit),
        AVG_BILL.combine(restrict=hit),
        (F.lit(100.0) * F.try_divide(encounters, all_rows.cast("double"))).alias("pct_of_rows"),
    )


def slice_breakdown(spark: SparkSession, source: str | HospitalStar,
                    dim: str = "region", value="Nairobi") -> DataFrame:
    """A one-member slice broken down by payment method (wing slices) or by wing."""
    _check_dim(dim)
    by = "payment_method" if dim == "wing" else "wing"
    cube = open_star(spark, source).cube.where(Equals(dim, value))
    out = cube.aggregate([by], [REVENUE, AVG_BILL, ENCOUNTERS])
    return out.select(F.col(by).alias("group_value"), "revenue", "avg_bill", "encounters")


def _maternity_dice(cube: Cube) -> Cube:
    return cube.where(Equals("wing", "Maternity"), Equals("payment_method", "Insurance"),
                      Equals("region", "Nairobi"))


def dice_maternity(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Maternity, Insurance, Nairobi: encounters, revenue, average bill and stay."""
    cube = _maternity_dice(open_star(spark, source).cube)
    return cube.aggregate([], [ENCOUNTERS, REVENUE, AVG_BILL, AVG_STAY])


def dice_maternity_rows(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Fact rows of the Maternity, Insurance, Nairobi dice with patient attributes."""
    cube = _maternity_dice(open_star(spark, source).cube.join_type("patients", "inner"))
    columns = ["encounter_id", "patient_id", "doctor_id", "date", "wing", "payment_method",
               "stay_duration_days", "total_bill_ksh", "is_inpatient", "primary_service_id",
               "age", "gender", "region"]
    return cube.rows(columns)


def _elderly_er(cube: Cube, year: int) -> Cube:
    return cube.where(Equals("wing", "Emergency Room"), Between("age", low=60),
                      HalfOpen("date", timestamp_ntz(f"{year:04d}-04-01 00:00:00"),
                               timestamp_ntz(f"{year:04d}-07-01 00:00:00")))


def dice_elderly_er(spark: SparkSession, source: str | HospitalStar,
                    year: int = 2023) -> DataFrame:
    """Emergency Room, age 60 or more, second quarter: encounters, revenue, average bill."""
    cube = _elderly_er(open_star(spark, source).cube, year)
    return cube.aggregate([], [ENCOUNTERS, REVENUE, AVG_BILL])


def dice_elderly_er_specialties(spark: SparkSession, source: str | HospitalStar,
                                year: int = 2023, k: int = 5) -> DataFrame:
    """The k specialties with most encounters in the elderly Emergency Room dice."""
    cube = _elderly_er(open_star(spark, source).cube, year)
    counts = cube.aggregate(["specialty"], [ENCOUNTERS])
    order = [F.desc("encounters"), F.asc_nulls_last("specialty")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "specialty", "encounters")


def _private_inpatient(cube: Cube) -> Cube:
    return cube.where(Equals("residence_type", "Urban"),
                      Members("insurance_provider", ["Private_A", "Private_B"]),
                      Equals("is_inpatient", 1))


def dice_private_inpatient(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Urban, privately insured inpatients: encounters, revenue, average bill and stay."""
    cube = _private_inpatient(open_star(spark, source).cube)
    return cube.aggregate([], [ENCOUNTERS, REVENUE, AVG_BILL, AVG_STAY])


def dice_private_inpatient_wings(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue per wing in the urban, privately insured inpatient dice, largest first."""
    cube = _private_inpatient(open_star(spark, source).cube)
    return cube.aggregate(["wing"], [REVENUE]).orderBy(F.desc("revenue"), "wing")


def dice_filters(wings: Sequence[str] | None = None, payments: Sequence[str] | None = None,
                 regions: Sequence[str] | None = None, genders: Sequence[str] | None = None,
                 quarters: Sequence[int] | None = None,
                 age_range: tuple[int, int] | None = (0, 100)) -> list[Filter]:
    """The interactive dice as filters: lists per dimension plus an age range."""
    out: list[Filter] = []
    for column, values in (("wing", wings), ("payment_method", payments), ("region", regions),
                           ("gender", genders), ("quarter", quarters)):
        if values is not None:
            out.append(Members(column, values))
    if age_range is not None:
        out.append(Between("age", age_range[0], age_range[1]))
    return out


def dice_kpis(spark: SparkSession, source: str | HospitalStar, wings=None, payments=None,
              regions=None, genders=None, quarters=None, age_range=(0, 100)) -> DataFrame:
    """Encounters, revenue, average bill and average inpatient stay under the dice."""
    cube = open_star(spark, source).cube.where(
        dice_filters(wings, payments, regions, genders, quarters, age_range))
    inpatient_stay = mean("stay_duration_days", "avg_inpatient_stay",
                          where=F.col("is_inpatient") == 1)
    return cube.aggregate([], [ENCOUNTERS, REVENUE, AVG_BILL, inpatient_stay])


def dice_by_wing(spark: SparkSession, source: str | HospitalStar, wings=None, payments=None,
                 regions=None, genders=None, quarters=None, age_range=(0, 100)) -> DataFrame:
    """Revenue per wing under the dice."""
    cube = open_star(spark, source).cube.where(
        dice_filters(wings, payments, regions, genders, quarters, age_range))
    return cube.aggregate(["wing"], [REVENUE])


def dice_by_specialty(spark: SparkSession, source: str | HospitalStar, wings=None,
                      payments=None, regions=None, genders=None, quarters=None,
                      age_range=(0, 100)) -> DataFrame:
    """Encounters per specialty under the dice, busiest first."""
    cube = open_star(spark, source).cube.where(
        dice_filters(wings, payments, regions, genders, quarters, age_range))
    return cube.aggregate(["specialty"], [ENCOUNTERS]).orderBy(F.desc("encounters"), "specialty")


def dice_rows(spark: SparkSession, source: str | HospitalStar, wings=None, payments=None,
              regions=None, genders=None, quarters=None, age_range=(0, 100),
              n: int = 50) -> DataFrame:
    """The first n rows under the dice by encounter_id, with patient and doctor attributes."""
    cube = open_star(spark, source).cube.where(
        dice_filters(wings, payments, regions, genders, quarters, age_range))
    columns = ["encounter_id", "date", "wing", "payment_method", "region", "gender", "age",
               "specialty", "total_bill_ksh"]
    return cube.rows(columns).orderBy("encounter_id").limit(n)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ----------------------------------------------------------------------------
_KPI = ("coalesce(sum(total_bill_ksh), 0) AS revenue, avg(total_bill_ksh) AS avg_bill, "
        "count(*) AS encounters")

SLICE_WING_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT false AS is_total, payment_method, {_KPI}, avg(stay_duration_days) AS avg_stay
FROM f WHERE wing = 'Maternity' GROUP BY payment_method
UNION ALL
SELECT true, NULL, {_KPI}, avg(stay_duration_days) FROM f WHERE wing = 'Maternity'"""

SLICE_QUARTER_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT false AS is_total, wing, coalesce(sum(total_bill_ksh), 0) AS revenue, count(*) AS encounters
FROM f WHERE year(date) = 2023 AND quarter(date) = 1 GROUP BY wing
UNION ALL
SELECT true, NULL, coalesce(sum(total_bill_ksh), 0), count(*) FROM f
WHERE year(date) = 2023 AND quarter(date) = 1"""

SLICE_GENDER_SQL = f"""WITH {CUBE_SQL}
SELECT false AS is_total, wing, coalesce(sum(total_bill_ksh), 0) AS revenue, count(*) AS encounters
FROM c WHERE gender = 'Female' GROUP BY wing
UNION ALL
SELECT true, NULL, coalesce(sum(total_bill_ksh), 0), count(*) FROM c WHERE gender = 'Female'"""

SLICE_KPIS_SQL = f"""WITH {CUBE_SQL}
SELECT count(*) FILTER (WHERE wing = 'Maternity') AS encounters,
       coalesce(sum(total_bill_ksh) FILTER (WHERE wing = 'Maternity'), 0) AS revenue,
       avg(total_bill_ksh) FILTER (WHERE wing = 'Maternity') AS avg_bill,
       100.0 * count(*) FILTER (WHERE wing = 'Maternity') / nullif(count(*), 0) AS pct_of_rows
FROM c"""

SLICE_BREAKDOWN_SQL = f"""WITH {CUBE_SQL}
SELECT wing AS group_value, {_KPI} FROM c WHERE region = 'Nairobi' GROUP BY wing"""

DICE_MATERNITY_SQL = f"""WITH {CUBE_SQL}
SELECT count(*) AS encounters, coalesce(sum(total_bill_ksh), 0) AS revenue,
       avg(total_bill_ksh) AS avg_bill, avg(stay_duration_days) AS avg_stay
FROM c WHERE wing = 'Maternity' AND payment_method = 'Insurance' AND region = 'Nairobi'"""

DICE_MATERNITY_ROWS_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT f.*, p.age, p.gender, p.region FROM f JOIN patients p ON f.patient_id = p.patient_id
WHERE f.wing = 'Maternity' AND f.payment_method = 'Insurance' AND p.region = 'Nairobi'"""

DICE_ELDERLY_ER_SQL = f"""WITH {CUBE_SQL}
SELECT count(*) AS encounters, coalesce(sum(total_bill_ksh), 0) AS revenue,
       avg(total_bill_ksh) AS avg_bill
FROM c WHERE wing = 'Emergency Room' AND age >= 60 AND year(date) = 2023
  AND month(date) BETWEEN 4 AND 6"""

DICE_ELDERLY_ER_SPECIALTIES_SQL = f"""WITH {CUBE_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, specialty ASC NULLS LAST) AS INTEGER)
         AS rank, specialty, count(*) AS encounters
FROM c WHERE wing = 'Emergency Room' AND age >= 60 AND year(date) = 2023
  AND month(date) BETWEEN 4 AND 6
GROUP BY specialty ORDER BY rank LIMIT 5"""

DICE_PRIVATE_INPATIENT_SQL = f"""WITH {CUBE_SQL}
SELECT count(*) AS encounters, coalesce(sum(total_bill_ksh), 0) AS revenue,
       avg(total_bill_ksh) AS avg_bill, avg(stay_duration_days) AS avg_stay
FROM c WHERE residence_type = 'Urban' AND insurance_provider IN ('Private_A', 'Private_B')
  AND is_inpatient = 1"""

DICE_PRIVATE_INPATIENT_WINGS_SQL = f"""WITH {CUBE_SQL}
SELECT wing, coalesce(sum(total_bill_ksh), 0) AS revenue
FROM c WHERE residence_type = 'Urban' AND insurance_provider IN ('Private_A', 'Private_B')
  AND is_inpatient = 1
GROUP BY wing ORDER BY revenue DESC, wing NULLS FIRST"""

DICE_KPIS_SQL = f"""WITH {CUBE_SQL}
SELECT count(*) AS encounters, coalesce(sum(total_bill_ksh), 0) AS revenue,
       avg(total_bill_ksh) AS avg_bill,
       avg(stay_duration_days) FILTER (WHERE is_inpatient = 1) AS avg_inpatient_stay
FROM c WHERE age BETWEEN 0 AND 100"""

DICE_BY_WING_SQL = f"""WITH {CUBE_SQL}
SELECT wing, coalesce(sum(total_bill_ksh), 0) AS revenue FROM c WHERE age BETWEEN 0 AND 100
GROUP BY wing"""

DICE_BY_SPECIALTY_SQL = f"""WITH {CUBE_SQL}
SELECT specialty, count(*) AS encounters FROM c WHERE age BETWEEN 0 AND 100
GROUP BY specialty ORDER BY encounters DESC, specialty NULLS FIRST"""

DICE_ROWS_SQL = f"""WITH {CUBE_SQL}
SELECT encounter_id, date, wing, payment_method, region, gender, age, specialty, total_bill_ksh
FROM c WHERE age BETWEEN 0 AND 100 ORDER BY encounter_id LIMIT 50"""
