"""The BI workbook's sheets: admissions, demographics density, service mix.

Sheets other than the density sheet accept a cross-filter selection made on
it: a list of (gender, region) pairs, compared as pairs. ``None`` selects
everything. Encounter counts are distinct encounters; the billed fact has
one row per encounter and every dimension key is unique, so a row count of
the cube is that distinct count without a distinct aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.operators.cube import Cube, safe_name
from starcube.operators.filters import Equals, Members, Pairs
from starcube.operators.measures import mean, rows, total
from starcube.plans.hospital import CUBE_SQL, SPECIALTIES, HospitalStar, open_star

REVENUE = total("total_bill_ksh", "revenue")
ENCOUNTERS = rows("encounters")
AVG_STAY = mean("stay_duration_days", "avg_stay")
# Every service category but referrals: the wing-category sheet's default.
DEFAULT_CATEGORIES = ("Consultation", "Diagnostics", "Treatment", "Maternity", "Inpatient")
DEMOGRAPHIC_PATH = ("gender", "insurance_provider", "region")


def cross_filtered(cube: Cube, selected: Sequence[tuple] | None) -> Cube:
    """Keep cube rows whose patient (gender, region) pair was selected."""
    if selected is None:
        return cube
    return cube.where(Pairs(("gender", "region"), selected))


def admission_trends(spark: SparkSession, source: str | HospitalStar,
                     selected: Sequence[tuple] | None = None) -> DataFrame:
    """Encounters and inpatient admissions per month start."""
    cube = cross_filtered(open_star(spark, source).cube, selected)
    return cube.aggregate(["month_start"], [ENCOUNTERS, total("is_inpatient", "admissions")])


def gender_region_density(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Encounters per patient gender and region; orphans fall in (null, null)."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["gender", "region"], [ENCOUNTERS])


def maternity_services(spark: SparkSession, source: str | HospitalStar,
                       selected: Sequence[tuple] | None = None) -> DataFrame:
    """Maternity visits: average stay and revenue per primary service name."""
    cube = cross_filtered(open_star(spark, source).cube.where(Equals("wing", "Maternity")),
                          selected)
    return cube.aggregate(["service_name"], [AVG_STAY, REVENUE])


def wing_category_revenue(spark: SparkSession, source: str | HospitalStar,
                          categories: Sequence[str] = DEFAULT_CATEGORIES,
                          selected: Sequence[tuple] | None = None) -> DataFrame:
    """Revenue per wing and primary-service category, for the chosen categories."""
    cube = cross_filtered(open_star(spark, source).cube.where(Members("category", categories)),
                          selected)
    return cube.aggregate(["wing", "category"], [REVENUE])


def specialty_matrix(spark: SparkSession, source: str | HospitalStar,
                     selected: Sequence[tuple] | None = None) -> DataFrame:
    """Revenue with payment methods as rows and specialties as columns; empty cells null."""
    cube = cross_filtered(open_star(spark, source).cube, selected)
    return cube.pivot(["payment_method"], "specialty", SPECIALTIES, REVENUE,
                      names=[safe_name(s) for s in SPECIALTIES], fill=None)


def drill_demographics(spark: SparkSession, source: str | HospitalStar,
                       level: int = 3) -> DataFrame:
    """Encounters along gender, then insurance provider, then region, to ``level`` keys."""
    if level not in (1, 2, 3):
        raise ValueError("level is 1, 2 or 3")
    keys = list(DEMOGRAPHIC_PATH[:level])
    out = open_star(spark, source).cube.aggregate(keys, [ENCOUNTERS])
    unused = [F.lit(None).cast("string").alias(k) for k in DEMOGRAPHIC_PATH[level:]]
    return out.select(*keys, *unused, "encounters").select(*DEMOGRAPHIC_PATH, "encounters")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ----------------------------------------------------------------------------
ADMISSION_TRENDS_SQL = f"""WITH {CUBE_SQL}
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(DISTINCT encounter_id) AS encounters, coalesce(sum(is_inpatient), 0) AS admissions
FROM c GROUP BY 1"""

GENDER_REGION_DENSITY_SQL = f"""WITH {CUBE_SQL}
SELECT gender, region, count(DISTINCT encounter_id) AS encounters FROM c GROUP BY 1, 2"""

MATERNITY_SERVICES_SQL = f"""WITH {CUBE_SQL}
SELECT service_name, avg(stay_duration_days) AS avg_stay,
       coalesce(sum(total_bill_ksh), 0) AS revenue
FROM c WHERE wing = 'Maternity' GROUP BY 1"""

WING_CATEGORY_REVENUE_SQL = f"""WITH {CUBE_SQL}
SELECT wing, category, coalesce(sum(total_bill_ksh), 0) AS revenue FROM c
WHERE category IN ('Consultation', 'Diagnostics', 'Treatment', 'Maternity', 'Inpatient')
GROUP BY 1, 2"""

SPECIALTY_MATRIX_SQL = f"""WITH {CUBE_SQL}
SELECT payment_method,
  sum(total_bill_ksh) FILTER (WHERE specialty = 'General Practitioner') AS general_practitioner,
  sum(total_bill_ksh) FILTER (WHERE specialty = 'Cardiologist') AS cardiologist,
  sum(total_bill_ksh) FILTER (WHERE specialty = 'Neurologist') AS neurologist,
  sum(total_bill_ksh) FILTER (WHERE specialty = 'Orthopedic Surgeon') AS orthopedic_surgeon,
  sum(total_bill_ksh) FILTER (WHERE specialty = 'Oncologist') AS oncologist,
  sum(total_bill_ksh) FILTER (WHERE specialty = 'Obstetrician') AS obstetrician,
  sum(total_bill_ksh) FILTER (WHERE specialty = 'Pediatrician') AS pediatrician
FROM c WHERE payment_method IS NOT NULL GROUP BY 1"""

DRILL_DEMOGRAPHICS_SQL = f"""WITH {CUBE_SQL}
SELECT gender, insurance_provider, region, count(DISTINCT encounter_id) AS encounters
FROM c GROUP BY 1, 2, 3"""
