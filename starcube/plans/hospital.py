"""The hospital encounter star: billed fact, dimensions and calendar columns.

The encounter feed holds every exported version of a visit. The fact table
of the warehouse ("the billed fact") keeps, for each visit, its latest
version, and only when that version is billed; an open or voided latest
version removes the visit. Reports run over the cube of that fact joined to
patients, doctors and the primary service.

Every report accepts either a data folder of raw Parquet tables or an
already built :class:`HospitalStar` (for instance over a materialised cube),
so a dashboard can build the star once and run many reports on it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starcube.functions import calendar as cal
from starcube.operators.cube import Cube, Dimension, Hierarchy
from starcube.operators.versions import current_state
from starcube.sources.tables import FACT_COLUMNS, RawTables, load_tables

PATIENT_ATTRIBUTES = ("name", "age", "gender", "region", "residence_type", "insurance_provider")
DOCTOR_ATTRIBUTES = ("doctor_name", "specialty")
SERVICE_ATTRIBUTES = ("category", "service_name", "unit_cost_ksh")

def calendar_columns() -> dict:
    """Calendar columns every hospital cube can group or filter on."""
    return {
        "year": cal.year("date"),
        "quarter": cal.quarter("date"),
        "month": cal.month("date"),
        "visit_date": cal.calendar_date("date"),
        "month_name": cal.month_name("date"),
        "day_name": cal.day_name("date"),
        "month_text": cal.month_text("date"),
        "month_start": cal.month_start("date"),
        "day_of_week": cal.weekday_number("date"),
    }

# Members of the operational dimensions as the front desk records them.
WINGS = ("General Outpatient", "Maternity", "Emergency Room")
PAYMENT_METHODS = ("Insurance", "Personal Cash", "Mobile Money")
GENDERS = ("Male", "Female", "Non-Binary")
REGIONS = ("Nairobi", "Kiambu", "Machakos", "Kajiado", "Nakuru")
RESIDENCE_TYPES = ("Urban", "Rural")
INSURERS = ("NHIF", "Private_A", "Private_B", "Self_Pay")
SPECIALTIES = ("General Practitioner", "Cardiologist", "Neurologist", "Orthopedic Surgeon",
               "Oncologist", "Obstetrician", "Pediatrician")
SERVICE_CATEGORIES = ("Consultation", "Diagnostics", "Treatment", "Maternity", "Inpatient",
                      "Referral")


# Drill paths of the hospital cube, coarse to fine.
TIME = Hierarchy("time", ("year", "quarter", "month", "visit_date"))
GEOGRAPHY = Hierarchy("geography", ("region", "residence_type"))
OPERATIONS = Hierarchy("operations", ("wing", "payment_method", "specialty"))
DEMOGRAPHICS = Hierarchy("demographics", ("gender", "insurance_provider", "region"))


def billed_fact(encounters: DataFrame) -> DataFrame:
    """The fact table: per visit its latest version, kept only when billed.

    Exact re-sends tie on (encounter_id, recorded_at) and are identical, so
    one copy survives. The result has the ten fact columns.
    """
    return current_state(encounters, "encounter_id", "recorded_at", "status",
                         keep_status="billed").select(*FACT_COLUMNS)


def star_cube(fact: DataFrame, patients: DataFrame, doctors: DataFrame,
              services: DataFrame) -> Cube:
    """The hospital cube: fact left-joined to its three dimensions on demand.

    A fact that already carries a dimension's attributes (a materialised
    cube) is not joined to that dimension again; calendar columns it stores
    are read instead of derived.
    """
    # Names are never null in the registry, the roster and the catalog.
    dims = (
        Dimension("patients", patients, "patient_id", "patient_id", PATIENT_ATTRIBUTES,
                  match_column="name"),
        Dimension("doctors", doctors, "doctor_id", "doctor_id", DOCTOR_ATTRIBUTES,
                  match_column="doctor_name"),
        Dimension("services", services, "service_id", "primary_service_id", SERVICE_ATTRIBUTES,
                  match_column="service_name"),
    )
    stored = set(fact.columns)
    return Cube(
        fact=fact,
        dimensions=tuple(replace(d, stored=True) if set(d.attributes) <= stored else d
                         for d in dims),
        derived={k: v for k, v in calendar_columns().items() if k not in stored},
    )


@dataclass(frozen=True)
class HospitalStar:
    """Raw tables plus the billed fact and its cube, all lazy."""

    tables: RawTables
    fact: DataFrame

    @property
    def cube(self) -> Cube:
        t = self.tables
        return star_cube(self.fact, t.patients, t.doctors, t.services)

    @staticmethod
    def from_tables(tables: RawTables) -> HospitalStar:
        return HospitalStar(tables, billed_fact(tables.encounters))

    def with_fact(self, fact: DataFrame) -> HospitalStar:
        """The same dimensions over another (for instance stored) fact."""
        return HospitalStar(self.tables, fact)


def open_star(spark: SparkSession, source: str | HospitalStar) -> HospitalStar:
    """Accept a data folder of raw tables or a star built earlier, such as one over a warehouse."""
    if isinstance(source, HospitalStar):
        return source
    return HospitalStar.from_tables(load_tables(spark, source))


def open_tables(spark: SparkSession, source: str | HospitalStar) -> RawTables:
    if isinstance(source, HospitalStar):
        return source.tables
    return load_tables(spark, source)


# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their own names. The billed fact is stated independently of the
# Spark plan: rows at each visit's latest export time, when billed.
BILLED_FACT_SQL = """
f AS (
  SELECT DISTINCT e.encounter_id, e.patient_id, e.doctor_id, e.date, e.wing, e.payment_method,
         e.stay_duration_days, e.total_bill_ksh, e.is_inpatient, e.primary_service_id
  FROM encounters e
  JOIN (SELECT encounter_id, max(recorded_at) AS last_at FROM encounters GROUP BY encounter_id) l
    ON e.encounter_id = l.encounter_id AND e.recorded_at = l.last_at
  WHERE e.status = 'billed'
)"""

# The cube: billed fact left-joined to the three dimensions, with calendar columns.
CUBE_SQL = BILLED_FACT_SQL + """,
c AS (
  SELECT f.*, p.name, p.age, p.gender, p.region, p.residence_type, p.insurance_provider,
         d.doctor_name, d.specialty, s.category, s.service_name, s.unit_cost_ksh,
         CAST(year(f.date) AS INTEGER) AS year, CAST(quarter(f.date) AS INTEGER) AS quarter,
         CAST(month(f.date) AS INTEGER) AS month, CAST(f.date AS DATE) AS visit_date
  FROM f
  LEFT JOIN patients p ON f.patient_id = p.patient_id
  LEFT JOIN doctors d ON f.doctor_id = d.doctor_id
  LEFT JOIN services s ON f.primary_service_id = s.service_id
)"""
