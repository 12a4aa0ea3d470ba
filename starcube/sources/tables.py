"""Declared schemas of the raw hospital tables and their Parquet loader.

The raw inputs are three dimensions (patients, doctors, services), the
versioned encounter feed, the itemised charge lines and the log of delivered
services. Reading with a declared schema means a changed file fails loudly instead of silently
re-typing a column, and the scan reads only the columns a query uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("residence_type", T.StringType()),
    T.StructField("insurance_provider", T.StringType()),
])

DOCTORS = T.StructType([
    T.StructField("doctor_id", T.LongType()),
    T.StructField("doctor_name", T.StringType()),
    T.StructField("specialty", T.StringType()),
])

SERVICES = T.StructType([
    T.StructField("service_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("unit_cost_ksh", T.LongType()),
])

# The ten columns of the warehouse fact table.
FACT = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("doctor_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("wing", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("stay_duration_days", T.LongType()),
    T.StructField("total_bill_ksh", T.LongType()),
    T.StructField("is_inpatient", T.LongType()),
    T.StructField("primary_service_id", T.StringType()),
])

# The encounter feed: the fact layout plus the version's status and export time.
ENCOUNTERS = T.StructType(FACT.fields + [
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

CHARGE_LINES = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("service_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

# One row per unit of service delivered by a ward or department.
SERVICE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("encounter_id", T.LongType()),
    T.StructField("service_id", T.StringType()),
    T.StructField("performed_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "doctors": DOCTORS,
    "services": SERVICES,
    "encounters": ENCOUNTERS,
    "charge_lines": CHARGE_LINES,
    "service_log": SERVICE_LOG,
}

FACT_COLUMNS = [f.name for f in FACT.fields]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, ``<data_dir>/<name>.parquet``, with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The raw tables of one data folder, as lazy DataFrames."""

    patients: DataFrame
    doctors: DataFrame
    services: DataFrame
    encounters: DataFrame | None = None
    charge_lines: DataFrame | None = None
    service_log: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: df for name in SCHEMAS if (df := getattr(self, name)) is not None}


def load_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Lazily open every raw table of a data folder."""
    return RawTables(**{name: read_table(spark, data_dir, name) for name in SCHEMAS})
