"""Data that leaves the hospital: claims for insurers and an extract for researchers.

Both write files below a target folder, replacing those of an earlier run,
and return the rows they released or held back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.functions import calendar as cal
from starcube.plans.billing import priced_lines
from starcube.plans.hospital import BILLED_FACT_SQL, HospitalStar, open_star
from starcube.session import new_run_dir

log = logging.getLogger(__name__)

SMALLEST_GROUP = 10
LEFT_OUT = "*"


def insurance_claims(spark: SparkSession, source: str | HospitalStar, target: str | None = None) -> DataFrame:
    """One claim per insured visit; ``problem`` says why an insurer would reject it.

    Sound claims go to ``ready`` below the target with their itemised lines,
    in a folder per insurer, the others to ``held_back`` with the reason.
    """
    star, target = open_star(spark, source), target or new_run_dir(spark, "claims")
    lines = priced_lines(star.tables.charge_lines, star.tables.services)
    zero = F.lit(0).cast("bigint")
    item = F.struct("position", "service_id", "quantity", "unit_cost_ksh", "amount_ksh")
    bills = lines.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.coalesce(F.sum("amount_ksh"), zero).alias("claimed_ksh"),
        F.count_if(F.col("amount_ksh").isNull()).alias("unpriced"), F.sort_array(F.collect_list(item)).alias("lines"))
    insured = star.fact.filter(F.col("payment_method") == "Insurance").select(
        "encounter_id", "patient_id", "date", "total_bill_ksh")
    insurers = star.tables.patients.select("patient_id", F.col("insurance_provider").alias("insurer"))
    problem = (F.when(F.col("insurer").isNull() | (F.col("insurer") == "Self_Pay"), "no insurer")
                .when(F.col("line_count") == 0, "no lines").when(F.col("unpriced") > 0, "unpriced line")
                .when(~F.col("total_bill_ksh").eqNullSafe(F.col("claimed_ksh")), "bill differs"))
    claims = insured.join(bills, "encounter_id", "left").join(insurers, "patient_id", "left").fillna(
        0, ["line_count", "claimed_ksh", "unpriced"]).withColumn("problem", problem).drop("unpriced").checkpoint(eager=True)
    sound = F.col("problem").isNull()
    claims.filter(sound).drop("problem").hint("rebalance", "insurer").write.mode("overwrite").partitionBy(
        "insurer").json(f"{target}/ready")
    claims.filter(~sound).write.mode("overwrite").json(f"{target}/held_back")
    return claims.select("encounter_id", "insurer", "line_count", "claimed_ksh", "problem")


def coarse_groups(patients: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """How to show each combination of age band, gender, region and residence.

    ``shown`` holds the four values to publish, or null for patients that
    stay out. Combinations of fewer than ``smallest`` patients are joined
    without residence, then without region; '*' marks what was left out. Only
    the combinations are compared, whose number the members bound.
    """
    keys = ["age_band", "gender", "region", "residence_type"]
    cells = patients.groupBy(*keys).agg(F.count(F.lit(1)).alias("patients")).withColumn(
        "shown", F.when(F.col("patients") >= smallest, F.struct(*keys)))
    for kept in (3, 2):
        alone = F.when(F.col("shown").isNull(), F.col("patients"))
        together = F.sum(alone).over(Window.partitionBy(*keys[:kept]))
        coarse = F.struct(*keys[:kept], *[F.lit(LEFT_OUT).alias(k) for k in keys[kept:]])
        cells = cells.withColumn("_together", together).withColumn(
            "shown", F.when(F.col("shown").isNull() & (F.col("_together") >= smallest), coarse).otherwise(F.col("shown")))
    return cells.select(*keys, "patients", "shown")


def research_extract(spark: SparkSession, source: str | HospitalStar, target: str | None = None) -> DataFrame:
    """Billed visits without identities, patient details coarsened until ten patients share them.

    Writes the extract to the target folder and logs how many patients and
    visits had to stay out.
    """
    star, target = open_star(spark, source), target or new_run_dir(spark, "extract")
    age = F.col("age")
    visits = star.fact.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    patients = star.tables.patients.join(visits, "patient_id").select(
        "patient_id", "visits", "gender", "region", "residence_type",
        F.when(age.between(0, 119), F.floor(age / 10) * 10).cast("int").alias("age_band"))
    cells = coarse_groups(patients)
    keys = ["age_band", "gender", "region", "residence_type"]
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    shown = patients.alias("p").join(cells.alias("c"), same, "left").select("patient_id", "visits", "shown").checkpoint(eager=True)
    out = shown.filter(F.col("shown").isNull()).agg(F.count(F.lit(1)), F.coalesce(F.sum("visits"), F.lit(0))).first()
    log.warning("research extract: %d patients with %d visits left out", *out)
    released = star.fact.join(shown.filter(F.col("shown").isNotNull()).select("patient_id", "shown"), "patient_id")
    released.select("shown.*", cal.month_text("date").alias("visit_month"), "wing", "payment_method", "stay_duration_days",
                    "total_bill_ksh", "primary_service_id").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ----------------------------------------------------------------------------
INSURANCE_CLAIMS_SQL = f"""WITH {BILLED_FACT_SQL},
l AS (SELECT d.encounter_id, d.quantity * s.unit_cost_ksh AS amount
      FROM (SELECT DISTINCT * FROM charge_lines) d LEFT JOIN services s ON d.service_id = s.service_id),
c AS (SELECT f.encounter_id, f.total_bill_ksh, any_value(p.insurance_provider) AS insurer, count(l.encounter_id) AS line_count,
             coalesce(sum(l.amount), 0) AS claimed_ksh, count(l.encounter_id) - count(l.amount) AS unpriced
      FROM f LEFT JOIN patients p ON f.patient_id = p.patient_id LEFT JOIN l ON l.encounter_id = f.encounter_id
      WHERE payment_method = 'Insurance' GROUP BY ALL)
SELECT encounter_id, insurer, line_count, claimed_ksh,
  CASE WHEN insurer IS NULL OR insurer = 'Self_Pay' THEN 'no insurer' WHEN line_count = 0 THEN 'no lines'
       WHEN unpriced > 0 THEN 'unpriced line' WHEN total_bill_ksh IS DISTINCT FROM claimed_ksh THEN 'bill differs' END AS problem
FROM c"""

RESEARCH_EXTRACT_SQL = f"""WITH {BILLED_FACT_SQL},
p AS (SELECT patient_id, CASE WHEN age BETWEEN 0 AND 119 THEN CAST(age // 10 * 10 AS INTEGER) END AS a, gender AS g, region AS r,
             residence_type AS t FROM patients WHERE patient_id IN (SELECT patient_id FROM f)),
p1 AS (SELECT *, count(*) OVER (PARTITION BY a, g, r, t) AS n FROM p),
p2 AS (SELECT *, count(*) OVER (PARTITION BY a, g, r) AS m FROM p1 WHERE n < 10),
p3 AS (SELECT *, count(*) OVER (PARTITION BY a, g) AS k FROM p2 WHERE m < 10),
s AS (SELECT patient_id, a, g, r, t FROM p1 WHERE n >= 10 UNION ALL SELECT patient_id, a, g, r, '*' FROM p2 WHERE m >= 10
      UNION ALL SELECT patient_id, a, g, '*', '*' FROM p3 WHERE k >= 10)
SELECT a AS age_band, g AS gender, r AS region, t AS residence_type, strftime(date, '%Y-%m') AS visit_month, wing,
       payment_method, stay_duration_days, total_bill_ksh, primary_service_id
FROM f JOIN s ON f.patient_id = s.patient_id"""
