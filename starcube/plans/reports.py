"""Summary reports and the sample analyses of the encounter warehouse.

Headline figures, rankings and mixes over the billed fact, the patient
demographics of the registry, selection lists for dashboards, and
approximate figures for very large fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.operators.filters import Equals
from starcube.operators.measures import WeightedMean, mean, rows, total
from starcube.plans.hospital import (
    BILLED_FACT_SQL, CUBE_SQL, HospitalStar, open_star, open_tables)

REVENUE = total("total_bill_ksh", "revenue")
ENCOUNTERS = rows("encounters")
AVG_BILL = mean("total_bill_ksh", "avg_bill")
AVG_STAY = mean("stay_duration_days", "avg_stay")

# Name of the patient record that stands for unidentified emergency arrivals.
WALK_IN = "UNIDENTIFIED WALK-IN"


def _ranked(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Top k rows by ``order`` with a 1-based rank; the window sees only k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def overview(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Headline figures: volume, revenue, average bill, mean age, inpatient share and stay."""
    cube = open_star(spark, source).cube
    inpatient = F.col("is_inpatient") == 1
    measures = [ENCOUNTERS, REVENUE, AVG_BILL, WeightedMean("mean_age", "age"),
                rows("inpatients", where=inpatient),
                mean("stay_duration_days", "avg_inpatient_stay", where=inpatient)]
    out = cube.aggregate([], measures)
    return out.select(
        "encounters", "revenue", (F.col("revenue") / F.lit(1_000_000.0)).alias("revenue_millions"),
        "avg_bill", "mean_age",
        (F.lit(100.0) * F.try_divide(F.col("inpatients"), F.col("encounters").cast("double")))
        .alias("inpatient_pct"),
        "avg_inpatient_stay")


def wing_ranking(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Wings by revenue, with encounters and each wing's share of total revenue.

    The total is a window sum over the grouped result: one row per wing, so
    the single window partition holds the members of one dimension, never
    fact rows, and the fact is aggregated once.
    """
    cube = open_star(spark, source).cube
    grouped = cube.aggregate(["wing"], [REVENUE, ENCOUNTERS])
    grand = F.sum("revenue").over(Window.partitionBy())
    share = F.lit(100.0) * F.try_divide(F.col("revenue").cast("double"),
                                        F.nullif(grand, F.lit(0)).cast("double"))
    return (grouped.select("wing", "revenue", "encounters", share.alias("revenue_share_pct"))
                   .orderBy(F.desc("revenue"), "wing"))


def payment_mix(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Encounters and share of all rows per payment method, most used first.

    Shares divide by all rows, those without a payment method included: the
    window sum runs over every group (one row per member) before the null
    group is dropped.
    """
    cube = open_star(spark, source).cube
    counts = cube.aggregate(["payment_method"], [ENCOUNTERS])
    all_rows = F.sum("encounters").over(Window.partitionBy())
    pct = F.lit(100.0) * F.try_divide(F.col("encounters").cast("double"), all_rows.cast("double"))
    return (counts.select("payment_method", "encounters", pct.alias("pct_of_rows"))
                  .dropna(subset=["payment_method"])
                  .orderBy(F.desc("encounters"), "payment_method"))


def busiest_specialty(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """The specialty with the most encounters (ties by name), and its count."""
    cube = open_star(spark, source).cube
    counts = cube.aggregate(["specialty"], [ENCOUNTERS], drop_null_keys=True)
    return counts.orderBy(F.desc("encounters"), "specialty").limit(1)


def gender_mix(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Encounters (not patients) per patient gender, most first."""
    cube = open_star(spark, source).cube
    return (cube.aggregate(["gender"], [ENCOUNTERS], drop_null_keys=True)
                .orderBy(F.desc("encounters"), "gender"))


def inpatient_split(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue, encounters and average bill of inpatient against outpatient visits."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["is_inpatient"], [REVENUE, ENCOUNTERS, AVG_BILL])


def monthly_trend(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Revenue and encounters per 'yyyy-MM' month, in time order."""
    cube = open_star(spark, source).cube
    out = cube.aggregate(["month_text"], [REVENUE, ENCOUNTERS])
    return out.select(F.col("month_text").alias("month"), "revenue", "encounters").orderBy("month")


def top_patients(spark: SparkSession, source: str | HospitalStar, k: int = 10) -> DataFrame:
    """The k registered patients with the largest total spend, with their visits.

    Visits are summed per patient before the join to the registry, so a
    placeholder patient with a large share of all visits is one row early.
    """
    cube = open_star(spark, source).cube.join_type("patients", "inner")
    spend = cube.aggregate(["patient_id", "name", "age", "region"],
                           [rows("visits"), total("total_bill_ksh", "total_spent")])
    ranked = _ranked(spend, [F.desc("total_spent"), F.asc("patient_id")], k)
    return ranked.select("rank", "patient_id", "name", "age", "region", "visits", "total_spent")


def specialty_performance(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Per specialty: doctors with encounters, encounters and average bill, busiest first."""
    cube = open_star(spark, source).cube.join_type("doctors", "inner")
    part = cube.partials(["doctor_id", "specialty"], [ENCOUNTERS, AVG_BILL])
    out = part.groupBy("specialty").agg(F.count_distinct("doctor_id").alias("doctors"),
                                        ENCOUNTERS.combine(), AVG_BILL.combine())
    return out.orderBy(F.desc("encounters"), "specialty")


def payment_analysis(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Per payment method: encounters, revenue, average bill and average stay."""
    cube = open_star(spark, source).cube
    return cube.aggregate(["payment_method"], [ENCOUNTERS, REVENUE, AVG_BILL, AVG_STAY])


def maternity_by_insurer(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Maternity deliveries, revenue and average stay per insurance provider."""
    cube = (open_star(spark, source).cube.join_type("patients", "inner")
            .where(Equals("wing", "Maternity")))
    return cube.aggregate(["insurance_provider"], [rows("deliveries"), REVENUE, AVG_STAY])


def patient_demographics(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Registered patients and their mean age per region and gender (registry only)."""
    patients = open_tables(spark, source).patients
    return (patients.groupBy("region", "gender")
                    .agg(F.count(F.lit(1)).alias("patient_count"),
                         F.avg("age").cast("double").alias("avg_age"))
                    .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("gender")))


def er_by_weekday(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Emergency Room visits and average bill per weekday ('0' Sunday to '6'), busiest first."""
    cube = open_star(spark, source).cube.where(Equals("wing", "Emergency Room"))
    out = cube.aggregate(["day_of_week"], [rows("er_visits"), mean("total_bill_ksh", "avg_cost")])
    return out.orderBy(F.desc("er_visits"), "day_of_week")


# Dimensions offered as selection lists, with the cube column behind each.
MEMBER_DIMENSIONS = (("wing", "wing"), ("payment_method", "payment_method"),
                     ("specialty", "specialty"), ("region", "region"), ("gender", "gender"),
                     ("insurance_provider", "insurance_provider"),
                     ("residence_type", "residence_type"), ("service_category", "category"))


def dimension_members(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Distinct non-null members of each filterable dimension present in the cube.

    One pass over the fact collects, as grouping sets, the distinct values
    of its own dimension columns and of each foreign key. Each dimension is
    then left-joined on those distinct keys only (a row of another grouping
    set has a null key and matches nothing), so the joins are bounded by the
    dimension sizes, not by the fact.
    """
    cube = open_star(spark, source).cube
    columns = [c for _, c in MEMBER_DIMENSIONS]
    dims = []
    for c in columns:
        if not cube.is_fact_column(c) and cube.dimension_of(c) not in dims:
            dims.append(cube.dimension_of(c))
    keys = [c for c in columns if cube.is_fact_column(c)] + [d.fact_key for d in dims]
    distinct_keys = cube.fact.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("_rows"))
    joined = distinct_keys
    for d in dims:
        attrs = [a for a in d.attributes if a in columns]
        joined = joined.join(d.table.select(F.col(d.key).alias(d.fact_key), *attrs),
                             d.fact_key, "left")
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"),
                               F.col(column).cast("string").alias("member"))
                      for name, column in MEMBER_DIMENSIONS])
    return (joined.select(F.inline(pairs)).dropna(subset=["member"]).distinct()
                  .orderBy("dimension", "member"))


def gender_region_grid(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Every (gender, region) pair of present members, with its cube rows (0 if none).

    The grid is built from the two member lists, gathered into one row from
    the grouped counts (members of two categorical columns, not facts), and
    expanded with ``explode``; the counts are joined back on the pair.
    """
    cube = open_star(spark, source).cube
    counts = cube.aggregate(["gender", "region"], [ENCOUNTERS])
    lists = counts.agg(F.array_sort(F.collect_set("gender")).alias("genders"),
                       F.array_sort(F.collect_set("region")).alias("regions"))
    grid = (lists.select(F.explode("genders").alias("gender"), "regions")
                 .select("gender", F.explode("regions").alias("region")))
    joined = grid.join(counts.dropna(subset=["gender", "region"]), ["gender", "region"], "left")
    return joined.select("gender", "region",
                         F.coalesce("encounters", F.lit(0).cast("bigint")).alias("encounters"))


# Sketch precision for approximate distinct counts: 2^14 buckets, about 0.8%
# relative standard error; small sets are counted exactly.
HLL_LG_K = 14


def daily_patient_sketches(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Per visit day: encounters and a mergeable sketch of its distinct patients.

    Stored once, these sketches let any coarser period be counted by
    merging, without rereading the fact.
    """
    cube = open_star(spark, source).cube
    fact = cube.rows(["visit_date", "patient_id"])
    return fact.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.hll_sketch_agg("patient_id", HLL_LG_K).alias("patients_sketch"))


def approx_monthly_patients(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Approximate distinct patients per 'yyyy-MM' month, merged from daily sketches."""
    daily = daily_patient_sketches(spark, source)
    monthly = daily.groupBy(F.date_format("visit_date", "yyyy-MM").alias("month")).agg(
        F.sum("encounters").alias("encounters"),
        F.hll_union_agg("patients_sketch").alias("sketch"))
    return monthly.select("month", "encounters",
                          F.hll_sketch_estimate("sketch").alias("approx_patients")).orderBy("month")


def approx_bill_quantiles(spark: SparkSession, source: str | HospitalStar,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of non-null bills per wing.

    ``percentile_approx`` merges per-partition summaries; its rank error is
    at most n / accuracy.
    """
    cube = open_star(spark, source).cube
    bills = cube.rows(["wing", "total_bill_ksh"]).dropna(subset=["total_bill_ksh"])
    q = F.percentile_approx("total_bill_ksh", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    out = bills.groupBy("wing").agg(F.count(F.lit(1)).alias("bills"), q.alias("q"))
    return out.select("wing", "bills", F.col("q")[0].alias("p50_bill"),
                      F.col("q")[1].alias("p90_bill"))


def readmissions(spark: SparkSession, source: str | HospitalStar, days: int = 30) -> DataFrame:
    """Per wing: billed visits, and those soon after the same patient left a hospital bed.

    A visit is a readmission when an inpatient stay of the patient ended before
    it starts, at most ``days`` days earlier; a stay ends its number of days
    after its start. Visits of the placeholder for unidentified walk-ins count
    as visits only: they belong to different people.
    """
    star = open_star(spark, source)
    known = star.tables.patients.filter(F.coalesce(F.col("name") != WALK_IN, F.lit(True))).select("patient_id")
    visits = star.fact.select("encounter_id", "patient_id", "wing", "date", "stay_duration_days")
    stays = visits.filter("stay_duration_days > 0").join(known, "patient_id", "left_semi").select(
        "patient_id", (F.col("date") + F.make_dt_interval("stay_duration_days")).alias("left_at"))
    limit = F.col("date") - F.make_dt_interval(F.lit(days))
    again = visits.join(stays, "patient_id").filter(
        (F.col("left_at") < F.col("date")) & (F.col("left_at") >= limit)).select("encounter_id").distinct()
    marked = visits.join(again.withColumn("again", F.lit(True)), "encounter_id", "left")
    return marked.groupBy("wing").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("again").alias("readmissions"),
        (F.lit(100.0) * F.count("again") / F.count(F.lit(1))).alias("readmission_pct"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ----------------------------------------------------------------------------
OVERVIEW_SQL = f"""WITH {CUBE_SQL}
SELECT count(*) AS encounters, coalesce(sum(total_bill_ksh), 0) AS revenue,
       coalesce(sum(total_bill_ksh), 0) / 1000000.0 AS revenue_millions,
       avg(total_bill_ksh) AS avg_bill, avg(age) AS mean_age,
       100.0 * count(*) FILTER (WHERE is_inpatient = 1) / nullif(count(*), 0) AS inpatient_pct,
       avg(stay_duration_days) FILTER (WHERE is_inpatient = 1) AS avg_inpatient_stay
FROM c"""

WING_RANKING_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT wing, coalesce(sum(total_bill_ksh), 0) AS revenue, count(*) AS encounters,
       100.0 * coalesce(sum(total_bill_ksh), 0)
         / nullif((SELECT sum(total_bill_ksh) FROM f), 0) AS revenue_share_pct
FROM f GROUP BY wing ORDER BY revenue DESC, wing NULLS FIRST"""

PAYMENT_MIX_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT payment_method, count(*) AS encounters,
       100.0 * count(*) / (SELECT count(*) FROM f) AS pct_of_rows
FROM f WHERE payment_method IS NOT NULL GROUP BY 1 ORDER BY encounters DESC, payment_method"""

BUSIEST_SPECIALTY_SQL = f"""WITH {CUBE_SQL}
SELECT specialty, count(*) AS encounters FROM c WHERE specialty IS NOT NULL
GROUP BY 1 ORDER BY encounters DESC, specialty LIMIT 1"""

GENDER_MIX_SQL = f"""WITH {CUBE_SQL}
SELECT gender, count(*) AS encounters FROM c WHERE gender IS NOT NULL
GROUP BY 1 ORDER BY encounters DESC, gender"""

INPATIENT_SPLIT_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT is_inpatient, coalesce(sum(total_bill_ksh), 0) AS revenue, count(*) AS encounters,
       avg(total_bill_ksh) AS avg_bill
FROM f GROUP BY 1"""

MONTHLY_TREND_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT strftime(date, '%Y-%m') AS month, coalesce(sum(total_bill_ksh), 0) AS revenue,
       count(*) AS encounters
FROM f GROUP BY 1 ORDER BY 1"""

TOP_PATIENTS_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(row_number() OVER (ORDER BY coalesce(sum(f.total_bill_ksh), 0) DESC, p.patient_id)
         AS INTEGER) AS rank,
       p.patient_id, p.name, p.age, p.region, count(*) AS visits,
       coalesce(sum(f.total_bill_ksh), 0) AS total_spent
FROM f JOIN patients p ON f.patient_id = p.patient_id
GROUP BY p.patient_id, p.name, p.age, p.region
ORDER BY rank LIMIT 10"""

SPECIALTY_PERFORMANCE_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT d.specialty, count(DISTINCT d.doctor_id) AS doctors, count(*) AS encounters,
       avg(f.total_bill_ksh) AS avg_bill
FROM f JOIN doctors d ON f.doctor_id = d.doctor_id
GROUP BY 1 ORDER BY encounters DESC, specialty NULLS FIRST"""

PAYMENT_ANALYSIS_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT payment_method, count(*) AS encounters, coalesce(sum(total_bill_ksh), 0) AS revenue,
       avg(total_bill_ksh) AS avg_bill, avg(stay_duration_days) AS avg_stay
FROM f GROUP BY 1"""

MATERNITY_BY_INSURER_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT p.insurance_provider, count(*) AS deliveries, coalesce(sum(f.total_bill_ksh), 0) AS revenue,
       avg(f.stay_duration_days) AS avg_stay
FROM f JOIN patients p ON f.patient_id = p.patient_id
WHERE f.wing = 'Maternity' GROUP BY 1"""

PATIENT_DEMOGRAPHICS_SQL = """
SELECT region, gender, count(*) AS patient_count, avg(age) AS avg_age
FROM patients GROUP BY 1, 2 ORDER BY region NULLS FIRST, gender NULLS FIRST"""

ER_BY_WEEKDAY_SQL = f"""WITH {BILLED_FACT_SQL}
SELECT CAST(dayofweek(date) AS VARCHAR) AS day_of_week, count(*) AS er_visits,
       avg(total_bill_ksh) AS avg_cost
FROM f WHERE wing = 'Emergency Room' GROUP BY 1 ORDER BY er_visits DESC, day_of_week"""

DIMENSION_MEMBERS_SQL = f"""WITH {CUBE_SQL}
SELECT DISTINCT * FROM (
  SELECT 'wing' AS dimension, wing AS member FROM c UNION ALL
  SELECT 'payment_method', payment_method FROM c UNION ALL
  SELECT 'specialty', specialty FROM c UNION ALL
  SELECT 'region', region FROM c UNION ALL
  SELECT 'gender', gender FROM c UNION ALL
  SELECT 'insurance_provider', insurance_provider FROM c UNION ALL
  SELECT 'residence_type', residence_type FROM c UNION ALL
  SELECT 'service_category', category FROM c)
WHERE member IS NOT NULL ORDER BY dimension, member"""

GENDER_REGION_GRID_SQL = f"""WITH {CUBE_SQL}
SELECT g.gender, r.region,
       (SELECT count(*) FROM c WHERE c.gender = g.gender AND c.region = r.region) AS encounters
FROM (SELECT DISTINCT gender FROM c WHERE gender IS NOT NULL) g,
     (SELECT DISTINCT region FROM c WHERE region IS NOT NULL) r"""

READMISSIONS_SQL = f"""WITH {BILLED_FACT_SQL},
stay AS (SELECT patient_id, date + to_days(CAST(stay_duration_days AS INTEGER)) AS left_at FROM f
         WHERE stay_duration_days > 0 AND patient_id IN
               (SELECT patient_id FROM patients WHERE name IS DISTINCT FROM '{WALK_IN}')),
v AS (SELECT wing, EXISTS (SELECT 1 FROM stay WHERE stay.patient_id = f.patient_id
                           AND left_at < f.date AND left_at >= f.date - INTERVAL 30 DAY) AS again
      FROM f)
SELECT wing, count(*) AS visits, count(*) FILTER (WHERE again) AS readmissions,
       100.0 * count(*) FILTER (WHERE again) / count(*) AS readmission_pct
FROM v GROUP BY wing"""
