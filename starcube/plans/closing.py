"""Reports along two time axes: when a visit took place, and what was known when.

Bills arrive late, are corrected and sometimes voided, so a month looks
different at every later month end. Instead of rebuilding the state at each
month end, every version of a visit is turned into the period it was valid
for, and that period into two signed changes: its amount is added when the
version arrives and taken back when the next one does. The changes are summed
per month, and running totals over these few rows give every month end at
once. The feed is shuffled once, by visit, however many month ends there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.functions import calendar as cal
from starcube.operators.timeline import DAY, MONTH, running_balances
from starcube.plans.hospital import BILLED_FACT_SQL, HospitalStar, open_star, open_tables


def billed_changes(encounters: DataFrame) -> DataFrame:
    """Signed changes of billed visits and revenue per visit month and month of recording.

    A visit month has a row for itself even without a change, and nothing
    counts before the visit month begins. Copies of a version cancel out.
    """
    order = Window.partitionBy("encounter_id").orderBy("recorded_at")
    versions = encounters.select(
        "encounter_id", "status", "total_bill_ksh", "recorded_at",
        cal.month_start("date").alias("visit_month"),
        F.lead("recorded_at").over(order).alias("replaced_at"))
    billed = F.col("status") == "billed"
    # The calendar bounds these groups, so everything after them is small.
    spans = versions.groupBy(
        "visit_month", cal.month_start("recorded_at").alias("valid_from"),
        cal.month_start("replaced_at").alias("valid_to")).agg(
        F.count_if(billed).alias("encounters"),
        F.coalesce(F.sum(F.when(billed, F.col("total_bill_ksh"))), F.lit(0).cast("bigint")).alias("revenue"))

    def change(month: str, sign: int):
        return F.struct(F.greatest("visit_month", month).alias("as_of"),
                        (sign * F.col("encounters")).alias("encounters"),
                        (sign * F.col("revenue")).alias("revenue"))

    return (spans.select("visit_month", F.explode(F.array(
        change("visit_month", 0), change("valid_from", 1),
        F.when(F.col("valid_to").isNotNull(), change("valid_to", -1)))).alias("c"))
        .filter(F.col("c").isNotNull()).select("visit_month", "c.*"))


def revenue_development(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Each visit month's billed visits and revenue as known at every month end since.

    ``complete_pct`` compares with the newest month end: how complete the
    month was when it was reported.
    """
    encounters = open_tables(spark, source).encounters
    newest = encounters.agg(cal.month_start(F.max("recorded_at"))).scalar()
    known = running_balances(billed_changes(encounters), ["visit_month"], "as_of", MONTH,
                             ["encounters", "revenue"], until=newest).filter(F.col("as_of") <= newest)
    final = F.max_by("revenue", "as_of").over(Window.partitionBy("visit_month"))
    return known.withColumn("_final", final).select(
        cal.month_text("visit_month").alias("visit_month"), cal.month_text("as_of").alias("as_of_month"),
        "encounters", "revenue",
        F.try_divide(100.0 * F.col("revenue"), F.col("_final")).alias("complete_pct"))


def revenue_projection(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Each visit month's revenue so far, and what it will be if it grows as earlier months did.

    Growth from one month end to the next is taken over all months old
    enough to show it. The newest month of recordings is not over yet and
    does not count.
    """
    encounters = open_tables(spark, source).encounters
    last = encounters.agg(F.add_months(cal.month_start(F.max("recorded_at")), -1)).scalar()
    known = running_balances(billed_changes(encounters), ["visit_month"], "as_of", MONTH,
                             ["revenue"], until=last).filter(F.col("as_of") <= last)
    aged = known.select(
        "visit_month", "as_of", "revenue", F.months_between("as_of", "visit_month").cast("int").alias("age"),
        F.lead("revenue").over(Window.partitionBy("visit_month").orderBy("as_of")).alias("_next"))
    growth = aged.filter(F.col("_next").isNotNull()).groupBy("age").agg(
        F.coalesce(F.try_divide(F.sum("_next").cast("double"), F.sum("revenue")), F.lit(1.0)).alias("growth"))
    # A few rows, one per age in months.
    still = growth.select("age", F.product("growth").over(Window.orderBy(F.desc("age"))).alias("_still"))
    return aged.filter(F.col("as_of") == last).join(still, "age", "left").select(
        cal.month_text("visit_month").alias("visit_month"), "revenue",
        (F.col("revenue") * F.coalesce("_still", F.lit(1.0))).alias("projected_revenue"))


def month_end_accrual(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Value of services delivered per month, and of those not yet billed at its end.

    The log of delivered services and the versions of the visits are laid on
    one time line per visit. Where the visit's state or its delivered value
    changes, so does the amount to accrue; only these changes are summed.
    """
    tables = open_tables(spark, source)
    log, catalog = tables.service_log, tables.services.select("service_id", "unit_cost_ksh")
    delivered = log.join(catalog, "service_id", "left").select(
        "encounter_id", F.col("performed_at").alias("at"), "log_id",
        F.coalesce("unit_cost_ksh", F.lit(0).cast("bigint")).alias("value"), F.lit(None).cast("string").alias("status"))
    versions = tables.encounters.select(
        "encounter_id", F.col("recorded_at").alias("at"), F.lit(None).cast("bigint").alias("log_id"),
        F.lit(0).cast("bigint").alias("value"), "status")
    # One shuffle by visit serves the removal of copies, the monthly sums and the time line.
    events = (delivered.unionByName(versions).repartition("encounter_id")
                       .dropDuplicates(["encounter_id", "log_id", "at"]))
    monthly = events.groupBy("encounter_id", cal.month_start("at").alias("month")).agg(
        F.max_by("status", F.when(F.col("status").isNotNull(), F.col("at"))).alias("status"),
        F.sum("value").alias("value"), F.count("log_id").alias("entries"))
    visit = Window.partitionBy("encounter_id")
    so_far = visit.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.coalesce(F.last("status", ignorenulls=True).over(so_far), F.lit("open"))
    unbilled = (state == "open") & (F.count("status").over(visit) > 0)
    zero = F.lit(0).cast("bigint")
    standing = monthly.select(
        "encounter_id", "month", "value",
        F.when(unbilled, F.sum("value").over(so_far)).otherwise(zero).alias("_ksh"),
        F.when(unbilled & (F.sum("entries").over(so_far) > 0), 1).otherwise(0).cast("bigint").alias("_visits"))
    order = visit.orderBy("month")
    changes = standing.select(
        "month", F.col("value").alias("delivered_ksh"),
        (F.col("_ksh") - F.lag("_ksh", 1, 0).over(order)).alias("unbilled_ksh"),
        (F.col("_visits") - F.lag("_visits", 1, 0).over(order)).alias("unbilled_visits"))
    months = running_balances(changes, [], "month", MONTH, ["unbilled_ksh", "unbilled_visits"], ["delivered_ksh"])
    first, last = (log.agg(cal.month_start(f("performed_at"))).scalar() for f in (F.min, F.max))
    return months.filter(F.col("month").between(first, last)).select(
        cal.month_text("month").alias("month"), "delivered_ksh", "unbilled_ksh", "unbilled_visits")


def ward_census(spark: SparkSession, source: str | HospitalStar) -> DataFrame:
    """Patients admitted, discharged and staying overnight per day and wing.

    A stay adds one patient on its first day and takes one away when it
    ends; no stay is expanded into its nights.
    """
    stays = open_star(spark, source).fact.filter(F.col("stay_duration_days") > 0)
    admitted, one, none = F.to_date("date"), F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    discharged = F.date_add(admitted, F.col("stay_duration_days").cast("int"))
    moves = stays.select("wing", F.explode(F.array(
        F.struct(admitted.alias("census_date"), one.alias("admissions"), none.alias("discharges")),
        F.struct(discharged.alias("census_date"), none.alias("admissions"), one.alias("discharges")))).alias("m"))
    daily = moves.select("wing", "m.*").withColumn("inpatients", F.col("admissions") - F.col("discharges"))
    days = running_balances(daily, ["wing"], "census_date", DAY, ["inpatients"], ["admissions", "discharges"])
    return days.filter("admissions + discharges + inpatients > 0").select(
        "census_date", "wing", "admissions", "discharges", "inpatients")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): each month end and each night from scratch.
# ----------------------------------------------------------------------------
REVENUE_DEVELOPMENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
a AS (SELECT unnest(generate_series(date_trunc('month', min(least(date, recorded_at))),
        date_trunc('month', max(recorded_at)), INTERVAL 1 MONTH)) AS as_of FROM e),
v AS (SELECT DISTINCT date_trunc('month', date) AS visit_month FROM e),
s AS (SELECT a.as_of, e.encounter_id, arg_max(e, e.recorded_at) AS r
      FROM a JOIN e ON e.recorded_at < a.as_of + INTERVAL 1 MONTH GROUP BY 1, 2),
t AS (SELECT v.visit_month, a.as_of, count(s.r) AS encounters, coalesce(sum(s.r.total_bill_ksh), 0) AS revenue
      FROM v JOIN a ON a.as_of >= v.visit_month
      LEFT JOIN s ON s.as_of = a.as_of AND s.r.status = 'billed' AND date_trunc('month', s.r.date) = v.visit_month
      GROUP BY 1, 2)
SELECT strftime(visit_month, '%Y-%m') AS visit_month, strftime(as_of, '%Y-%m') AS as_of_month, encounters, revenue,
  100.0 * revenue / nullif((SELECT l.revenue FROM t l WHERE l.visit_month = t.visit_month
                            ORDER BY l.as_of DESC LIMIT 1), 0) AS complete_pct
FROM t"""

REVENUE_PROJECTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
l AS (SELECT date_trunc('month', max(recorded_at)) - INTERVAL 1 MONTH AS last FROM e),
g AS (SELECT m, k, m + to_months(CAST(k AS INTEGER)) AS as_of FROM (SELECT DISTINCT date_trunc('month', date) AS m FROM e), range(600) t(k)
      WHERE m + to_months(CAST(k AS INTEGER)) <= (SELECT last FROM l)),
a AS (SELECT DISTINCT as_of FROM g),
s AS (SELECT a.as_of, arg_max(e, e.recorded_at) AS r FROM a JOIN e ON e.recorded_at < a.as_of + INTERVAL 1 MONTH
      GROUP BY a.as_of, e.encounter_id),
r AS (SELECT g.m, g.k, g.as_of, coalesce(sum(s.r.total_bill_ksh), 0) AS revenue FROM g
      LEFT JOIN s ON s.as_of = g.as_of AND s.r.status = 'billed' AND date_trunc('month', s.r.date) = g.m GROUP BY ALL),
w AS (SELECT a.k, coalesce(sum(b.revenue) / nullif(sum(a.revenue), 0), 1) AS growth
      FROM r a JOIN r b ON a.m = b.m AND b.k = a.k + 1 GROUP BY a.k)
SELECT strftime(m, '%Y-%m') AS visit_month, revenue,
       revenue * coalesce((SELECT product(growth) FROM w WHERE w.k >= r.k), 1) AS projected_revenue
FROM r WHERE as_of = (SELECT last FROM l)"""

MONTH_END_ACCRUAL_SQL = """
WITH l AS (SELECT d.*, coalesce(s.unit_cost_ksh, 0) AS value
           FROM (SELECT DISTINCT * FROM service_log) d LEFT JOIN services s ON d.service_id = s.service_id),
m AS (SELECT unnest(generate_series(date_trunc('month', min(performed_at)), date_trunc('month', max(performed_at)),
        INTERVAL 1 MONTH)) AS month FROM l),
s AS (SELECT m.month, e.encounter_id, arg_max(e.status, e.recorded_at) AS status
      FROM m JOIN encounters e ON e.recorded_at < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
u AS (SELECT m.month, sum(l.value) AS unbilled_ksh, count(DISTINCT l.encounter_id) AS unbilled_visits
      FROM m JOIN l ON l.performed_at < m.month + INTERVAL 1 MONTH
      LEFT JOIN s ON s.month = m.month AND s.encounter_id = l.encounter_id
      WHERE coalesce(s.status, 'open') = 'open' AND l.encounter_id IN (SELECT encounter_id FROM encounters)
      GROUP BY 1)
SELECT strftime(m.month, '%Y-%m') AS month,
  coalesce((SELECT sum(value) FROM l WHERE date_trunc('month', performed_at) = m.month), 0) AS delivered_ksh,
  coalesce(unbilled_ksh, 0) AS unbilled_ksh, coalesce(unbilled_visits, 0) AS unbilled_visits
FROM m LEFT JOIN u ON m.month = u.month"""

WARD_CENSUS_SQL = f"""WITH {BILLED_FACT_SQL},
s AS (SELECT wing, CAST(date AS DATE) AS d, CAST(stay_duration_days AS INTEGER) AS n FROM f WHERE stay_duration_days > 0),
x AS (SELECT wing, d AS census_date, 1 AS a, 0 AS b, 0 AS c FROM s
      UNION ALL SELECT wing, d + n, 0, 1, 0 FROM s
      UNION ALL SELECT wing, d + CAST(unnest(range(n)) AS INTEGER), 0, 0, 1 FROM s)
SELECT census_date, wing, sum(a) AS admissions, sum(b) AS discharges, sum(c) AS inpatients FROM x GROUP BY 1, 2"""
