"""Precomputed answers kept in the stored warehouse: a full cube and the dashboard's reports.

Both read the tables of a warehouse that was opened by its folder, reduce the
fact once to one row per combination of the members they need, and derive
everything else from those few rows. The results are warehouse tables too, so
a dashboard never reads single visits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions import calendar as cal
from starcube.operators.cube import Cube
from starcube.operators.measures import rows, total
from starcube.plans.warehouse import ENCOUNTER_DETAILS_VIEW, FACT_TABLE, MONTH, stored_star
from starcube.sources.warehouse import Warehouse

CUBE_TABLE = "encounter_cube"
DASHBOARD_TABLE = "dashboard_reports"
CUBE_DIMENSIONS = ("month", "wing", "payment_method", "specialty", "gender", "region")
CUBE_MEASURES = ("encounters", "revenue", "bills", "stay_days", "inpatients")


def level_name(dimensions: Sequence[str]) -> str:
    """'month+wing' for these dimensions in any order, 'total' for none."""
    unknown = set(dimensions) - set(CUBE_DIMENSIONS)
    if unknown:
        raise KeyError(f"not in the stored cube: {', '.join(sorted(unknown))}")
    return "+".join(d for d in CUBE_DIMENSIONS if d in dimensions) or "total"


def store_cube(wh: Warehouse) -> DataFrame:
    """Compute every combination of the cube's dimensions and store it in the warehouse.

    The table has a folder per level, so an answer reads only the level it needs.
    """
    measures = [rows("encounters"), total("total_bill_ksh", "revenue"),
                rows("bills", where=F.col("total_bill_ksh").isNotNull()),
                total("stay_duration_days", "stay_days"), rows("inpatients", where=F.col("is_inpatient") == 1)]
    cube = stored_star(wh).cube.with_columns(month=cal.month_text("date"))
    wh.write(CUBE_TABLE, cube.all_levels(CUBE_DIMENSIONS, measures, "level"), "level")
    return read_cube(wh)


def read_cube(wh: Warehouse) -> DataFrame:
    return wh.table(CUBE_TABLE).select("level", *CUBE_DIMENSIONS, *CUBE_MEASURES)


def cube_level(wh: Warehouse, dimensions: Sequence[str]) -> Cube:
    """The smallest stored level that has these dimensions, as a cube of its own.

    Slice, dice, pivot and roll it up like any cube; its measures are sums
    of the stored ones, such as ``total("revenue", "revenue")``.
    """
    level = read_cube(wh).filter(F.col("level") == level_name(dimensions))
    return Cube(fact=level.select(*dimensions, *CUBE_MEASURES))


def dashboard_labels() -> dict[str, Sequence[Column]]:
    """The standing reports and the text that labels their groups."""
    year, quarter, month = (F.col(c).cast("string") for c in ("year", "quarter", "month"))
    region, wing, payment, specialty = (F.col(c) for c in ("region", "wing", "payment_method", "specialty"))
    return {
        "overview": (),
        "daily": (F.col("visit_date").cast("string"),),
        "monthly": (cal.month_period("year", cal.month_name("visit_date")),),
        "quarterly": (cal.quarter_period("year", "quarter"),),
        "yearly": (year,),
        "region": (region,),
        "residence": (region, F.col("residence_type")),
        "wing": (wing,),
        "payment_method": (payment,),
        "wing_payment": (wing, payment),
        "wing_payment_specialty": (wing, payment, specialty),
        "specialty_quarter": (specialty, quarter),
        "region_gender": (region, F.col("gender")),
        "month_wing": (month, wing),
    }


def refresh_dashboard(wh: Warehouse) -> DataFrame:
    """Answer all standing reports of the dashboard in one pass and store them.

    Visits without a known patient or doctor are left out, as in the detail
    view. The fact is read once and reduced to a row per day and combination
    of members; each of these counts towards one group of every report.
    """
    keys = ["visit_date", "region", "residence_type", "gender", "wing", "payment_method", "specialty"]
    measures = [rows("encounters"), total("total_bill_ksh", "revenue"),
                rows("bills", where=F.col("total_bill_ksh").isNotNull())]
    known = stored_star(wh).cube.join_type("patients", "inner").join_type("doctors", "inner")
    cells = known.aggregate(keys, measures).withColumns(
        {"year": F.year("visit_date"), "quarter": F.quarter("visit_date"), "month": F.month("visit_date")})
    none = F.lit(None).cast("string")
    groups = F.array(*[
        F.struct(F.lit(report).alias("report"), *[
            (labels[i] if i < len(labels) else none).alias(f"label_{i + 1}") for i in range(3)])
        for report, labels in dashboard_labels().items()])
    sums = ("revenue", "encounters", "bills")
    # The overview exists even without a visit.
    empty = wh.spark.range(1).select(
        F.lit("overview").alias("report"), *[none.alias(f"label_{i}") for i in (1, 2, 3)],
        *[F.lit(0).cast("bigint").alias(c) for c in sums])
    answers = cells.select(F.explode(groups).alias("g"), *sums).select("g.*", *sums).unionByName(empty)
    reports = answers.groupBy("report", "label_1", "label_2", "label_3").agg(
        F.sum("revenue").alias("revenue"), F.sum("encounters").alias("encounters"),
        F.try_divide(F.sum("revenue"), F.sum("bills").cast("double")).alias("avg_bill"))
    wh.write(DASHBOARD_TABLE, reports)
    return wh.table(DASHBOARD_TABLE)


PROFILED = ("patients", "doctors", "services", FACT_TABLE, ENCOUNTER_DETAILS_VIEW)
PART_ROWS = 500_000  # rows whose values are counted together, in memory


def profile_warehouse(wh: Warehouse) -> DataFrame:
    """Rows, nulls, distinct values and the most frequent value's rows of every stored column.

    Covers the tables and the saved detail view. Each object is read once;
    its values are counted per column before anything is compared, so a value
    that fills a column weighs no more than any other. Rows are first dealt
    out by their key in parts of bounded size: a part's values are counted in
    memory, and neither a large file nor the visits of one patient, which the
    view's join brings together, may fill it.
    """
    reports = []
    for name in PROFILED:
        df = wh.table(name).drop(MONTH)
        size = wh.table(FACT_TABLE if name == ENCOUNTER_DETAILS_VIEW else name).count()
        df = df.repartition(size // PART_ROWS + 1, df.columns[0])  # the key comes first
        values = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])).alias("v"))
        counts = values.groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
        none = wh.spark.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name")).select(
            "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
        known = F.col("value").isNotNull()
        reports.append(counts.unionByName(none).groupBy(F.lit(name).alias("object_name"), "column_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_count"),
            F.count_if(known).alias("distinct_count"), F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0).cast("bigint")).alias("top_count")))
    return reduce(DataFrame.unionByName, reports)
