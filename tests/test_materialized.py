"""Reports over a materialised cube equal the same reports over the raw tables."""

import tempfile
from collections import Counter

import pytest

from starcube.operators.cube import Hierarchy
from starcube.operators.measures import rows, total
from starcube.plans import pivots, reports, rollups, slices, workbook
from starcube.plans.hospital import OPERATIONS, TIME, open_star
from starcube.plans.warehouse import materialize_cube

REPORTS = [rollups.drill_specialty, rollups.revenue_by_region, rollups.time_rollup_levels,
           rollups.drill_encounters, slices.dice_rows, slices.slice_gender, slices.dice_kpis,
           pivots.pivot_region_gender, reports.top_patients, reports.specialty_performance,
           reports.maternity_by_insurer, reports.overview, reports.dimension_members,
           workbook.wing_category_revenue, workbook.specialty_matrix]


@pytest.fixture(scope="module")
def stars(spark, data_root):
    raw = open_star(spark, f"{data_root}/odd")
    stored = materialize_cube(spark, raw, tempfile.mkdtemp(prefix="starcube-cube-") + "/cube")
    return raw, raw.with_fact(stored)


def rows_of(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                   for r in df.collect())


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_same_result_on_stored_cube(spark, stars, report):
    raw, stored = stars
    assert stored.cube.dimensions and all(d.stored for d in stored.cube.dimensions)
    expected = report(spark, raw)
    got = report(spark, stored)
    assert got.columns == expected.columns
    assert rows_of(got) == rows_of(expected)


def test_stored_cube_needs_no_join(spark, stars):
    _, stored = stars
    df = rollups.revenue_by_region(spark, stored)
    assert "Join" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_hierarchy_roll_up_and_drill_down(spark, stars):
    raw, _ = stars
    cube = raw.cube
    measures = [total("total_bill_ksh", "revenue"), rows("encounters")]
    years = cube.roll_up(TIME, "year", measures)
    months = cube.roll_up(TIME, 2, measures)
    assert years.columns == ["year", "revenue", "encounters"]
    assert months.columns == ["year", "quarter", "month", "revenue", "encounters"]
    assert sum(r["revenue"] for r in years.collect()) == sum(r["revenue"] for r in months.collect())
    under = cube.drill_down(OPERATIONS, "payment_method", measures, path={"wing": "Maternity"})
    assert {r["wing"] for r in under.collect()} == {"Maternity"}
    assert Hierarchy("x", ("a", "b")).keys("b") == ["a", "b"]
