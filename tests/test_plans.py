"""Physical plans: no Python in the hot path, no unused joins, pushed filters, pre-aggregation."""

import contextlib
import inspect
import io

import pytest

from starcube.plans import billing, pivots, reports, rollups, slices, workbook


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _report_functions():
    for module in (rollups, slices, pivots, reports, workbook, billing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source"]:
                yield pytest.param(fn, id=name)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("fn", list(_report_functions()))
def test_no_python_evaluation(spark, small, fn):
    text = plan_text(fn(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_fact_only_report_joins_nothing(spark, small):
    for fn in (rollups.revenue_daily, rollups.drill_wing, reports.inpatient_split):
        assert "Join" not in plan_text(fn(spark, small))


def test_dimension_filter_reaches_the_scan(spark, small):
    text = plan_text(slices.dice_maternity(spark, small))
    assert "EqualTo(region,Nairobi)" in text


def test_fact_is_pre_aggregated_before_the_patient_join(spark, small):
    text = plan_text(rollups.revenue_by_region(spark, small))
    join_at = text.index("Join")
    # A partial aggregate by foreign key sits under the join.
    assert "HashAggregate" in text[join_at:]


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(rollups.revenue_daily(spark, small))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "wing" not in schema and "payment_method" not in schema
