"""Every report against its reference SQL, run by DuckDB over the same tables.

The small scale and the odd tables (nulls, repeated rows, case and space
variants, orphan keys) are both checked.
"""

import importlib

import pytest

from compare import assert_same_rows, duckdb_over

MODULES = ("rollups", "slices", "pivots", "reports", "workbook", "billing", "closing", "visits", "releases",
           "warehouse")
SHARED = {"BILLED_FACT_SQL", "CUBE_SQL"}
# The full refresh rejects a fact with missing bills, which the odd tables have.
REJECTS_ODD = {"build_warehouse"}


def _cases():
    for module_name in MODULES:
        module = importlib.import_module(f"starcube.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr not in SHARED:
                name = attr[:-4].lower()
                if hasattr(module, name):
                    yield pytest.param(module, name, attr, id=name)


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return request.param, path, duckdb_over(path)


@pytest.mark.parametrize("module,name,sql_attr", CASES)
def test_matches_reference_sql(spark, folder, module, name, sql_attr):
    label, path, con = folder
    if label == "odd" and name in REJECTS_ODD:
        pytest.skip("rejected by validation; covered in test_warehouse")
    result = getattr(module, name)(spark, path)
    assert_same_rows(result, con, getattr(module, sql_attr))


def test_every_module_has_cases():
    names = {c.values[1] for c in CASES}
    assert len(names) >= 70
