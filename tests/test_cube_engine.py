"""The generic cube on a small made-up retail star, against plain brute-force answers."""

from collections import defaultdict

import pytest

from starcube.operators.cube import Cube, Dimension, Hierarchy, safe_name
from starcube.operators.filters import Between, Equals, Members, Pairs
from starcube.operators.measures import WeightedMean, distinct, mean, rows, total

# Made-up sales: store 9 is unknown to the store table, one amount is null,
# one city is null and one city differs only by case.
SALES = [(1, 1, "a", 10), (2, 1, "a", 20), (3, 2, "b", None), (4, 3, "a", 5),
         (5, 9, "c", 7), (6, 4, "b", 1), (7, 2, "a", 3)]
STORES = [(1, "Lyon", "mall", 10), (2, "Lyon", "street", 20), (3, "lyon", "mall", None),
          (4, None, "street", 40)]


@pytest.fixture(scope="module")
def cube(spark):
    sales = spark.createDataFrame(SALES, "sale_id BIGINT, store_id BIGINT, product STRING, "
                                         "amount BIGINT")
    stores = spark.createDataFrame(STORES, "store_id BIGINT, city STRING, format STRING, "
                                           "size BIGINT")
    return Cube(fact=sales, dimensions=(
        Dimension("stores", stores, "store_id", "store_id", ("city", "format", "size")),))


def brute(filter_fn=lambda s, st: True):
    stores = {s[0]: s for s in STORES}
    out = []
    for sale in SALES:
        st = stores.get(sale[1], (None, None, None, None))
        if filter_fn(sale, st):
            out.append((sale, st))
    return out


def test_group_by_dimension_attribute_keeps_null_and_orphans(cube):
    got = {r["city"]: (r["revenue"], r["orders"]) for r in
           cube.aggregate(["city"], [total("amount", "revenue"), rows("orders")]).collect()}
    want = defaultdict(lambda: [0, 0])
    for sale, st in brute():
        want[st[1]][0] += sale[3] or 0
        want[st[1]][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_mean_and_weighted_dimension_mean(cube):
    row = cube.aggregate([], [mean("amount", "avg"), WeightedMean("avg_size", "size"),
                              distinct("product", "products")]).first()
    amounts = [s[3] for s in SALES if s[3] is not None]
    sizes = [st[3] for _, st in brute() if st[3] is not None]
    assert row["avg"] == pytest.approx(sum(amounts) / len(amounts))
    assert row["avg_size"] == pytest.approx(sum(sizes) / len(sizes))
    assert row["products"] == 3


def test_filters_and_selections(cube):
    assert cube.where(Members("city", [])).aggregate([], [rows("n")]).first()["n"] == 0
    assert cube.where(Members("city", [None])).aggregate([], [rows("n")]).first()["n"] == 2
    assert cube.where(Equals("city", "Lyon")).aggregate([], [rows("n")]).first()["n"] == 4
    assert cube.where(Between("size", 15, 40)).aggregate([], [rows("n")]).first()["n"] == 3
    pairs = cube.where(Pairs(("city", "format"), [("Lyon", "street"), (None, "street")]))
    assert pairs.aggregate([], [rows("n")]).first()["n"] == 3


def test_levels_with_total_and_pivot(cube):
    levels = cube.levels(["city", "format"], [total("amount", "revenue")],
                         ["format", "city", "total"]).collect()
    sums = defaultdict(int)
    for r in levels:
        sums[r["level"]] += r["revenue"]
    assert set(sums.values()) == {46}
    wide = cube.pivot(["product"], "format", ["mall", "street"], total("amount", "revenue"))
    rows_ = {r["product"]: (r["mall"], r["street"]) for r in wide.collect()}
    assert rows_ == {"a": (35, 3), "b": (0, 1), "c": (0, 0)}
    with_total = cube.aggregate_with_total(["format"], [rows("n")]).collect()
    assert [r["n"] for r in with_total if r["is_total"]] == [7]


def test_empty_cube_still_has_total(cube):
    empty = cube.where(Members("product", []))
    assert empty.levels(["city"], [rows("n")], ["city", "total"]).collect()[0]["n"] == 0
    totals = [r for r in empty.aggregate_with_total(["city"], [rows("n")]).collect()]
    assert len(totals) == 1 and totals[0]["is_total"]


def test_hierarchy_and_names(cube):
    geo = Hierarchy("geo", ("city", "format"))
    got = cube.drill_down(geo, "format", [rows("n")], path={"city": "Lyon"}).collect()
    assert sorted((r["format"], r["n"]) for r in got) == [("mall", 2), ("street", 2)]
    assert safe_name("Personal Cash") == "personal_cash"
    assert safe_name("Non-Binary") == "non_binary"


def test_unused_dimension_is_not_joined(cube):
    df = cube.aggregate(["product"], [rows("n")])
    assert "Join" not in df._jdf.queryExecution().optimizedPlan().toString()
