"""Pseudonyms keep formats, stay linked and never meet. All values are made up."""

import re

from pyspark.sql import functions as F

from starcube.llm.pseudonyms import pseudonymise


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def test_formats_and_links(spark):
    values = ["+1 (546) 555-9275", "546-555-0199", "5927243074273351", "4111 1111 1111 1111", "078-05-1120", "189.219.63.100",
              "1999-12-31", "31/12/1999", "28.02.2001", "the.65@mail7.example.com", "6d2ca8cc795e02fe1cd4d42fcf2aa51765e4f27c",
              "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "+4915112345678"]
    texts = [f"Ça: {v}, then {v}. End" for v in values] + [" ".join(values)]
    got = [r.text for r in pseudonymise(spark.createDataFrame([(t, 5) for t in texts], "text string, n_pseudonyms int"), "k").collect()]
    for value, text in zip(values, got):
        first, second = re.fullmatch(r"Ça: (.*), then (.*)\. End", text).groups()
        assert first == second != value and first in got[-1]
        if "@" not in value:
            shape = lambda v: re.sub(r"[0-9a-f]" if len(v) == 40 else r"\d", "0", v.lower())
            assert shape(first) == shape(value) or "." in value
    assert all(luhn(g[4:].split(",")[0]) == luhn(v) for v, g in zip(values[2:5], got[2:5]))
    assert all(int(x) < 256 for x in got[5][4:].split(",")[0].split("."))


def test_permutation_has_no_collisions(spark):
    days = spark.sql("SELECT cast(date_add(date'1900-01-01', cast(id AS int)) AS string) AS text FROM range(0, 73000, 7)")
    numbers = spark.sql("SELECT concat('078-05-', lpad(id, 4, '0')) AS text FROM range(10000)")
    for frame in (days, numbers):
        n, distinct, replaced = pseudonymise(frame, "k").agg(
            F.count("*"), F.countDistinct("text"), F.sum("n_pseudonyms")).first()
        assert n == distinct == replaced


def test_other_text_stays(spark):
    texts = [None, "", "Version 2.0, 3 of 12", "999.1.1.1", "2001-02-31", "12345", "a@b", "x" * 200_000, "1 " * 50_000]
    got = pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), "k").collect()
    assert [r.text for r in got] == texts
    assert pseudonymise(spark.createDataFrame([], "text string"), "k").count() == 0


def test_other_notations(spark):
    values = ["+44 20 7946 0958", "+49 30 901820", "+34 912 345 678", "06 12 34 56 78", "0044 20 7946 0958", "3782 822463 10005",
              "12/31/1999", "1/5/2020", "2/29/2000"]
    got = [r.text for r in pseudonymise(spark.createDataFrame([(f"a {v}, b",) for v in values], "text string"), "k").collect()]
    new = [g[2:-3] for g in got]
    assert all(a != b for a, b in zip(values, new)) and luhn(new[5]) == luhn(values[5])
    assert [re.sub(r"\d", "0", v) for v in new[:7]] == [re.sub(r"\d", "0", v) for v in values[:7]]
    days = spark.sql("SELECT date_format(d, 'MM/dd/yyyy') AS text FROM (SELECT date_add(date'1900-01-01', cast(id AS int)) AS d "
                     "FROM range(0, 72900, 3)) WHERE day(d) > 12")
    n, distinct, late = pseudonymise(days, "k").agg(F.count("*"), F.countDistinct("text"), F.min(F.substring("text", 4, 2))).first()
    assert n == distinct and late == "13"
