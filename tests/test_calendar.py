"""Calendar and label expressions."""

import datetime as dt

from starcube.functions import calendar as cal


def test_calendar_expressions(spark):
    df = spark.createDataFrame([("2023-01-01 23:30:00",)], "t STRING")
    ts = cal.parse_timestamp("t")
    row = df.select(
        cal.year(ts).alias("y"), cal.quarter(ts).alias("q"), cal.month(ts).alias("m"),
        cal.calendar_date(ts).alias("d"), cal.month_name(ts).alias("mn"),
        cal.day_name(ts).alias("dn"), cal.month_text(ts).alias("mt"),
        cal.weekday_number(ts).alias("wd"), cal.month_start(ts).alias("ms"),
        cal.format_timestamp(ts).alias("f"),
        cal.month_period(cal.year(ts), cal.month_name(ts)).alias("mp"),
        cal.quarter_period(cal.year(ts), cal.quarter(ts)).alias("qp"),
    ).first()
    assert (row["y"], row["q"], row["m"]) == (2023, 1, 1)
    assert row["d"] == dt.date(2023, 1, 1) and row["ms"] == dt.date(2023, 1, 1)
    assert (row["mn"], row["dn"], row["mt"], row["wd"]) == ("January", "Sunday", "2023-01", "0")
    assert row["f"] == "2023-01-01 23:30:00"
    assert (row["mp"], row["qp"]) == ("2023-January", "2023-Q1")


def test_period_bounds():
    assert cal.quarter_bounds(2023, 2) == ("2023-04-01 00:00:00", "2023-07-01 00:00:00")
    assert cal.quarter_bounds(2023, 4) == ("2023-10-01 00:00:00", "2024-01-01 00:00:00")
    assert cal.month_bounds("2024-01", "2024-12") == ("2024-01-01 00:00:00",
                                                      "2025-01-01 00:00:00")
