"""Calendar and label expressions over zone-less timestamps.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Timestamps are TIMESTAMP_NTZ; ``to_date`` and ``trunc`` keep
them zone-less, unlike ``date_trunc``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def parse_timestamp(text: str | Column) -> Column:
    """'2023-01-05 14:00:00' text to a zone-less timestamp."""
    return F.to_timestamp_ntz(_c(text), F.lit(TIMESTAMP_FORMAT))


def year(ts: str | Column) -> Column:
    return F.year(_c(ts))


def quarter(ts: str | Column) -> Column:
    return F.quarter(_c(ts))


def month(ts: str | Column) -> Column:
    return F.month(_c(ts))


def calendar_date(ts: str | Column) -> Column:
    return F.to_date(_c(ts))


def month_name(ts: str | Column) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(_c(ts), "MMMM")


def day_name(ts: str | Column) -> Column:
    """Full English weekday name, such as 'Sunday'."""
    return F.date_format(_c(ts), "EEEE")


def month_text(ts: str | Column) -> Column:
    """'yyyy-MM' text of a timestamp, such as '2023-04'."""
    return F.date_format(_c(ts), "yyyy-MM")


def format_timestamp(ts: str | Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    return F.date_format(_c(ts), fmt)


def weekday_number(ts: str | Column) -> Column:
    """Weekday as text '0' (Sunday) to '6' (Saturday)."""
    return (F.dayofweek(_c(ts)) - 1).cast("string")


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a DATE."""
    return F.trunc(F.to_date(_c(ts)), "month")


def month_period(year_col: str | Column, month_name_col: str | Column) -> Column:
    """Label such as '2023-January'."""
    return F.concat(_c(year_col).cast("string"), F.lit("-"), _c(month_name_col))


def quarter_period(year_col: str | Column, quarter_col: str | Column) -> Column:
    """Label such as '2023-Q1'."""
    return F.concat(_c(year_col).cast("string"), F.lit("-Q"), _c(quarter_col).cast("string"))


def quarter_bounds(year_value: int, quarter_value: int) -> tuple[str, str]:
    """Half-open timestamp bounds of one calendar quarter, as literal text."""
    first_month = 3 * (quarter_value - 1) + 1
    low = f"{year_value:04d}-{first_month:02d}-01 00:00:00"
    if quarter_value == 4:
        high = f"{year_value + 1:04d}-01-01 00:00:00"
    else:
        high = f"{year_value:04d}-{first_month + 3:02d}-01 00:00:00"
    return low, high


def month_bounds(first_month: str, last_month: str) -> tuple[str, str]:
    """Half-open timestamp bounds covering months 'yyyy-MM' to 'yyyy-MM' inclusive."""
    y, m = (int(x) for x in last_month.split("-"))
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{first_month}-01 00:00:00", f"{y:04d}-{m:02d}-01 00:00:00"
