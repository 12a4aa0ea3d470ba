"""Compare a Spark result with a DuckDB reference result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("patients", "doctors", "services", "encounters", "charge_lines", "service_log")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (int, str, bool, dt.date)):
        return value
    if hasattr(value, "__int__") and not isinstance(value, float):
        return int(value)
    return value


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, ordered: bool = False) -> None:
    """Columns must match by name and order; rows as a multiset (or in order)."""
    got_cols, got = rows_of_spark(spark_df)
    exp_cols, exp = rows_of_duckdb(con, sql)
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    got_n = [tuple(_norm(v, digits) for v in r) for r in got]
    exp_n = [tuple(_norm(v, digits) for v in r) for r in exp]
    if ordered:
        assert got_n == exp_n, _diff(got_n, exp_n)
    else:
        assert Counter(got_n) == Counter(exp_n), _diff(got_n, exp_n)


def _diff(got, exp) -> str:
    g, e = Counter(got), Counter(exp)
    only_g = list((g - e).elements())[:5]
    only_e = list((e - g).elements())[:5]
    return f"{len(got)} vs {len(exp)} rows; only in Spark: {only_g}; only in reference: {only_e}"
