"""Collapse a versioned feed to the current version of each key.

A feed that re-exports a record whenever it changes holds several versions
per key, plus exact re-sends. The current state of a key is its version with
the latest ordering value. ``row_number() = 1`` over a window keyed on the
record key is the plan Spark handles best here: the shuffle is hash
partitioned on the key (a visit has at most a handful of versions, so no
partition is hot), and columns a query does not use are pruned through the
window down to the Parquet scan.

The rows are dealt out by key before the window is stated. Left to itself,
Spark would also sort each input split to drop older versions ahead of the
shuffle, which takes memory for a whole split and finds next to none: the
versions of a key come from different exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: Sequence[str] | str,
                    order_by: Sequence[str] | str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value.

    Rows that tie on (key, order) must be identical copies, so which copy is
    kept does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order_by] if isinstance(order_by, str) else list(order_by)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in orders])
    return (df.repartition(*keys)
              .withColumn("_version_rank", F.row_number().over(window))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_state(df: DataFrame, key: str, order_by: str, status_col: str,
                  keep_status: str | Column | None = None,
                  drop: Sequence[str] = ()) -> DataFrame:
    """Latest version per key, optionally kept only when in one status.

    The status test runs after the latest version is chosen: a key whose
    latest version is in another status disappears, even if older versions
    were in the wanted one.
    """
    current = latest_versions(df, key, order_by)
    if keep_status is not None:
        current = current.filter(F.col(status_col) == keep_status)
    return current.drop(*drop) if drop else current
