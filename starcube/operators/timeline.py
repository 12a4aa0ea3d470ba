"""Balances over time from signed changes.

A stock such as patients in beds or revenue booked so far is stated as
changes: +1 when a stay begins, -1 when it ends. Changes are summed per
period first, so a running total only ever sees one row per group and
period, bounded by the calendar and not by the facts behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "INTERVAL '1' DAY"
MONTH = "INTERVAL '1' MONTH"


def running_balances(changes: DataFrame, by: Sequence[str], at: str, step: str,
                     stocks: Sequence[str], flows: Sequence[str] = (),
                     until: Column | None = None) -> DataFrame:
    """One row per group and period from its first change on, gaps filled.

    ``at`` is the DATE a period begins and ``step`` its length (:data:`DAY` or
    :data:`MONTH`). ``stocks`` are signed changes and come out as balances after the period,
    ``flows`` belong to their own period and are 0 in filled ones. Nulls
    count as 0. The last balance of a group is carried to the period
    ``until``, if given.
    """
    amounts = [*stocks, *flows]
    zero = F.lit(0).cast("bigint")
    sums = changes.groupBy(*by, at).agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in amounts])
    order = Window.partitionBy(*by).orderBy(at)
    one = F.expr(step)
    held_to = F.coalesce(F.lead(at).over(order) - one, *([] if until is None else [until]), F.col(at))
    held = sums.select(*by, F.col(at).alias("_changed"), *flows,
                       *[F.sum(c).over(order).alias(c) for c in stocks],
                       F.greatest(held_to, F.col(at)).alias("_held_to"))
    filled = held.withColumn(at, F.explode(F.sequence("_changed", "_held_to", one)))
    changed_now = F.col(at) == F.col("_changed")
    return filled.select(*by, at, *stocks,
                         *[F.when(changed_now, F.col(c)).otherwise(zero).alias(c) for c in flows])
