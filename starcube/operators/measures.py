"""Named measures that aggregate in two phases.

A measure knows how to aggregate fact rows directly, and how to split into
partial aggregates that can be computed on the fact *before* it is joined to
its dimensions and combined after the join. The second form is what lets a
cube pre-aggregate the fact by foreign key, so the join and the final group
by see one row per (key, foreign key) instead of one per fact row. That also
takes the heat out of skewed keys: a patient holding a third of all visits
becomes a handful of partial rows.

Sums of integer money stay integer, so totals are exact. Means divide an
exact integer sum by a count, and are null when nothing is counted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A named aggregate over fact columns.

    kind is one of ``count`` (rows), ``sum``, ``mean``, ``count_distinct``;
    ``where`` restricts the rows the measure sees; ``zero_if_empty`` makes an
    empty sum or count 0 instead of null.
    """

    name: str
    kind: str
    column: str | None = None
    where: Column | None = field(default=None, compare=False)
    zero_if_empty: bool = True

    # --- one-phase form ---------------------------------------------------
    def direct(self, restrict: Column | None = None) -> Column:
        cond = _and(self.where, restrict)
        if self.kind == "count":
            value = F.count_if(cond) if cond is not None else F.count(F.lit(1))
            return value.alias(self.name)
        source = F.col(self.column)
        if cond is not None:
            source = F.when(cond, source)
        if self.kind == "sum":
            value = F.sum(source)
            if self.zero_if_empty:
                value = F.coalesce(value, F.lit(0).cast("bigint"))
        elif self.kind == "mean":
            value = F.try_divide(F.sum(source), F.count(source).cast("double"))
            value = value.cast("double")
        elif self.kind == "count_distinct":
            value = F.count_distinct(source)
        else:
            raise ValueError(f"unknown measure kind {self.kind}")
        return value.alias(self.name)

    # --- two-phase form ---------------------------------------------------
    @property
    def decomposable(self) -> bool:
        return self.kind in ("count", "sum", "mean")

    def partials(self) -> list[Column]:
        """Partial aggregates over fact rows, named ``_<name>_*``."""
        cond = self.where
        if self.kind == "count":
            value = F.count_if(cond) if cond is not None else F.count(F.lit(1))
            return [value.alias(f"_{self.name}_n")]
        source = F.col(self.column)
        if cond is not None:
            source = F.when(cond, source)
        if self.kind == "sum":
            return [F.sum(source).alias(f"_{self.name}_s")]
        if self.kind == "mean":
            return [F.sum(source).alias(f"_{self.name}_s"),
                    F.count(source).alias(f"_{self.name}_n")]
        raise ValueError(f"measure {self.name} cannot be split")

    def combine(self, restrict: Column | None = None) -> Column:
        """Final aggregate over partial rows, optionally restricted to some of them."""
        def part(suffix: str) -> Column:
            column = F.col(f"_{self.name}_{suffix}")
            return F.when(restrict, column) if restrict is not None else column

        if self.kind == "count":
            value = F.sum(part("n"))
            if self.zero_if_empty:
                value = F.coalesce(value, F.lit(0).cast("bigint"))
        elif self.kind == "sum":
            value = F.sum(part("s"))
            if self.zero_if_empty:
                value = F.coalesce(value, F.lit(0).cast("bigint"))
        elif self.kind == "mean":
            value = F.try_divide(F.sum(part("s")), F.sum(part("n")).cast("double"))
            value = value.cast("double")
        else:
            raise ValueError(f"measure {self.name} cannot be split")
        return value.alias(self.name)


@dataclass(frozen=True)
class WeightedMean:
    """Mean of a dimension attribute over fact rows (each row weighs one).

    After pre-aggregation every partial row stands for ``rows`` fact rows of
    one dimension member, so the mean is ``sum(attr * rows) / sum(rows)``
    over rows whose attribute is not null.
    """

    name: str
    column: str

    def direct(self, restrict: Column | None = None) -> Column:
        source = F.col(self.column)
        if restrict is not None:
            source = F.when(restrict, source)
        return F.try_divide(F.sum(source), F.count(source).cast("double")).cast(
            "double").alias(self.name)

    def combine(self, restrict: Column | None = None) -> Column:
        rows = F.col("_rows")
        attr = F.col(self.column)
        if restrict is not None:
            attr = F.when(restrict, attr)
        total = F.sum(attr * rows)
        weight = F.sum(F.when(attr.isNotNull(), rows))
        return F.try_divide(total, weight.cast("double")).cast("double").alias(self.name)


def rows(name: str = "encounters", where: Column | None = None) -> Measure:
    return Measure(name, "count", where=where)


def total(column: str, name: str, where: Column | None = None,
          zero_if_empty: bool = True) -> Measure:
    return Measure(name, "sum", column, where=where, zero_if_empty=zero_if_empty)


def mean(column: str, name: str, where: Column | None = None) -> Measure:
    return Measure(name, "mean", column, where=where)


def distinct(column: str, name: str) -> Measure:
    return Measure(name, "count_distinct", column)


def _and(a: Column | None, b: Column | None) -> Column | None:
    if a is None:
        return b
    if b is None:
        return a
    return a & b
