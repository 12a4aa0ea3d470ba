"""Slice and dice predicates over cube columns.

A filter names the cube columns it tests, so a cube can tell which
dimensions a query needs to join and whether the test can run on the fact
before any join. Each filter turns into an ordinary Column predicate that
Catalyst pushes down as far as it can.

Selections follow one rule set: ``None`` means no filter, an empty list
keeps nothing, and ``None`` inside a list matches null members. A range
never matches a null value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


class Filter:
    """A predicate over named cube columns."""

    columns: tuple[str, ...] = ()

    def predicate(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class Equals(Filter):
    """Slice: one column fixed to one member, compared exactly as stored."""

    column: str
    value: Any

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicate(self) -> Column:
        if self.value is None:
            return F.col(self.column).isNull()
        return F.col(self.column) == F.lit(self.value)


@dataclass(frozen=True)
class Members(Filter):
    """Keep rows whose column is one of the listed members."""

    column: str
    values: tuple

    def __init__(self, column: str, values: Sequence[Any]):
        object.__setattr__(self, "column", column)
        object.__setattr__(self, "values", tuple(values))

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicate(self) -> Column:
        present = [v for v in self.values if v is not None]
        wants_null = len(present) != len(self.values)
        if not self.values:
            return F.lit(False)
        test = F.col(self.column).isin(present) if present else F.lit(False)
        if wants_null:
            test = test | F.col(self.column).isNull()
        # A null member outside the list is simply not kept.
        return F.coalesce(test, F.lit(False))


@dataclass(frozen=True)
class Between(Filter):
    """Inclusive range, one- or two-sided; a null value never matches."""

    column: str
    low: Any = None
    high: Any = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicate(self) -> Column:
        test = F.col(self.column).isNotNull()
        if self.low is not None:
            test = test & (F.col(self.column) >= _value(self.low))
        if self.high is not None:
            test = test & (F.col(self.column) <= _value(self.high))
        return test


@dataclass(frozen=True)
class HalfOpen(Filter):
    """``low <= column < high``; used for calendar periods on a timestamp."""

    column: str
    low: Any
    high: Any

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def predicate(self) -> Column:
        return (F.col(self.column) >= _value(self.low)) & (F.col(self.column) < _value(self.high))


@dataclass(frozen=True)
class Pairs(Filter):
    """Cross-filter: keep rows whose tuple of columns is one of the listed tuples.

    Tuples are compared as tuples, so (Female, Kiambu) and (Male, Nairobi)
    do not admit (Female, Nairobi). ``None`` in a tuple matches null.
    """

    cols: tuple[str, ...]
    tuples: tuple

    def __init__(self, cols: Sequence[str], tuples: Sequence[Sequence[Any]]):
        object.__setattr__(self, "cols", tuple(cols))
        object.__setattr__(self, "tuples", tuple(tuple(t) for t in tuples))

    @property
    def columns(self) -> tuple[str, ...]:
        return self.cols

    def predicate(self) -> Column:
        if not self.tuples:
            return F.lit(False)
        test = None
        for values in self.tuples:
            match = None
            for name, value in zip(self.cols, values, strict=True):
                part = F.col(name).isNull() if value is None else F.coalesce(
                    F.col(name) == F.lit(value), F.lit(False))
                match = part if match is None else match & part
            test = match if test is None else test | match
        return test


@dataclass(frozen=True)
class Expr(Filter):
    """Any predicate Column, with the cube columns it reads named explicitly."""

    expression: Column
    cols: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.cols

    def predicate(self) -> Column:
        return self.expression


def _value(value: Any) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def timestamp_ntz(text: str) -> Column:
    """A zone-less timestamp literal from 'yyyy-MM-dd HH:mm:ss' text."""
    return F.lit(text).cast("timestamp_ntz")


def optional(filter_cls, column: str, value: Any) -> list[Filter]:
    """A filter only when a selection was made (``None`` means all rows)."""
    return [] if value is None else [filter_cls(column, value)]


def dice(**selections: Any) -> list[Filter]:
    """Membership filters from keyword selections; ``None`` selections are skipped."""
    return [Members(column, values) for column, values in selections.items()
            if values is not None]
