"""A star-schema cube over lazy Spark DataFrames.

A :class:`Cube` is a fact DataFrame, the dimensions it references through
foreign keys, calendar or other columns derived from fact columns, and a
list of filters. Every operation returns an ordinary lazy DataFrame; nothing
runs until the caller's action.

How a query is planned:

* Only the dimensions that own a column the query mentions are joined, so an
  unused dimension never costs a join.
* Filters on fact columns run on the fact before anything else and reach the
  Parquet scan when they test stored columns.
* Aggregates are computed in two phases when their measures allow it: the
  fact is first grouped by the query's fact-side keys plus the foreign keys
  of the needed dimensions, then joined, then grouped by the requested keys.
  The join sees at most one row per (keys, foreign key) per group, which
  bounds it by the dimension size rather than the fact size and flattens hot
  keys (a placeholder patient that owns a large share of all visits becomes
  one partial row per map task).
* Dimension joins are left joins by default, so orphan facts fall into null
  groups and every level adds up to the grand total. Spark picks broadcast
  or sort-merge joins from table sizes, and adaptive execution revises the
  choice at run time and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.operators.filters import Equals, Expr, Filter
from starcube.operators.measures import Measure, WeightedMean


@dataclass(frozen=True)
class Dimension:
    """A dimension table joined many-to-one from the fact.

    ``key`` is the dimension's unique key, ``fact_key`` the referencing fact
    column, ``attributes`` the dimension columns exposed in the cube.
    ``stored`` marks a dimension whose attributes the fact already carries
    (a materialised cube), so it is never joined; ``match_column`` is an
    attribute that is never null in the dimension, so that a null in a
    stored cube means the key found no match.
    """

    name: str
    table: DataFrame = field(compare=False)
    key: str
    fact_key: str
    attributes: tuple[str, ...]
    how: str = "left"
    stored: bool = False
    match_column: str | None = None


@dataclass(frozen=True)
class Hierarchy:
    """An ordered drill path, coarse to fine, such as (year, quarter, month, visit_date).

    A level groups by its own key and every coarser key, because the paths
    are not containment trees ('Urban' occurs in every region).
    """

    name: str
    levels: tuple[str, ...]

    def keys(self, level: str | int) -> list[str]:
        """The grouping keys of a level, given by name or by depth (0 = coarsest)."""
        depth = self.levels.index(level) if isinstance(level, str) else level
        return list(self.levels[:depth + 1])


@dataclass(frozen=True)
class Cube:
    fact: DataFrame = field(compare=False)
    dimensions: tuple[Dimension, ...] = ()
    derived: Mapping[str, Column] = field(default_factory=dict, compare=False)
    filters: tuple[Filter, ...] = ()

    # ------------------------------------------------------------------
    # Construction
    # ------------------------------------------------------------------
    def where(self, *filters: Filter) -> Cube:
        """Slice or dice: a new cube with more filters (combined with AND)."""
        flat: list[Filter] = []
        for f in filters:
            if isinstance(f, (list, tuple)):
                flat.extend(f)
            elif f is not None:
                flat.append(f)
        for f in flat:
            for name in f.columns:
                self._owner(name)
        return replace(self, filters=self.filters + tuple(flat))

    def join_type(self, dimension: str, how: str) -> Cube:
        """A cube whose named dimension is joined with ``how`` (such as 'inner').

        On a stored dimension an inner join becomes a filter on its match column.
        """
        found = [d for d in self.dimensions if d.name == dimension]
        if not found:
            raise KeyError(dimension)
        if found[0].stored:
            if how != "inner":
                return self
            if found[0].match_column is None:
                raise ValueError(f"{dimension} is stored without a match column")
            column = found[0].match_column
            return self.where(Expr(F.col(column).isNotNull(), (column,)))
        dims = tuple(replace(d, how=how) if d.name == dimension else d
                     for d in self.dimensions)
        return replace(self, dimensions=dims)

    @property
    def columns(self) -> list[str]:
        names = list(self.fact.columns) + list(self.derived)
        for d in self.dimensions:
            if not d.stored:
                names.extend(d.attributes)
        return names

    # ------------------------------------------------------------------
    # Name resolution
    # ------------------------------------------------------------------
    def _owner(self, name: str) -> Dimension | None:
        """The dimension owning a column, or None for fact and derived columns."""
        if name in self.fact.columns or name in self.derived:
            return None
        for d in self.dimensions:
            if name in d.attributes:
                return d
        raise KeyError(f"no cube column named {name!r}")

    def _is_fact_side(self, name: str) -> bool:
        return self._owner(name) is None

    def is_fact_column(self, name: str) -> bool:
        """Whether a cube column is stored on or derived from the fact."""
        return self._is_fact_side(name)

    def dimension_of(self, name: str) -> Dimension:
        """The dimension that owns a column."""
        owner = self._owner(name)
        if owner is None:
            raise KeyError(f"{name!r} is a fact column")
        return owner

    def _dims_for(self, names: Sequence[str]) -> list[Dimension]:
        seen: list[Dimension] = []
        for name in names:
            owner = self._owner(name)
            if owner is not None and owner not in seen:
                seen.append(owner)
        # Inner joins change the row set, so they apply even when unused.
        for d in self.dimensions:
            if d.how == "inner" and not d.stored and d not in seen:
                seen.append(d)
        return seen

    def _fact_with(self, names: Sequence[str]) -> DataFrame:
        """The fact with the derived columns among ``names`` and fact filters applied."""
        df = self.fact
        wanted = list(dict.fromkeys(names))
        for f in self.filters:
            wanted.extend(c for c in f.columns if self._is_fact_side(c))
        for name in dict.fromkeys(wanted):
            if name in self.derived and name not in df.columns:
                df = df.withColumn(name, self.derived[name])
        for f in self._fact_filters():
            df = df.filter(f.predicate())
        return df

    def _fact_filters(self) -> list[Filter]:
        return [f for f in self.filters if all(self._is_fact_side(c) for c in f.columns)]

    def _dim_filters(self) -> list[Filter]:
        return [f for f in self.filters if not all(self._is_fact_side(c) for c in f.columns)]

    def _join(self, df: DataFrame, dims: Sequence[Dimension], needed: Sequence[str]) -> DataFrame:
        for d in dims:
            attrs = [a for a in d.attributes if a in needed]
            side = d.table.select(F.col(d.key).alias(d.fact_key), *attrs)
            df = df.join(side, on=d.fact_key, how=d.how)
        return df

    # ------------------------------------------------------------------
    # Row-level access
    # ------------------------------------------------------------------
    def rows(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Filtered cube rows with the requested columns (all by default)."""
        columns = list(columns) if columns is not None else self.columns
        filter_cols = [c for f in self.filters for c in f.columns]
        needed = list(dict.fromkeys(columns + filter_cols))
        dims = self._dims_for(needed)
        df = self._fact_with(needed)
        df = self._join(df, dims, needed)
        for f in self._dim_filters():
            df = df.filter(f.predicate())
        return df.select(*columns)

    def roll_up(self, hierarchy: Hierarchy, level: str | int,
                measures: Sequence[Measure | WeightedMean]) -> DataFrame:
        """Measures at one level of a hierarchy (its key and all coarser keys)."""
        return self.aggregate(hierarchy.keys(level), measures)

    def drill_down(self, hierarchy: Hierarchy, level: str | int,
                   measures: Sequence[Measure | WeightedMean],
                   path: Mapping[str, object] | None = None) -> DataFrame:
        """Measures at ``level``, optionally only under a chosen parent.

        ``path`` fixes coarser keys to members, such as ``{"wing": "Maternity"}``.
        """
        cube = self.where(*[Equals(k, v) for k, v in (path or {}).items()])
        return cube.aggregate(hierarchy.keys(level), measures)

    def members(self, column: str) -> DataFrame:
        """Distinct non-null members of a column present in the (filtered) cube."""
        return (self.aggregate([column], [], drop_null_keys=True)
                .select(column).orderBy(column))

    # ------------------------------------------------------------------
    # Aggregation
    # ------------------------------------------------------------------
    def partials(self, keys: Sequence[str],
                 measures: Sequence[Measure | WeightedMean]) -> DataFrame:
        """Phase one: partial aggregates at ``keys``, joined to the needed dimensions.

        The result has the requested keys, the partial columns of every
        measure and ``_rows``; any final aggregate over it (group by a
        prefix, grouping sets, conditional pivot cells) combines partials.
        """
        keys = list(keys)
        measure_cols = [m.column for m in measures if m.column is not None]
        dim_filter_cols = [c for f in self._dim_filters() for c in f.columns]
        needed = list(dict.fromkeys(keys + measure_cols + dim_filter_cols))
        dims = self._dims_for(needed)
        fact_keys = [k for k in dict.fromkeys(keys + dim_filter_cols) if self._is_fact_side(k)]
        fks = [d.fact_key for d in dims if d.fact_key not in fact_keys]
        split = [m for m in measures if isinstance(m, Measure)]
        for m in split:
            if not m.decomposable:
                raise ValueError(f"measure {m.name} cannot be pre-aggregated")
            if m.column is not None and not self._is_fact_side(m.column):
                raise ValueError(f"measure {m.name} must read a fact column")
        df = self._fact_with(needed)
        aggs = [p for m in split for p in m.partials()] + [F.count(F.lit(1)).alias("_rows")]
        part = df.groupBy(*(fact_keys + fks)).agg(*aggs)
        part = self._join(part, dims, needed)
        for f in self._dim_filters():
            part = part.filter(f.predicate())
        return part

    def aggregate(self, by: Sequence[str], measures: Sequence[Measure | WeightedMean],
                  drop_null_keys: bool = False) -> DataFrame:
        """Group the filtered cube by ``by`` and compute the measures.

        Null keys form their own group unless ``drop_null_keys``. With no
        keys the result is one row, also over an empty cube.
        """
        by = list(by)
        measures = list(measures)
        splittable = all(isinstance(m, WeightedMean) or m.decomposable for m in measures)
        needs_dims = bool(self._dims_for(by + [m.column for m in measures if m.column]
                                         + [c for f in self.filters for c in f.columns]))
        if not splittable or not needs_dims:
            if any(isinstance(m, WeightedMean) for m in measures) or not splittable:
                # Keep every fact column: measure conditions may read any of
                # them, and Catalyst prunes the ones left unused.
                wanted = by + [m.column for m in measures if m.column] + list(self.fact.columns)
                df = self.rows(list(dict.fromkeys(wanted)))
            else:
                df = self._fact_with(by + [m.column for m in measures if m.column])
            if drop_null_keys:
                df = df.dropna(subset=by) if by else df
            return df.groupBy(*by).agg(*[m.direct() for m in measures]) if measures \
                else df.select(*by).distinct()
        part = self.partials(by, measures)
        if drop_null_keys and by:
            part = part.dropna(subset=by)
        finals = [m.combine() for m in measures]
        if not finals:
            return part.select(*by).distinct()
        return part.groupBy(*by).agg(*finals)

    def aggregate_with_total(self, by: Sequence[str], measures: Sequence[Measure | WeightedMean],
                             flag: str = "is_total") -> DataFrame:
        """Groups plus one total row over every filtered row, told apart by ``flag``.

        The total row is there even when the cube is empty; its key columns
        are null. Both come from one pre-aggregated frame, so the fact is
        scanned and shuffled once.
        """
        by = list(by)
        part = self.partials(by, measures)
        finals = [m.combine() for m in measures]
        groups = part.groupBy(*by).agg(*finals).select(F.lit(False).alias(flag), *by,
                                                        *[m.name for m in measures])
        total = part.agg(*finals).select(F.lit(True).alias(flag),
                                         *[F.lit(None).cast(part.schema[k].dataType).alias(k)
                                           for k in by],
                                         *[m.name for m in measures])
        return groups.unionByName(total)

    def levels(self, keys: Sequence[str], measures: Sequence[Measure | WeightedMean],
               names: Sequence[str], level_col: str = "level") -> DataFrame:
        """Every level of a drill path in one result, tagged with its level name.

        ``keys`` run coarse to fine; ``names[j]`` labels the level grouped by
        the first ``len(keys) - j`` keys, and the last name labels the grand
        total, which is present even over an empty cube. Keys a level does
        not use are null; the level column tells them from null members.
        One pre-aggregation at the finest level feeds grouping sets over the
        coarser ones.
        """
        keys = list(keys)
        if len(names) != len(keys) + 1:
            raise ValueError("one level name per key prefix, plus the total")
        part = self.partials(keys, measures)
        finals = [m.combine() for m in measures]
        sets = [keys[:n] for n in range(len(keys), 0, -1)]
        grouped = part.groupingSets(sets, *keys).agg(*finals, F.grouping_id().alias("_gid"))
        label = F.lit(None).cast("string")
        for depth in range(len(keys), 0, -1):
            gid = (1 << (len(keys) - depth)) - 1
            label = F.when(F.col("_gid") == gid, F.lit(names[len(keys) - depth])).otherwise(label)
        grouped = grouped.select(label.alias(level_col), *keys, *[m.name for m in measures])
        total = part.agg(*finals).select(
            F.lit(names[-1]).alias(level_col),
            *[F.lit(None).cast(part.schema[k].dataType).alias(k) for k in keys],
            *[m.name for m in measures])
        return grouped.unionByName(total)

    def all_levels(self, keys: Sequence[str], measures: Sequence[Measure],
                   level_col: str = "level") -> DataFrame:
        """Every subset of ``keys`` in one result, for counts and sums.

        A level is named by its keys joined by '+', or 'total' without any;
        the total is present even over an empty cube. The fact is grouped
        once, by all keys. The members bound that result, and all other
        levels are added up from it.
        """
        finest = self.aggregate(keys, measures)
        sums = [F.coalesce(F.sum(m.name), F.lit(0).cast("bigint")).alias(m.name) for m in measures]
        used = [F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]
        levels = finest.cube(*keys).agg(F.concat_ws("+", *used).alias(level_col), *sums)
        names = [m.name for m in measures]
        total = finest.agg(*sums).select(
            F.lit("total").alias(level_col),
            *[F.lit(None).cast(finest.schema[k].dataType).alias(k) for k in keys], *names)
        return levels.filter(F.col(level_col) != "").select(level_col, *keys, *names).unionByName(total)

    def with_columns(self, **columns: Column) -> Cube:
        """A cube with more columns derived from fact columns."""
        return replace(self, derived={**self.derived, **columns})

    def pivot_cells(self, rows: Sequence[str], keys: Sequence[str],
                    cells: Sequence[tuple[str, Column]], measure: Measure,
                    fill=0, drop_null_rows: bool = True) -> DataFrame:
        """Cross-tab with one output column per (name, condition over ``keys``).

        The general form of :meth:`pivot`: a cell may test several key
        columns, as for (wing, status) pairs.
        """
        rows = list(rows)
        part = self.partials(rows + list(keys), [measure])
        if drop_null_rows and rows:
            part = part.dropna(subset=rows)
        out = []
        for name, match in cells:
            match = F.coalesce(match, F.lit(False))
            if measure.kind in ("count", "sum"):
                cell = F.sum(F.when(match, F.col(measure_partial(measure))))
                if fill is not None:
                    cell = F.coalesce(cell, F.lit(fill).cast("bigint"))
            else:
                cell = measure.combine(restrict=match)
                if fill is not None:
                    cell = F.coalesce(cell, F.lit(fill).cast("double"))
            out.append(cell.alias(name))
        return part.groupBy(*rows).agg(*out)

    def pivot(self, rows: Sequence[str], column: str, members: Sequence,
              measure: Measure, names: Sequence[str] | None = None,
              fill=0, drop_null_rows: bool = True) -> DataFrame:
        """Cross-tab: one output column per listed member of ``column``.

        Members are fixed by the caller, so the schema does not depend on the
        data and no extra job discovers them. Cells are conditional
        aggregates over one pre-aggregated frame (one shuffle). Values
        outside the member list fall in no column; empty cells take ``fill``
        (``None`` leaves them null).
        """
        names = list(names) if names is not None else [safe_name(m) for m in members]
        cells = [(name, F.col(column) == F.lit(member))
                 for member, name in zip(members, names, strict=True)]
        return self.pivot_cells(rows, [column], cells, measure, fill=fill,
                                drop_null_rows=drop_null_rows)


def measure_partial(measure: Measure) -> str:
    """Name of the single partial column of a count or sum measure."""
    return f"_{measure.name}_n" if measure.kind == "count" else f"_{measure.name}_s"


def safe_name(member) -> str:
    """Lower-case column name for a member: 'Personal Cash' -> 'personal_cash'."""
    text = str(member).strip().lower()
    out = []
    for ch in text:
        out.append(ch if ch.isalnum() else "_")
    name = "".join(out).strip("_")
    while "__" in name:
        name = name.replace("__", "_")
    return name or "blank"
