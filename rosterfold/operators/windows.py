"""Skew-resistant ranking and window functions that avoid sending a large group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterfold.runtime import limits
from rosterfold.runtime.scratch import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Running totals and lag/lead values over ordered groups of any size.

    If every group fits in one task, these are plain window functions. Otherwise the rows are
    range-partitioned into slices, the window runs within each slice, and its result is combined
    with one carry-over value per slice, aggregated from the group's other slices.
    """

    _rows: DataFrame
    _group: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group `df`, reading it twice. `order_by` is ascending and must be unique per group."""
        oversized = (
            df.groupBy(*group_by)
            .count()
            .where(F.col("count") > limits.MAX_WINDOW_ROWS.of(df))
        )
        sliced = not group_by or not oversized.isEmpty()
        if sliced:
            range_partitioned = df.repartitionByRange(*group_by, *order_by)
            df = materialize(
                range_partitioned.withColumn("_slice", F.spark_partition_id())
            )
        return cls(df, tuple(group_by), tuple(order_by), sliced)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows used by subsequent operations."""
        return replace(self, _rows=self._rows.where(condition))

    def with_running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of `value` over the group up to and including each row."""
        return self._with(
            name,
            within=F.sum(value).over(
                self._window().rowsBetween(Window.unboundedPreceding, 0)
            ),
            carried=F.sum(F.sum(value)).over(_preceding_rows(self._slices())),
            combine=lambda within, carried: within + F.coalesce(carried, F.lit(0)),
        )

    def with_position(self, name: str) -> OrderedGroups:
        """Number the rows of each group from 1."""
        return self.with_running_total(name, F.lit(1))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` before each row."""
        last_in_slice = F.max_by(value, self._place_of(value))
        return self._with(
            name,
            within=F.last(value, ignorenulls=True).over(
                _preceding_rows(self._window())
            ),
            carried=F.last(last_in_slice, ignorenulls=True).over(
                _preceding_rows(self._slices())
            ),
            combine=F.coalesce,
        )

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the first non-null `value` after each row."""
        first_in_slice = F.min_by(value, self._place_of(value))
        return self._with(
            name,
            within=F.last(value, ignorenulls=True).over(
                _preceding_rows(self._window(F.desc))
            ),
            carried=F.last(first_in_slice, ignorenulls=True).over(
                _preceding_rows(self._slices(F.desc))
            ),
            combine=F.coalesce,
        )

    def _place_of(self, value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*self._order))

    def _partition(self) -> list[str]:
        return [*self._group, "_slice"] if self._sliced else list(self._group)

    def _window(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(*self._partition()).orderBy(
            *map(direction, self._order)
        )

    def _slices(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(*self._group).orderBy(direction("_slice"))

    def _with(
        self,
        name: str,
        within: Column,
        carried: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        df = self._rows.withColumn(name, within)
        if self._sliced:
            carry_over_df = self._rows.groupBy(*self._partition()).agg(
                carried.alias("_carried")
            )
            joined = df.join(carry_over_df, self._partition(), "left")
            combined = joined.withColumn(name, combine(F.col(name), F.col("_carried")))
            df = materialize(combined.drop("_carried"))
        return replace(self, _rows=df)
