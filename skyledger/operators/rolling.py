"""Rolling statistics for any table with one row per entity and date.

All requested statistics share one shuffle by entity, one sort and two passes, and Spark prunes those that a query does
not use. Summed columns must not contain nulls; a null propagates as NaN.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)


class RollingWindow(NamedTuple):
    """A trailing window over the last ``size`` rows or days of a column."""

    column: str
    size: int

    @property
    def sum_name(self) -> str:
        return f"_sum_{self.column}_{self.size}"


@dataclass(frozen=True)
class RollingMetrics:
    """Moving ``averages`` and ``totals`` for a table, keyed by output column name. Partial windows are included."""

    entity: str
    date: str
    averages: Mapping[str, RollingWindow]
    totals: Mapping[str, RollingWindow]

    def over_rows(
        self,
        df: DataFrame,
        baseline: RollingWindow,
        streak_of: Column,
        carried: Column | None = None,
    ) -> DataFrame:
        """Add the statistics over row-based window frames, which span more days when dates are missing.

        ``baseline_size``, ``baseline_mean`` and ``baseline_stddev`` describe the ``baseline`` frame ending on the
        preceding row. ``streak`` counts the consecutive rows satisfying ``streak_of``, up to and including the current
        row. A non-null ``carried`` overrides that row's streak, and later rows continue counting from it.
        """
        entity_window = Window.partitionBy(self.entity).orderBy(self.date)

        def trailing_window(size: int) -> WindowSpec:
            return entity_window.rowsBetween(1 - size, 0)

        row_number = col("_position")
        first_pass = {
            "_position": F.row_number().over(entity_window),
            "_stddev": stddev_samp(baseline.column).over(
                trailing_window(baseline.size)
            ),
        }
        reset_position = when(~streak_of, row_number)
        if carried is not None:
            reset_position = coalesce(row_number - carried, reset_position)
        # Spark re-aggregates a sliding frame for every row, so reuse the previous row's aggregates for the baseline.
        second_pass = {
            "_baseline_sum": lag(baseline.sum_name).over(entity_window),
            "baseline_stddev": lag("_stddev").over(entity_window),
            "_last_break": _running_max(reset_position, entity_window),
        }
        baseline_size = least(row_number - 1, lit(baseline.size))
        windowed = (
            self._with_sums(df, trailing_window, baseline)
            .withColumns(first_pass)
            .withColumns(second_pass)
        )
        return windowed.select(
            *df.columns,
            *self._statistics(lambda size: least(row_number, lit(size))),
            baseline_size.cast("long").alias("baseline_size"),
            try_divide("_baseline_sum", baseline_size).alias("baseline_mean"),
            "baseline_stddev",
            (row_number - zeroifnull("_last_break")).cast("long").alias("streak"),
        )

    def over_days(self, df: DataFrame, streak_of: Column) -> DataFrame:
        """Add the statistics over calendar-day window frames, with each frame's row count as ``present_<size>``.

        ``streak`` counts the consecutive days satisfying ``streak_of``, up to and including the current day. A missing
        date resets it.
        """
        day = col("_day")
        entity_window = Window.partitionBy(self.entity).orderBy("_day")

        def trailing_window(size: int) -> WindowSpec:
            return entity_window.rangeBetween(1 - size, 0)

        row_counts = {
            f"present_{frame.size}": count("*").over(trailing_window(frame.size))
            for frame in self._frames()
        }
        follows_gap = ~lag(day).over(entity_window).eqNullSafe(day - 1)
        reset_day = when(~streak_of, day).when(follows_gap, day - 1)
        windowed = self._with_sums(
            df.withColumn("_day", unix_date(self.date)), trailing_window
        )
        return windowed.withColumns(row_counts | {"_breaks_at": reset_day}).select(
            *df.columns,
            *self._statistics(lambda size: col(f"present_{size}")),
            *row_counts,
            (day - _running_max(col("_breaks_at"), entity_window))
            .cast("long")
            .alias("streak"),
        )

    def _frames(self, *extra_frames: RollingWindow) -> Iterable[RollingWindow]:
        return sorted({*self.averages.values(), *self.totals.values(), *extra_frames})

    def _with_sums(
        self,
        df: DataFrame,
        trailing_window: Callable[[int], WindowSpec],
        *extra_frames: RollingWindow,
    ) -> DataFrame:
        frames = self._frames(*extra_frames)
        # Non-nullable columns let Spark skip a null check for every row of every frame.
        filled = df.withColumns(
            {frame.column: coalesce(frame.column, lit(math.nan)) for frame in frames}
        )
        return filled.withColumns(
            {
                frame.sum_name: F.sum(frame.column).over(trailing_window(frame.size))
                for frame in frames
            }
        )

    def _statistics(self, frame_row_count: Callable[[int], Column]) -> Iterable[Column]:
        for name, frame in self.averages.items():
            yield (col(frame.sum_name) / frame_row_count(frame.size)).alias(name)
        for name, frame in self.totals.items():
            yield col(frame.sum_name).alias(name)


def _running_max(column: Column, window: WindowSpec) -> Column:
    return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
