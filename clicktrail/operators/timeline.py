"""Skew-resistant running aggregates over each identity's timeline.

A plain window partitioned by device sends all rows of a hot key, such as a fallback device id or a
bot, to one task, and adaptive query execution cannot split it. This module divides each timeline
into short time slices instead:

1. Aggregate within each slice. Its first row is the summary row (`_envoy`) and holds its total.
2. Aggregate across each identity's summary rows to get the carry: the total of preceding slices.
3. Propagate the carry from each summary row to the other rows in its slice.

A window partition holds at most one slice of one identity, or one row per slice of the time range.
The input is read once, no joins are needed, and the result matches a plain window. The trade-off is
that every row goes through all three shuffles, although only the summary rows are regrouped. Each
shuffle is followed by a sort, so the partition count scales with input size.
"""

from collections.abc import Callable, Mapping, Sequence
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    first,
    greatest,
    least,
    row_number,
    when,
    zeroifnull,
)

from clicktrail.functions.dates import floor_to_multiple
from clicktrail.runtime import estimate_sort_partitions, repartition_by_key

SLICE_SECONDS_KEY = "spark.clicktrail.sliceSeconds"
DEFAULT_SLICE_SECONDS = 600

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class WindowFrame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    EARLIER_TIMES = auto()
    THROUGH_THIS_TIME = auto()
    EARLIER_ROWS = auto()
    THROUGH_THIS_ROW = auto()
    ALL_ROWS = auto()


class RunningAggregate(NamedTuple):
    """A window aggregate of `value`, with a function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    reach: WindowFrame


def running_max(value: Column, reach: WindowFrame) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value, reach)


def running_min(value: Column, reach: WindowFrame) -> RunningAggregate:
    return RunningAggregate(F.min, least, value, reach)


def running_sum(value: Column, reach: WindowFrame) -> RunningAggregate:
    """Return a running sum that yields 0 instead of null when there are no values to add."""
    return RunningAggregate(
        F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right), value, reach
    )


def with_time_slice(
    df: DataFrame, time_column: str, ticks_per_second: int = 1
) -> DataFrame:
    """Add `_slice`, the start of each row's time slice. Slice width does not affect results."""
    slice_seconds = int(
        df.sparkSession.conf.get(SLICE_SECONDS_KEY, str(DEFAULT_SLICE_SECONDS))
    )
    if slice_seconds < 1:
        raise ValueError(
            f"{SLICE_SECONDS_KEY} must be at least 1, not {slice_seconds}."
        )
    return df.withColumn(
        "_slice", floor_to_multiple(col(time_column), slice_seconds * ticks_per_second)
    )


def slice_summary_key(identity_columns: Sequence[str]) -> list[Column | str]:
    """Return a key partitioning summary rows by identity, and other rows by identity and slice."""
    return [*identity_columns, when(~col("_envoy"), col("_slice"))]


def slice_summary_window(identity_columns: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*slice_summary_key(identity_columns))


class Timeline(NamedTuple):
    """A window specification that partitions rows by identity and orders them by time.

    Attributes:
        identity: The partition key columns.
        time: The non-null integer column to order by.
        tiebreak: Columns that order rows with equal times. Rows that are still tied must be
            identical, so that a task retried after an executor loss picks the same summary row.
        ticks_per_second: The number of `time` units per second.
        backward: Use descending order, so that "earlier" frames cover later times.
    """

    identity: Sequence[str]
    time: str
    tiebreak: Sequence[str]
    ticks_per_second: int = 1
    backward: bool = False

    def scan(self, df: DataFrame, *steps: Mapping[str, RunningAggregate]) -> DataFrame:
        """Add a column per running aggregate. A step may use the columns of earlier steps."""
        num_partitions = estimate_sort_partitions(df)
        slice_key = ["_slice", *self.identity]

        def repartition_for_sort(
            unsorted: DataFrame, key: Sequence[Column | str]
        ) -> DataFrame:
            return (
                repartition_by_key(unsorted, num_partitions, *key)
                if num_partitions
                else unsorted
            )

        df = repartition_for_sort(
            with_time_slice(df, self.time, self.ticks_per_second), slice_key
        )
        for step in steps:
            input_columns = df.columns
            df = repartition_for_sort(
                self._within_slices(df, step), slice_summary_key(self.identity)
            )
            df = repartition_for_sort(self._across_slices(df, step), slice_key)
            df = df.select(*input_columns, *self._results(step))
        return df.drop("_slice")

    def _within_slices(
        self, df: DataFrame, step: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        row_window = self._ordered(self._each_slice(), self.time, *self.tiebreak)
        time_window = self._ordered(self._each_slice(), self.time)
        full_slice_window = row_window.rowsBetween(_START, _END)
        frames = {
            WindowFrame.EARLIER_TIMES: time_window.rangeBetween(_START, -1),
            WindowFrame.THROUGH_THIS_TIME: time_window.rangeBetween(_START, 0),
            WindowFrame.EARLIER_ROWS: row_window.rowsBetween(_START, -1),
            WindowFrame.THROUGH_THIS_ROW: row_window.rowsBetween(_START, 0),
            WindowFrame.ALL_ROWS: full_slice_window,
        }
        partial_columns = {}
        for name, spec in step.items():
            aggregate = spec.aggregate(spec.value)
            partial_columns[f"_own_{name}"] = aggregate.over(frames[spec.reach])
            partial_columns[f"_total_{name}"] = when(
                col("_envoy"), aggregate.over(full_slice_window)
            )
        return df.withColumn("_envoy", row_number().over(row_window) == 1).withColumns(
            partial_columns
        )

    def _across_slices(
        self, df: DataFrame, step: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        summary_window = self._ordered(slice_summary_window(self.identity), "_slice")
        carry_columns = {}
        for name, spec in step.items():
            frame = summary_window.rowsBetween(
                _START, _END if spec.reach is WindowFrame.ALL_ROWS else -1
            )
            carry_columns[f"_carry_{name}"] = spec.aggregate(f"_total_{name}").over(
                frame
            )
        return df.withColumns(carry_columns)

    def _results(self, step: Mapping[str, RunningAggregate]) -> list[Column]:
        results = []
        for name, spec in step.items():
            value = first(f"_carry_{name}", ignorenulls=True).over(self._each_slice())
            if spec.reach is not WindowFrame.ALL_ROWS:
                value = spec.combine(value, col(f"_own_{name}"))
            results.append(value.alias(name))
        return results

    def _each_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.identity)

    def _ordered(self, window: WindowSpec, *columns: str) -> WindowSpec:
        return window.orderBy(*map(desc if self.backward else asc, columns))
