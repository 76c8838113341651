"""Aggregate expressions over events.

Earliest and latest values use min/max over timestamped structs. This allows map-side aggregation
and breaks ties by value, so results are deterministic regardless of row or task order.
"""

from collections.abc import Callable
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when


def _identity(column: Column) -> Column:
    return column


class Measure(NamedTuple):
    """An aggregate that supports partial aggregation.

    Attributes:
        fold: Aggregates the events' `value` into partial results, then merges those results.
        stamp: Prepares a value for aggregation across timestamps. Events with the same timestamp
            are aggregated without it, which keeps their rows narrow.
        finish: Converts the merged aggregate into the final result.
    """

    fold: Callable[[Column], Column]
    value: Column
    stamp: Callable[[Column], Column] = _identity
    finish: Callable[[Column], Column] = _identity

    def at_once(self) -> Column:
        """Return the measure as a single aggregate expression."""
        return self.finish(self.fold(self.stamp(self.value)))


def total(value: Column) -> Measure:
    """Sum the non-null values; the result is null if there are none."""
    return Measure(F.sum, value)


def count_where(condition: Column) -> Measure:
    """Count the events that match a condition."""
    return Measure(F.sum, when(condition, 1).otherwise(0))


def earliest_value(value: Column) -> Measure:
    """Select the earliest non-null value, taking the minimum on ties."""
    return Measure(
        F.min,
        value,
        lambda v: when(v.isNotNull(), _timestamped_struct(v)),
        itemgetter("value"),
    )


def latest_value(value: Column) -> Measure:
    """Select the latest non-null value, taking the maximum on ties."""
    return earliest_value(value)._replace(fold=F.max)


def value_at_start(value: Column) -> Measure:
    """Select the minimum value at the earliest timestamp, or null if only later events have one."""
    return Measure(
        F.min, value, lambda v: _timestamped_struct(v, v.isNull()), itemgetter("value")
    )


def to_agg_columns(measures: dict[str, Measure]) -> list[Column]:
    """Convert named measures to aliased columns for `agg`."""
    return [measure.at_once().alias(name) for name, measure in measures.items()]


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def nulls_last_sort_key(*column_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, each with nulls last."""
    fields = [(isnull(name).alias(f"no_{name}"), col(name)) for name in column_names]
    return struct(*(field for pair in fields for field in pair))


def _timestamped_struct(value: Column, *tiebreakers: Column) -> Column:
    timestamp = col("event_timestamp")
    return when(
        timestamp.isNotNull(), struct(timestamp, *tiebreakers, value.alias("value"))
    )
