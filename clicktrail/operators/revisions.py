"""Identify the sessions affected by changed events so they can be rebuilt incrementally.

Session repair operates per device and date. A changed event can therefore move any event of that
device-day into or out of a session, and that session may also contain events weeks apart.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull

from clicktrail.columns import SESSION
from clicktrail.functions.dates import week_bucket
from clicktrail.operators.relational import filter_by_matching_keys
from clicktrail.operators.repair import (
    DEVICE_DAY,
    has_device_and_date,
    base_session_key,
)
from clicktrail.runtime import materialize

SESSION_DAY_KEY = [*SESSION, "event_date"]


class ChangeScope(NamedTuple):
    """The sessions affected by a change. The bounds hold both before and after the change.

    Attributes:
        keys: Keys of all sessions that may have been inserted, updated or deleted.
        events: All events of the device-days on which those sessions can have events.
        first_second: Inclusive lower bound on their start times, in epoch seconds.
        last_second: Inclusive upper bound on their start times, in epoch seconds.
        weeks: The possible `week_bucket` values of their start times.
        dates: Their possible session dates.
        is_total: Whether this is a full refresh, in which all events are new.
    """

    keys: DataFrame
    events: DataFrame
    first_second: int
    last_second: int
    weeks: set[int]
    dates: set[date]
    is_total: bool

    def reaches(self, start_second: Column, lookback_seconds: int) -> Column:
        """Check by start time whether a session may be affected, directly or via the lookback."""
        return start_second.between(
            self.first_second, self.last_second + lookback_seconds
        )

    def narrow(self, df: DataFrame, *join_keys: str) -> DataFrame:
        """Keep rows matching an affected session on `join_keys`, or all rows on a full refresh."""
        return (
            df if self.is_total else filter_by_matching_keys(df, self.keys, *join_keys)
        )


def with_base_session_key(treated: DataFrame) -> DataFrame:
    """Set `session_key` to the event's base key, the only session key it can create."""
    return treated.withColumn("session_key", base_session_key())


def key_days(events: DataFrame) -> DataFrame:
    """Return distinct (session key, date) pairs from the output of `with_base_session_key`."""
    return _filter_keyed_events(events).select(SESSION_DAY_KEY).distinct()


def get_full_refresh_scope(events: DataFrame) -> ChangeScope | None:
    """Return a scope that treats all events as new, or None if they form no sessions."""
    return _build_change_scope(
        _filter_keyed_events(events).select(SESSION).distinct(),
        _filter_keyed_events(events),
        is_total=True,
    )


def get_change_scope_from_events(
    events: DataFrame, is_changed: Column
) -> ChangeScope | None:
    """Run `get_change_scope` on a complete set of events, with changes flagged by `is_changed`."""
    return get_change_scope(
        events.filter(is_changed),
        events_on=lambda dates: events.filter(col("event_date").isin(dates)),
        days_of=lambda keys: key_days(events),
    )


def get_change_scope(
    changed_events: DataFrame,
    events_on: Callable[[list[date]], DataFrame],
    days_of: Callable[[DataFrame], DataFrame],
) -> ChangeScope | None:
    """Return the scope of a change to some device-days, or None if no session can be affected.

    Args:
        changed_events: Rows with the device and date of each inserted or deleted event.
        events_on: Returns the events for the given dates with `with_base_session_key` applied,
            including any that are being deleted.
        days_of: Returns the `key_days` for at least the given session keys.
    """

    def load_device_day_events(df: DataFrame) -> DataFrame:
        device_days = materialize(
            df.filter(has_device_and_date()).select(DEVICE_DAY).distinct()
        )
        events = _filter_keyed_events(events_on(collect_distinct_dates(device_days)))
        return filter_by_matching_keys(events, device_days, *DEVICE_DAY)

    keys = materialize(
        load_device_day_events(changed_events).select(SESSION).distinct()
    )
    events = materialize(
        load_device_day_events(filter_by_matching_keys(days_of(keys), keys, *SESSION))
    )
    return _build_change_scope(keys, events, is_total=False)


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect sorted, distinct `event_date` values. At one entry per day, the list stays small."""
    return sorted(day for (day,) in df.select("event_date").distinct().collect())


def _filter_keyed_events(events: DataFrame) -> DataFrame:
    return events.filter(has_device_and_date() & isnotnull("session_key"))


def _build_change_scope(
    keys: DataFrame, events: DataFrame, is_total: bool
) -> ChangeScope | None:
    event_second = col("event_timestamp_seconds")
    date_aggregates = collect_set(week_bucket(event_second)), collect_set("event_date")
    first_second, last_second, weeks, dates = events.agg(
        F.min(event_second), F.max(event_second), *date_aggregates
    ).first()
    if first_second is None:
        return None
    return ChangeScope(
        keys, events, first_second, last_second, set(weeks), set(dates), is_total
    )
