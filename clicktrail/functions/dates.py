"""Calendar days and epoch times. Nothing here depends on the session's or machine's time zone."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
WEEK_BUCKETS = 520


@dataclass(frozen=True)
class DateRange:
    """The calendar days from `first` to `last`, both included."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}."
            )

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    @classmethod
    def single(cls, day: date) -> "DateRange":
        return cls(day, day)

    def with_history(self, days: int) -> "DateRange":
        """The same range, starting `days` earlier."""
        return DateRange(self.first - timedelta(days), self.last)

    def covers(self, column: str = "event_date") -> Column:
        return col(column).between(self.first, self.last)


def day_before(run_date: date) -> date:
    """The day that a run on `run_date` processes: the last complete one."""
    return run_date - timedelta(1)


def to_epoch_seconds(instant: datetime) -> int:
    """The epoch second of an instant that names its time zone."""
    if instant.tzinfo is None:
        raise ValueError(
            "The instant needs a time zone, or the machine's own would be assumed."
        )
    return math.floor(instant.timestamp())


def local_day(instant: datetime, time_zone: str, lag_days: int = 0) -> date:
    """The calendar day in `time_zone` that lies `lag_days` before `instant`."""
    local_time = datetime.fromtimestamp(to_epoch_seconds(instant), ZoneInfo(time_zone))
    return local_time.date() - timedelta(lag_days)


def format_compact_date(day: date) -> str:
    """A day as the export writes it in shard names and event dates: YYYYMMDD."""
    return day.isoformat().replace("-", "")


def parse_compact_date(text: Column) -> Column:
    """The date in exactly eight digits that form a real YYYYMMDD day; null for anything else."""
    dashed = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"^(?!0000)[0-9]{8}\z"), dashed.try_cast("date"))


def micros_to_seconds(micros: Column | str) -> Column:
    """Epoch microseconds floored to whole seconds, also before 1970."""
    return unix_seconds(timestamp_micros(micros))


def floor_to_multiple(value: Column, step: int) -> Column:
    """The greatest multiple of `step` that does not exceed `value`, in exact integer arithmetic."""
    return value - pmod(value, lit(step))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return trunc(day, "week")


def week_bucket(second: Column) -> Column:
    """Number the weeks of epoch seconds, wrapping so that wild values cannot add buckets."""
    return floor(pmod(second, lit(WEEK_BUCKETS * SECONDS_PER_WEEK)) / SECONDS_PER_WEEK)


def expand_week_buckets(
    weeks: Iterable[int], days_before: int = 0, days_after: int = 0
) -> set[int]:
    """The `week_bucket`s that are reached by going some days from any moment of `weeks`."""
    steps = range(-math.ceil(days_before / 7), math.ceil(days_after / 7) + 1)
    return {(week + step) % WEEK_BUCKETS for week in weeks for step in steps}
