"""Aggregate events into sessions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    struct,
    when,
)

from clicktrail.columns import SESSION
from clicktrail.functions.aggregates import (
    Measure,
    value_at_start,
    earliest_value,
    latest_value,
)
from clicktrail.functions.dates import micros_to_seconds
from clicktrail.operators.relational import look_up
from clicktrail.operators.repair import (
    REPAIR_TOLERANCE_SECONDS,
    final_aggregates,
    session_pieces,
)


def summarize_sessions(
    events: DataFrame,
    measures: Mapping[str, Measure] | None = None,
    native_labels: bool = True,
    tolerance: int = REPAIR_TOLERANCE_SECONDS,
) -> DataFrame:
    """Aggregate labelled events into one row per repaired session.

    The output has these columns in addition to any `measures`:

    * `event_date`, `start_second`: date and epoch second of the first event.
    * `user_id`: the earliest non-null user id, used for the whole session.
    * `entry_touch`: the label of the first event, or null if that event is not a touch.
    * `last_touch`: the label of the last touch.
    * `native_labels`, if requested: the distinct pairs of `platform` and `ga_session_attr`.

    Apart from `native_labels`, unused columns cost nothing because Spark prunes them. Events
    without a timestamp contribute only to `measures` and cannot form a session on their own.
    """
    session_measures = {
        "event_date": earliest_value(col("event_date")),
        "start_second": Measure(F.min, micros_to_seconds("event_timestamp")),
        "user_id": earliest_value(col("user_id")),
        **touch_measures(),
        **(measures or {}),
    }
    split_by = []
    aggregates = final_aggregates(session_measures)
    if native_labels:
        platform_label = when(
            isnotnull("event_timestamp"), struct("platform", "ga_session_attr")
        )
        events = events.withColumn("native", platform_label)
        split_by = ["native"]
        aggregates.append(collect_set("native").alias("native_labels"))
    partials = session_pieces(events, session_measures, split_by, tolerance)
    return partials.groupBy(SESSION).agg(*aggregates).filter(isnotnull("start_second"))


def touch_measures(suffix: str = "") -> dict[str, Measure]:
    """Define `entry_touch` and `last_touch` over `touch_label`, appending `suffix` to all three."""
    label = col(f"touch_label{suffix}")
    return {
        f"entry_touch{suffix}": value_at_start(label),
        f"last_touch{suffix}": latest_value(label),
    }


def with_session_user(repaired_events: DataFrame) -> DataFrame:
    """Set each repaired event's `user_id` to the earliest non-null value in its session."""
    session_users = repaired_events.groupBy(SESSION).agg(
        earliest_value(col("user_id")).at_once().alias("user_id")
    )
    return look_up(repaired_events.drop("user_id"), session_users, *SESSION)


def explode_platforms_and_native_labels(sessions: DataFrame) -> DataFrame:
    """Explode each session into one row per distinct (`platform`, `ga_session_attr`) pair."""
    return (
        sessions.drop("platform")
        .select("*", inline("native_labels"))
        .drop("native_labels")
    )


def explode_native_labels(sessions: DataFrame) -> DataFrame:
    """Explode each session into one row per distinct `ga_session_attr`, including null."""
    labels = array_distinct("native_labels.ga_session_attr")
    return sessions.withColumn("ga_session_attr", explode(labels)).drop("native_labels")
