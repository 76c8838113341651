"""Build the session fact table from normalized events without dropping or double-counting data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, zeroifnull

from clicktrail.functions.aggregates import Measure, earliest_value, count_where, total
from clicktrail.functions.dates import micros_to_seconds
from clicktrail.functions.purchases import is_purchase
from clicktrail.operators.last_click import device_last_click
from clicktrail.operators.repair import filter_valid_events
from clicktrail.operators.sessions import summarize_sessions
from clicktrail.operators.touches import label_with_url_fallback

FACT_COLUMNS = (
    "user_pseudo_id",
    "session_key",
    "event_date",
    "user_id",
    "platform",
    "channel",
    "start_second",
    "end_second",
    "events",
    "purchases",
    "revenue",
    "engaged",
)


def label_valid_events(treated: DataFrame) -> DataFrame:
    """Filter to valid events and add the standard channel labels."""
    return label_with_url_fallback(filter_valid_events(treated))


def aggregate_session_totals(
    events: DataFrame, native_labels: bool = False, **measures: Measure
) -> DataFrame:
    """Aggregate the output of `label_valid_events` to one row per session.

    Each row has the session summary, activity and revenue metrics, and any extra `measures`.
    """
    engaged = (col("ep_int_session_engaged") == 1) | (
        col("ep_string_session_engaged") == "1"
    )
    base_measures = {
        "platform": earliest_value(col("platform")),
        "end_second": Measure(F.max, micros_to_seconds("event_timestamp")),
        "events": total(lit(1)),
        "purchases": count_where(is_purchase()),
        "revenue": total(zeroifnull("ec_purchase_revenue")),
        "engaged": Measure(bool_or, col("engaged")),
    }
    flagged_events = events.withColumn("engaged", engaged.eqNullSafe(True))
    return summarize_sessions(flagged_events, base_measures | measures, native_labels)


def session_facts(
    treated: DataFrame, native_labels: bool = False, **measures: Measure
) -> DataFrame:
    """Aggregate normalized events by session and add the device-level last-click `channel`."""
    sessions = aggregate_session_totals(
        label_valid_events(treated), native_labels, **measures
    )
    return device_last_click(sessions).withColumnRenamed(
        "session_attribution", "channel"
    )


def sales_aggregates() -> list[Column]:
    """Return expressions that sum `purchases` and `revenue` over a group of sessions."""
    return [F.sum(column).alias(column) for column in ("purchases", "revenue")]


def session_count() -> Column:
    return count("*").alias("sessions")
