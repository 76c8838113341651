"""Sessionize events into visits using only inactivity gaps, regardless of exported session ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.aggregates import Measure, value_at_start, sum_or_zero, total
from clicktrail.functions.dates import MICROS_PER_SECOND, floor_to_multiple
from clicktrail.operators.repair import final_aggregates, session_pieces
from clicktrail.operators.timeline import WindowFrame, Timeline, running_max

INACTIVITY_SECONDS = 1800


def sessionize_by_inactivity(
    events: DataFrame, gap_seconds: int = INACTIVITY_SECONDS
) -> DataFrame:
    """Aggregate the output of `label_valid_events` into one row per visit.

    A new visit starts when a device has been inactive for more than `gap_seconds`.
    `repaired_sessions` counts the distinct session keys in the visit.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    timestamp = col("event_timestamp")
    measures = {
        "begins": Measure(F.min, timestamp),
        "ends": Measure(F.max, timestamp),
        "events": total(lit(1)),
        "touch": value_at_start(col("touch_label")),
        "revenue": total(col("ec_purchase_revenue")),
    }
    # Events in the same gap-sized time bucket always share a visit, so pre-aggregate them.
    bucketed = events.withColumn("period", floor_to_multiple(timestamp, gap_micros))
    partials = session_pieces(bucketed, measures, split_by=["period"])
    intervals = partials.groupBy(*SESSION, "period").agg(*final_aggregates(measures))

    interval_start = col("begins")
    active_until = col("active_until")
    is_new_visit = active_until.isNull() | (interval_start - active_until > gap_micros)
    sessionized = Timeline([DEVICE], "begins", ["session_key"], MICROS_PER_SECOND).scan(
        intervals,
        {"active_until": running_max(col("ends"), WindowFrame.EARLIER_ROWS)},
        {
            "start_timestamp": running_max(
                when(is_new_visit, interval_start), WindowFrame.THROUGH_THIS_ROW
            )
        },
    )
    return sessionized.groupBy(DEVICE, "start_timestamp").agg(
        F.max("ends").alias("end_timestamp"),
        F.sum("events").alias("events"),
        count_distinct("session_key").alias("repaired_sessions"),
        F.min(when(col("start_timestamp") == interval_start, col("touch"))).alias(
            "entry_touch"
        ),
        sum_or_zero("revenue").alias("revenue"),
    )
