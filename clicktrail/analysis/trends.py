"""Channel traffic over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence, sqrt, when

from clicktrail.functions.aggregates import sum_or_zero
from clicktrail.plans.session_facts import session_count
from clicktrail.runtime import materialize

BASELINE_DAYS = 28


def count_daily_sessions(facts: DataFrame) -> DataFrame:
    """Count sessions per channel and date, and materialize the small result for cheap reuse."""
    return materialize(facts.groupBy("channel", "event_date").agg(session_count()))


def detect_traffic_anomalies(
    facts: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    z_threshold: int = 3,
    min_change: int = 5,
) -> DataFrame:
    """Classify daily channel traffic as `spike`, `drop` or `normal` against a trailing baseline.

    Days without sessions count as 0. A day is anomalous if it deviates from the baseline mean by
    more than `z_threshold` standard deviations and by more than `min_change` sessions.
    """
    daily_counts = count_daily_sessions(facts)
    day = col("event_date")
    start, end = daily_counts.agg(
        date_add(F.min(day), baseline_days), F.max(day)
    ).first()

    # Explode each count to the days whose baseline includes it, avoiding a zero-filled date spine.
    # Use exact integer arithmetic so that a day exactly on a threshold is classified reliably.
    count = col("sessions").cast("decimal(15, 0)")
    is_baseline = col("age") > 0
    rolling_sums = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy("channel", date_add(day, "age").alias("event_date"))
        .agg(
            sum_or_zero(when(~is_baseline, col("sessions"))).alias("sessions"),
            sum_or_zero(when(is_baseline, count)).alias("total"),
            sum_or_zero(when(is_baseline, count * count)).alias("squares"),
        )
        .filter(day.between(start, end))
    )
    baseline_sum = col("total")
    scaled_change = count * baseline_days - baseline_sum
    scaled_variance = col("squares") * baseline_days - baseline_sum * baseline_sum
    is_anomaly = (F.abs(scaled_change) > min_change * baseline_days) & (
        scaled_change * scaled_change > z_threshold**2 * scaled_variance
    )
    label = (
        when(~is_anomaly, "normal").when(scaled_change > 0, "spike").otherwise("drop")
    )
    return rolling_sums.select(
        "channel",
        day,
        "sessions",
        (baseline_sum.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        label.alias("verdict"),
    )
