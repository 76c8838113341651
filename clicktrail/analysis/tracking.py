"""Tracking data quality: profiles of the export and metrics on how much of it needs repair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from clicktrail.columns import DEVICE
from clicktrail.functions.aggregates import sum_or_zero
from clicktrail.functions.dates import parse_compact_date
from clicktrail.functions.labels import UNAVAILABLE
from clicktrail.functions.params import (
    DOUBLE,
    INTEGER,
    TEXT,
    param_keys,
    has_duplicate_keys,
)
from clicktrail.operators.repair import repair_selected_events
from clicktrail.operators.touches import label_with_url_fallback


def profile_event_params(raw: DataFrame) -> DataFrame:
    """Profile each parameter key: its frequency, its value types and whether it is `extracted`."""
    key = col("entry.key")
    value = col("entry.value")
    # Scan preceding entries only in the rare arrays that contain duplicate keys.
    prior_keys = F.slice("suspect_keys", 1, col("position"))
    prior_count = zeroifnull(
        array_size(F.filter(prior_keys, lambda k: k.eqNullSafe(key)))
    )
    entries = (
        raw.withColumn(
            "suspect_keys", when(has_duplicate_keys(), col("event_params.key"))
        )
        .select("*", posexplode("event_params").alias("position", "entry"))
        .withColumn("repetition", prior_count)
    )
    conditions = {
        "entries": lit(True),
        "events": col("repetition") == 0,
        "events_with_repeat": col("repetition") == 1,
        "string_values": value[TEXT].isNotNull(),
        "int_values": value[INTEGER].isNotNull(),
        "double_values": value[DOUBLE].isNotNull(),
        "empty_values": value[TEXT].isNull()
        & value[INTEGER].isNull()
        & value[DOUBLE].isNull(),
    }
    # Pre-aggregate per shard: a string min/max would force a sort in the large aggregation.
    return (
        entries.groupBy(key.alias("param_key"), "table_suffix")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy("param_key")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            F.min("table_suffix").alias("first_shard"),
            F.max("table_suffix").alias("last_shard"),
        )
        .withColumn("extracted", col("param_key").isin(param_keys()).eqNullSafe(True))
    )


def summarize_tracking_health(treated: DataFrame) -> DataFrame:
    """Count events that lack consent or need session or source repair, per date and platform."""
    events = label_with_url_fallback(treated.filter(isnotnull("event_date")))
    source_unchanged, medium_unchanged = (
        col(f"treated_manual_{part}").eqNullSafe(
            col(f"collected_traffic_source_manual_{part}")
        )
        for part in ("source", "medium")
    )
    visitor_flags = {
        "events": lit(True),
        "no_device": isnull(DEVICE),
        "consent_denied": col("privacy_info_analytics_storage") == "No",
    }
    repair_flags = {
        "borrowed_ids": col("repair") == "borrowed",
        "synthetic_ids": col("repair") == "synthetic",
    }
    source_flags = {
        "source_corrected": ~(source_unchanged & medium_unchanged),
        "unavailable_source": lit(UNAVAILABLE).isin(
            col("treated_manual_source"), col("treated_manual_medium")
        ),
        "url_rescued": isnull("source") & isnotnull("touch_label"),
    }

    def count_events(
        df: DataFrame, weight: Column, flags: dict[str, Column]
    ) -> DataFrame:
        counts = (F.sum(when(flag, weight)).alias(name) for name, flag in flags.items())
        return df.groupBy("event_date", "platform").agg(*counts)

    # Count repairs separately so that only the few columns they need are shuffled.
    repaired = repair_selected_events(treated, isnull("ep_ga_session_id"), ["platform"])
    return (
        count_events(events, lit(1), visitor_flags | source_flags)
        .unionByName(
            count_events(repaired, col("events"), repair_flags),
            allowMissingColumns=True,
        )
        .groupBy("event_date", "platform")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in visitor_flags | repair_flags | source_flags
            )
        )
    )


def summarize_arrival_delays(treated: DataFrame) -> DataFrame:
    """Summarize the delay in days from event date to shard date (`table_suffix`), per platform.

    The cumulative `_share_so_far` columns show how complete a report is when run after that delay.
    """
    delay = datediff(parse_compact_date(col("table_suffix")), "event_date").alias(
        "days_late"
    )
    measures = ("events", "revenue")
    window = Window.partitionBy("platform")
    cumulative_shares = {
        f"{name}_share_so_far": try_divide(
            F.sum(name).over(window.orderBy("days_late")), F.sum(name).over(window)
        )
        for name in measures
    }
    return (
        treated.groupBy("platform", delay)
        .agg(
            count("*").alias("events"),
            sum_or_zero("ec_purchase_revenue").alias("revenue"),
        )
        .filter(isnotnull("days_late"))
        .withColumns(cumulative_shares)
    )
