"""Join events and sessions to ad platform click logs and cost data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    try_divide,
    unix_micros,
    when,
)

from clicktrail.functions.aggregates import nulls_last_sort_key, sum_or_zero
from clicktrail.functions.dates import MICROS_PER_SECOND, week_start
from clicktrail.functions.labels import channel_label, coalesce_to_unknown
from clicktrail.operators.relational import look_up
from clicktrail.operators.timeline import (
    WindowFrame,
    Timeline,
    running_min,
    running_sum,
)

# Time window for matching landing events to a click. It starts early to allow for clock skew.
LANDING_SECONDS_BEFORE = 60
LANDING_SECONDS_AFTER = 1800


def enrich_with_campaigns(
    events_df: DataFrame, click_log_df: DataFrame, campaigns_df: DataFrame
) -> DataFrame:
    """Return events that have a `gclid`, with the campaign and keyword of its first logged click.

    Adds `matched`, `campaign_id`, `search_keyword` and `campaign_name`. The campaign name falls
    back to the one on the event.
    """
    first_click = F.min(
        nulls_last_sort_key("clicked_at", "campaign_id", "search_keyword")
    )
    clicks_df = (
        click_log_df.groupBy("gclid")
        .agg(first_click.alias("click"))
        .select(
            "gclid", "click.clicked_at", "click.campaign_id", "click.search_keyword"
        )
    )
    lookup_df = look_up(
        clicks_df, campaigns_df.select("campaign_id", "campaign_name"), "campaign_id"
    )
    return look_up(events_df.filter(isnotnull("gclid")), lookup_df, "gclid").select(
        *events_df.columns,
        isnotnull("clicked_at").alias("matched"),
        "campaign_id",
        "search_keyword",
        coalesce("campaign_name", "treated_manual_campaign_name").alias(
            "campaign_name"
        ),
    )


def compute_daily_spend(costs_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Sum `spend` by `event_date` and `channel`, using the latest load for each ad and day."""
    label = channel_label("ad_source", "ad_medium").alias("label")
    channels_df = campaigns_df.select("campaign_id", label)
    campaign_spend_df = (
        costs_df.groupBy("ad_id", col("cost_date").alias("event_date"))
        .agg(
            *(
                max_by(name, "loaded_at").alias(name)
                for name in ("campaign_id", "spend")
            )
        )
        .groupBy("event_date", "campaign_id")
        .agg(sum_or_zero("spend").alias("spend"))
    )
    return (
        campaign_spend_df.join(channels_df, "campaign_id", "left")
        .groupBy("event_date", coalesce_to_unknown("label").alias("channel"))
        .agg(F.sum("spend").alias("spend"))
    )


def return_on_spend(facts_df: DataFrame, spend_df: DataFrame) -> DataFrame:
    """Compute return on ad spend for every week and channel with attributed sessions or spend.

    `spend_df` is the output of `compute_daily_spend`.
    """
    sales_df = facts_df.select("event_date", "channel", "purchases", "revenue")
    return (
        spend_df.unionByName(
            sales_df.withColumn("sessions", lit(1)), allowMissingColumns=True
        )
        .groupBy(week_start("event_date").alias("week_start"), "channel")
        .agg(
            *(
                sum_or_zero(c).alias(c)
                for c in ("spend", "sessions", "purchases", "revenue")
            )
        )
        .withColumn("return_on_spend", try_divide("revenue", "spend"))
        .withColumn("cost_per_purchase", try_divide("spend", "purchases"))
    )


def select_logged_clicks(click_log_df: DataFrame) -> DataFrame:
    return click_log_df.select(
        "gclid", unix_micros("clicked_at").alias("clicked_micros")
    )


def landing_events(events_df: DataFrame) -> DataFrame:
    return events_df.select("gclid", "event_timestamp").dropna()


def match_landings(clicks_df: DataFrame, landings_df: DataFrame) -> DataFrame:
    """Return the count and earliest timestamp of the `landing_events` in each click's time window.

    `clicks_df` must hold distinct rows from `select_logged_clicks`.

    Click ids are reused, so a range join would pair every click of an id with all of its events.
    Instead, each click adds a probe row at both ends of its window, and a reverse running sum
    counts the events at or after each probe. The difference is the count within the window.
    """
    click_time = col("clicked_micros")
    is_start = col("probe") == 0
    start = click_time - LANDING_SECONDS_BEFORE * MICROS_PER_SECOND
    end_exclusive = click_time + (LANDING_SECONDS_AFTER * MICROS_PER_SECOND + 1)
    probes_df = clicks_df.select(
        "*", posexplode(array(start, end_exclusive)).alias("probe", "time")
    )
    counts_df = landings_df.groupBy(
        "gclid", col("event_timestamp").alias("time")
    ).count()

    landing_time = when(isnull("probe"), col("time"))
    running_aggs = {
        "events_ahead": running_sum(col("count"), WindowFrame.THROUGH_THIS_TIME),
        "next_event": running_min(landing_time, WindowFrame.THROUGH_THIS_TIME),
    }
    events_ahead, next_event = map(col, running_aggs)
    return (
        Timeline(["gclid"], "time", ["probe"], MICROS_PER_SECOND, backward=True)
        .scan(probes_df.unionByName(counts_df, allowMissingColumns=True), running_aggs)
        .filter(isnotnull("probe"))
        .groupBy("gclid", click_time)
        .agg(
            F.sum(when(is_start, events_ahead).otherwise(-events_ahead)).alias(
                "landing_events"
            ),
            F.min(when(next_event < end_exclusive, next_event)).alias(
                "first_landing_micros"
            ),
        )
    )
