"""Session breakdowns by campaign, period, segment, landing page, visit kind, cohort and person."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    first,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    struct,
    trunc,
    when,
)

from clicktrail.columns import DEVICE
from clicktrail.functions.aggregates import Measure, earliest_value
from clicktrail.functions.dates import week_start
from clicktrail.functions.labels import (
    channel_label,
    coalesce_to_direct,
    coalesce_to_unknown,
)
from clicktrail.functions.urls import strip_query
from clicktrail.operators.last_click import find_prior_touches, attribute_last_click
from clicktrail.operators.relational import look_up
from clicktrail.plans.session_facts import (
    label_valid_events,
    sales_aggregates,
    session_count,
    session_facts,
    aggregate_session_totals,
)
from clicktrail.runtime import materialize


def aggregate_by_campaign_and_keyword(events_df: DataFrame) -> DataFrame:
    """Return daily totals by the attributed touch's channel, campaign, ad content and keyword."""
    detail_cols = {
        "campaign": "treated_manual_campaign_name",
        "ad_content": "CONTEUDO_ANUNCIO",
        "keyword": "KEYWORD",
    }
    # The lookback only compares and copies touches, so a struct can replace the string label.
    fields = {"channel": "touch_label"} | detail_cols
    touch = struct(*(col(column).alias(name) for name, column in fields.items()))
    labelled_df = label_valid_events(events_df).withColumn(
        "touch_label", when(isnotnull("touch_label"), touch)
    )
    attributed_touch = attribute_last_click().touch
    return (
        find_prior_touches(aggregate_session_totals(labelled_df), DEVICE)
        .groupBy(
            "event_date",
            coalesce_to_direct(attributed_touch["channel"]).alias("channel"),
            *(attributed_touch[name].alias(name) for name in detail_cols),
        )
        .agg(session_count(), _device_count(), *sales_aggregates())
    )


def aggregate_by_period(facts_df: DataFrame) -> DataFrame:
    """Return daily, weekly, monthly and all-time totals, per channel and overall (null channel).

    Devices (`users`) and `signed_in_users` are exact distinct counts, computed for each output row.
    """
    period_starts = {
        "day": col("event_date"),
        "week": week_start("event_date"),
        "month": trunc("event_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    group_cols = ["grain", "period_start", "channel"]
    # Two distinct counts would triple every row. Exploding the ids only duplicates signed-in rows.
    ids = posexplode(array_compact(array(DEVICE, "user_id"))).alias(
        "id_kind", "id_value"
    )
    is_device_id = col("id_kind") == 0
    return (
        facts_df.select("*", ids)
        .select("*", explode(periods).alias("grain", "period_start"))
        .withColumn("channel", explode(array("channel", lit(None))))
        .groupBy(*group_cols, "id_kind", "id_value")
        .agg(session_count(), *sales_aggregates())
        .groupBy(group_cols)
        .agg(
            F.sum(when(is_device_id, col("sessions"))).alias("sessions"),
            count_if(is_device_id).alias("users"),
            count_if(~is_device_id).alias("signed_in_users"),
            F.sum(when(is_device_id, col("purchases"))).alias("purchases"),
            F.sum(when(is_device_id, col("revenue"))).alias("revenue"),
        )
    )


def aggregate_by_segment(
    events_df: DataFrame, segment_cols: tuple[str, ...] = ("canal_dispositivo", "state")
) -> DataFrame:
    """Build a cube over channel and each session's first non-null values of `segment_cols`."""
    return (
        session_facts(
            events_df, **{name: earliest_value(col(name)) for name in segment_cols}
        )
        .withColumns({name: coalesce_to_unknown(name) for name in segment_cols})
        .cube("channel", *segment_cols)
        .agg(
            session_count(),
            _engaged_count(),
            _device_count(),
            *sales_aggregates(),
            avg((col("purchases") > 0).cast("double")).alias("conversion_rate"),
        )
    )


def aggregate_by_landing_page(events_df: DataFrame) -> DataFrame:
    """Return totals by channel and landing page.

    The landing page is the session's first URL without its query string, or null if it has no URL.
    """
    # Query strings make URLs long. Truncating right after the `?` or `#` preserves the sort order.
    truncated_df = events_df.withColumn(
        "stub", regexp_extract("ep_page_location", "^[^?#]*[?#]?", 0)
    )
    return (
        session_facts(truncated_df, first_stub=earliest_value(col("stub")))
        .groupBy("channel", strip_query(col("first_stub")).alias("landing_page"))
        .agg(
            session_count(),
            _engaged_count(),
            count_if(col("purchases") > 0).alias("buying_sessions"),
            F.sum("revenue").alias("revenue"),
        )
    )


def aggregate_by_visit_kind(events_df: DataFrame) -> DataFrame:
    """Return daily totals by channel, attribution `basis` and `visit_kind`.

    A session's number is the minimum positive session number among its events. The session is `new`
    if that is 1, and `unnumbered` if there is none. Otherwise it is `returning` if the device's
    previous session is in the export and started no later. If not, it is `returning_unseen`: the
    previous session's touches are missing, so the attribution may be wrong.
    """
    raw_number = col("ep_ga_session_number")
    session_number = col("number")
    facts_df = session_facts(
        events_df, number=Measure(F.min, when(raw_number > 0, raw_number))
    )
    group_cols = ["event_date", "channel", "basis"]
    sessions_df = materialize(
        facts_df.select(
            *group_cols, DEVICE, session_number, "start_second", "purchases", "revenue"
        )
    )
    starts_df = (
        sessions_df.filter(session_number.isNotNull())
        .groupBy(DEVICE, session_number.alias("previous"))
        .agg(F.min("start_second").alias("previous_start"))
    )
    visit_kind = (
        when(session_number.isNull(), "unnumbered")
        .when(session_number == 1, "new")
        .when(col("previous_start") <= col("start_second"), "returning")
        .otherwise("returning_unseen")
    )
    return (
        look_up(
            sessions_df.withColumn("previous", session_number - 1),
            starts_df,
            DEVICE,
            "previous",
        )
        .groupBy(*group_cols, visit_kind.alias("visit_kind"))
        .agg(session_count(), _device_count(), *sales_aggregates())
    )


def aggregate_by_acquisition_cohort(events_df: DataFrame) -> DataFrame:
    """Return weekly device retention and revenue by first active week and first-user channel."""
    label = channel_label("first_user_source", "first_user_medium")
    timestamped_label = when(
        label.isNotNull(), struct("event_timestamp", label.alias("label"))
    )
    sessions_df = aggregate_session_totals(
        label_valid_events(events_df), acquisition=Measure(F.min, timestamped_label)
    )
    # Pre-aggregate so that each device's window partition has at most one row per week.
    device_weeks_df = sessions_df.groupBy(
        DEVICE, week_start("event_date").alias("week")
    ).agg(
        F.min("acquisition").alias("acquisition"), session_count(), *sales_aggregates()
    )
    device_window = Window.partitionBy(DEVICE)
    cohort_cols = {
        "cohort_week": F.min("week").over(device_window),
        "acquisition_channel": coalesce_to_unknown(
            F.min("acquisition").over(device_window)["label"]
        ),
    }
    cohort_weeks_df = (
        device_weeks_df.withColumns(cohort_cols)
        .groupBy(
            *cohort_cols,
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(
            count("*").alias("active_devices"),
            F.sum("sessions").alias("sessions"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy(*cohort_cols).orderBy("week_number")
    return cohort_weeks_df.select(
        *cohort_cols,
        "week_number",
        first("active_devices").over(cumulative_window).alias("cohort_devices"),
        "active_devices",
        "sessions",
        "revenue",
        F.sum("revenue").over(cumulative_window).alias("cumulative_revenue"),
    )


def aggregate_by_person_last_click(
    facts_df: DataFrame, people_df: DataFrame
) -> DataFrame:
    """Return daily channel totals using the last click across each stitched person's devices."""
    sessions_df = look_up(facts_df, people_df.select(DEVICE, "person_id"), DEVICE)
    channel = coalesce_to_direct(attribute_last_click().touch)
    return (
        find_prior_touches(
            sessions_df.withColumnRenamed("channel", "device_channel"), "person_id"
        )
        .groupBy("event_date", channel.alias("channel"))
        .agg(
            session_count(),
            count_distinct("person_id").alias("people"),
            count_if(channel != col("device_channel")).alias("relabelled_sessions"),
            *sales_aggregates(),
        )
    )


def _device_count() -> Column:
    return count_distinct(DEVICE).alias("users")


def _engaged_count() -> Column:
    return count_if("engaged").alias("engaged_sessions")
