"""In-session analysis of the shopping funnel, on-site promotions and site search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, nullif, struct, trim, when

from clicktrail.columns import SESSION
from clicktrail.functions.aggregates import Measure, sum_or_zero, count_where, total
from clicktrail.functions.dates import MICROS_PER_SECOND
from clicktrail.functions.purchases import is_purchase
from clicktrail.operators.relational import look_up
from clicktrail.operators.repair import repair_selected_events
from clicktrail.operators.timeline import (
    WindowFrame,
    Timeline,
    running_max,
    running_min,
    running_sum,
)
from clicktrail.plans.session_facts import session_count, session_facts

FUNNEL_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def build_shopping_funnel(
    events_df: DataFrame, steps: tuple[str, str, str, str] = FUNNEL_EVENTS
) -> DataFrame:
    """Count the sessions per channel that reached each of the four funnel steps in order.

    Events with equal timestamps count as in order, and other events may occur between steps.
    """
    funnel_df = repair_selected_events(
        events_df, col("event_name").isin(*steps), ["event_name"]
    )
    view_time, cart_time, checkout_time, purchase_time = (
        _timestamp_if_event(step) for step in steps
    )

    # A checkout is in order if and only if, as of its timestamp, first view <= last add-to-cart.
    running_aggs = {
        "first_view": running_min(view_time, WindowFrame.THROUGH_THIS_TIME),
        "last_cart": running_max(cart_time, WindowFrame.THROUGH_THIS_TIME),
    }
    first_checkout = F.min(when(col("first_view") <= col("last_cart"), checkout_time))
    progress_df = (
        Timeline(SESSION, "event_timestamp", ["event_name"], MICROS_PER_SECOND)
        .scan(funnel_df.select(*SESSION, "event_timestamp", "event_name"), running_aggs)
        .groupBy(SESSION)
        .agg(
            F.min(view_time).isNotNull().alias("viewed"),
            (F.min(view_time) <= F.max(cart_time)).alias("carted"),
            first_checkout.isNotNull().alias("checked_out"),
            (first_checkout <= F.max(purchase_time)).alias("purchased"),
        )
    )
    stage_counts = [
        count_if(stage).alias(stage) for stage in progress_df.drop(*SESSION).columns
    ]
    return (
        session_facts(events_df)
        .join(progress_df, SESSION, "left")
        .groupBy("channel")
        .agg(session_count(), *stage_counts)
    )


def compute_promotion_credit(events_df: DataFrame) -> DataFrame:
    """Aggregate views, selections and sales by promotion.

    A purchase is attributed to the last promotion selected in its session as of the purchase time,
    or to null if there is none.
    """
    is_view, is_selection = (
        col("event_name") == f"{action}_promotion" for action in ("view", "select")
    )
    promotion_id = col("ep_promotion_id")
    detail_cols = ["event_name", "ep_promotion_id"]
    revenue = total(col("ec_purchase_revenue"))
    repaired_df = repair_selected_events(
        events_df, is_view | is_selection | is_purchase(), detail_cols, revenue=revenue
    )

    selection = when(
        is_selection & promotion_id.isNotNull(), struct("event_timestamp", promotion_id)
    )
    tiebreak_cols = [*detail_cols, "ep_ga_session_id"]
    timeline_df = Timeline(
        SESSION, "event_timestamp", tiebreak_cols, MICROS_PER_SECOND
    ).scan(
        repaired_df,
        {"last_selection": running_max(selection, WindowFrame.THROUGH_THIS_TIME)},
    )
    attributed_id = when(
        is_purchase(), col("last_selection.ep_promotion_id")
    ).otherwise(promotion_id)
    conditions = {
        "views": is_view,
        "selections": is_selection,
        "purchases": is_purchase(),
    }
    return timeline_df.groupBy(attributed_id.alias("promotion_id")).agg(
        *(
            sum_or_zero(when(cond, col("events"))).alias(name)
            for name, cond in conditions.items()
        ),
        sum_or_zero(when(is_purchase(), col("revenue"))).alias("revenue"),
    )


def summarize_search_outcomes(events_df: DataFrame) -> DataFrame:
    """Count searches, and the sessions that then refined, exited or purchased, by channel and term.

    Any event with a search term counts as a search. Terms are trimmed of spaces and lowercased.
    Outcomes cover all events strictly after a session's first search for the term, so a purchase
    is counted in full for every term searched before it.
    """
    facts_df = session_facts(
        events_df, last_event=Measure(F.max, col("event_timestamp"))
    )
    return (
        look_up(
            _get_first_searches(events_df),
            facts_df.select(*SESSION, "channel", "last_event"),
            *SESSION,
        )
        .groupBy("channel", "search_term")
        .agg(
            F.sum("searches").alias("searches"),
            session_count(),
            count_if("refined").alias("refined_sessions"),
            count_if(col("event_timestamp") == col("last_event")).alias(
                "exit_sessions"
            ),
            count_if(col("later_purchases") > 0).alias("buying_sessions"),
            F.sum("later_revenue").alias("revenue"),
        )
    )


def _get_first_searches(events_df: DataFrame) -> DataFrame:
    """Return the search count, first search time and subsequent outcomes per session and term."""
    term = col("search_term")
    repaired_df = repair_selected_events(
        events_df.withColumn(
            "search_term", nullif(lower(trim("ep_search_term")), lit(""))
        ),
        term.isNotNull() | is_purchase(),
        ["search_term"],
        purchases=count_where(is_purchase()),
        revenue=total(when(is_purchase(), col("ec_purchase_revenue"))),
    )
    # A search is refined if and only if the min or max of the later terms differs from its term.
    lookahead_aggs = {
        "least_term": running_min(term, WindowFrame.EARLIER_TIMES),
        "greatest_term": running_max(term, WindowFrame.EARLIER_TIMES),
        "later_purchases": running_sum(col("purchases"), WindowFrame.EARLIER_TIMES),
        "later_revenue": running_sum(col("revenue"), WindowFrame.EARLIER_TIMES),
    }
    is_refined = ((col("least_term") != term) | (col("greatest_term") != term)).alias(
        "refined"
    )
    first_search = F.min(
        struct("event_timestamp", is_refined, "later_purchases", "later_revenue")
    )
    tiebreak_cols = ["search_term", "event_date", "ep_ga_session_id"]
    return (
        Timeline(
            SESSION, "event_timestamp", tiebreak_cols, MICROS_PER_SECOND, backward=True
        )
        .scan(repaired_df, lookahead_aggs)
        .filter(term.isNotNull())
        .groupBy(*SESSION, term)
        .agg(F.sum("events").alias("searches"), first_search.alias("first"))
        .select(*SESSION, term, "searches", "first.*")
    )


def _timestamp_if_event(event_name: str) -> Column:
    return when(col("event_name") == event_name, col("event_timestamp"))
