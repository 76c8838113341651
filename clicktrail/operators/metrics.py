"""Purchase and revenue metrics, aggregated by session and by channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, when

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.aggregates import Measure, to_agg_columns, count_where, total
from clicktrail.functions.purchases import (
    is_purchase,
    is_tracked_purchase,
    clean_transaction_id,
)
from clicktrail.operators.relational import look_up
from clicktrail.operators.repair import has_device_and_date


def sales_measures(condition: Column | None = None) -> dict[str, Measure]:
    """Return purchase, revenue and shipping measures for events matching `condition` (default all).

    `shipping` sums the amounts on purchase events, with other events adding 0. `quoted_shipping`
    also includes the amounts sent on other events, such as checkout steps.
    """
    condition = lit(True) if condition is None else condition
    charged_shipping = when(is_purchase(), col("ep_shipping")).otherwise(0.0)
    return {
        "purchase_events": count_where(condition & is_purchase()),
        "shipping": total(when(condition, charged_shipping)),
        "total_revenue": total(when(condition, col("ec_purchase_revenue"))),
        "quoted_shipping": total(when(condition, col("ep_shipping"))),
    }


def add_shipping_to_revenue(sessions: DataFrame) -> DataFrame:
    """Use quoted shipping as `shipping` and add it to `total_revenue` (null if either is null)."""
    quoted_shipping = col("quoted_shipping")
    gross_revenue = col("total_revenue") + quoted_shipping
    return sessions.withColumns(
        {"shipping": quoted_shipping, "total_revenue": gross_revenue}
    )


def get_tracked_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events that have a valid `transaction_id`, with their amount as `revenue`."""
    return events.filter(is_tracked_purchase()).withColumnsRenamed(
        {"ec_transaction_id": "transaction_id", "ec_purchase_revenue": "revenue"}
    )


def events_with_session_id(treated_events: DataFrame) -> DataFrame:
    """Return events that have a date, a device id and a session id (renamed to `ga_session_id`)."""
    valid_events = treated_events.filter(
        has_device_and_date() & isnotnull("ep_ga_session_id")
    )
    return valid_events.withColumnRenamed("ep_ga_session_id", "ga_session_id")


def session_metrics(
    treated_events: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `sales_measures` and `distinct_transactions` per device and unrepaired session id."""
    transaction_count = count_distinct(clean_transaction_id(col("ec_transaction_id")))
    return (
        events_with_session_id(treated_events)
        .groupBy(DEVICE, "ga_session_id", *split_by)
        .agg(
            *to_agg_columns(sales_measures()),
            transaction_count.alias("distinct_transactions")
        )
    )


def with_distinct_transactions(
    sessions: DataFrame, treated_events: DataFrame, placeholders: Sequence[str]
) -> DataFrame:
    """Add the `distinct_transactions` session metric, shuffling only events with a transaction."""
    transaction_id = col("ec_transaction_id")
    has_valid_id = (
        transaction_id.isNotNull()
        & clean_transaction_id(transaction_id, placeholders).isNotNull()
    )
    counts = (
        events_with_session_id(treated_events.filter(has_valid_id))
        .groupBy(DEVICE, col("ga_session_id").alias("session_key"))
        .agg(count_distinct(transaction_id).alias("distinct_transactions"))
    )
    return look_up(sessions, counts, *SESSION).fillna({"distinct_transactions": 0})


def join_session_metrics(sessions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Inner join `session_metrics` output, dropping unmatched sessions such as synthetic ones."""
    return sessions.join(
        metrics.withColumnRenamed("ga_session_id", "session_key"), SESSION
    )


def total_by_channel(df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales, sessions and devices (`users`) by session date and final channel."""
    keys = ["event_date", "final_session_attribution"]
    totals = {
        "total_revenue": F.sum("total_revenue"),
        "shipping": F.sum("shipping"),
        "sessions": count_distinct(*SESSION),
        "purchases": F.sum("purchases"),
        "users": count_distinct(DEVICE),
    }
    return (
        df.groupBy(*keys, *split_by)
        .agg(*(expr.alias(name) for name, expr in totals.items()))
        .select(*keys, *totals, *split_by)
    )
