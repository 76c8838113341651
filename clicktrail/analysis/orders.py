"""Reconcile tracked purchases with back-office orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from clicktrail.columns import SESSION
from clicktrail.functions.aggregates import Measure, sum_or_zero
from clicktrail.functions.purchases import amounts_differ, is_purchase
from clicktrail.operators.metrics import get_tracked_purchases
from clicktrail.operators.repair import repair_selected_events
from clicktrail.plans.session_facts import session_facts

REVERSED_ORDER_STATUSES = ("cancelled", "refunded")
UNTRACKED = "(untracked)"


def current_orders(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, breaking ties by the highest update id."""
    latest_state = F.max(
        struct("updated_at", "update_id", "order_status", "order_total")
    )
    latest_df = updates.groupBy("transaction_id").agg(latest_state.alias("state"))
    return latest_df.select("transaction_id", "state.*")


def reconcile_orders(orders_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the reconciliation `outcome` of each transaction in `current_orders` or the events."""
    tracked_df = (
        get_tracked_purchases(events_df)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("purchase_events"),
            F.max("revenue").alias("tracked_revenue"),
        )
    )
    order_total = col("order_total")
    tracked_revenue = col("tracked_revenue")
    outcome = (
        when(isnull("purchase_events"), "untracked")
        .when(isnull("update_id"), "unknown_order")
        .when(order_total.isNull() | tracked_revenue.isNull(), "amount_missing")
        .when(amounts_differ(order_total, tracked_revenue), "amount_differs")
        .otherwise("matched")
    )
    return orders_df.join(tracked_df, "transaction_id", "full").select(
        "transaction_id",
        "order_status",
        order_total,
        zeroifnull("purchase_events").alias("purchase_events"),
        tracked_revenue,
        outcome.alias("outcome"),
    )


def is_reversed_order() -> Column:
    return col("order_status").isin(*REVERSED_ORDER_STATUSES)


def get_first_purchases(events_df: DataFrame, **measures: Measure) -> DataFrame:
    """Return the timestamp, session and `measures` of each transaction's earliest purchase event.

    Ties are broken by device, then session key, then measures, all ascending.
    """
    return (
        repair_selected_events(
            events_df, is_purchase(), ["ec_transaction_id"], **measures
        )
        .groupBy(col("ec_transaction_id").alias("transaction_id"))
        .agg(F.min(struct("event_timestamp", *SESSION, *measures)).alias("first"))
        .select("transaction_id", "first.*")
    )


def net_revenue(orders_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Sum gross and net revenue of `current_orders` by the channel of their first purchase event."""
    sales_df = get_first_purchases(events_df).join(session_facts(events_df), SESSION)
    channels_df = sales_df.select("transaction_id", "channel")
    is_reversed = is_reversed_order()
    return (
        orders_df.join(channels_df, "transaction_id", "left")
        .groupBy(coalesce("channel", lit(UNTRACKED)).alias("channel"))
        .agg(
            count("*").alias("orders"),
            count_if(is_reversed).alias("lost_orders"),
            sum_or_zero("order_total").alias("gross_revenue"),
            sum_or_zero(when(~is_reversed, col("order_total"))).alias("net_revenue"),
        )
    )
