"""Attribute back-office orders to paid search clicks for conversion upload to the ad platform."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, struct, when, zeroifnull

from clicktrail.analysis.orders import get_first_purchases, is_reversed_order
from clicktrail.columns import DEVICE
from clicktrail.functions.aggregates import Measure
from clicktrail.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from clicktrail.operators.last_click import LOOKBACK_DAYS
from clicktrail.operators.repair import filter_valid_events
from clicktrail.operators.timeline import WindowFrame, Timeline, running_max

UPLOAD = "upload"
RETRACT = "retract"
WITHHOLD = "withhold"


def build_click_conversions(
    orders_df: DataFrame, events_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one row per order in `current_orders` that followed a paid click, with its `action`.

    An order is matched to the latest event with a click id on the device of its first purchase
    event, at most `lookback_days` before that purchase. Ties go to the greatest click id. Touches
    from other channels do not override the click.

    An order is withheld if ad consent was denied on that click, that purchase or any duplicate of
    either. Of the remaining orders, cancelled or refunded ones are retracted and the rest uploaded.
    """
    event_time = col("event_timestamp")
    all_consented = Measure(bool_and, ~_is_ad_consent_denied())
    sales_df = get_first_purchases(events_df, consented=all_consented).join(
        orders_df, "transaction_id"
    )
    sales_df = sales_df.select(
        DEVICE,
        event_time,
        "transaction_id",
        "consented",
        "order_total",
        is_reversed_order().alias("lost"),
    )
    clicks_df = (
        filter_valid_events(events_df)
        .filter(col("gclid") != "")
        .groupBy(DEVICE, event_time)
        .agg(
            F.max(
                struct(event_time, "gclid", _is_ad_consent_denied().alias("refused"))
            ).alias("click")
        )
    )
    timeline_df = Timeline(
        [DEVICE], "event_timestamp", ["transaction_id"], MICROS_PER_SECOND
    ).scan(
        sales_df.unionByName(clicks_df, allowMissingColumns=True),
        {"last_click": running_max(col("click"), WindowFrame.THROUGH_THIS_TIME)},
    )

    click_time = col("last_click.event_timestamp")
    within_lookback = (
        event_time - click_time <= lookback_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    consent_denied = col("last_click.refused") | ~col("consented")
    return timeline_df.filter(isnotnull("transaction_id") & within_lookback).select(
        "transaction_id",
        "last_click.gclid",
        click_time.alias("click_timestamp"),
        event_time.alias("conversion_timestamp"),
        zeroifnull("order_total").alias("conversion_value"),
        when(consent_denied, WITHHOLD)
        .when(col("lost"), RETRACT)
        .otherwise(UPLOAD)
        .alias("action"),
    )


def _is_ad_consent_denied() -> Column:
    return col("privacy_info_ads_storage").eqNullSafe("No")
