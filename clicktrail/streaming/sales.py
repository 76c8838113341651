"""Streaming jobs for purchase and revenue metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clicktrail.columns import DEVICE
from clicktrail.functions.aggregates import to_agg_columns, nulls_last_sort_key
from clicktrail.functions.dates import week_bucket
from clicktrail.functions.purchases import clean_transaction_id
from clicktrail.operators.metrics import (
    events_with_session_id,
    sales_measures,
    get_tracked_purchases,
)
from clicktrail.operators.normalize import normalize_events
from clicktrail.operators.relational import filter_by_matching_keys
from clicktrail.runtime import materialize
from clicktrail.sources.tables import KeyedTable, hash_bucket
from clicktrail.streaming.job import StreamJob

_SESSION_KEY = [DEVICE, "ga_session_id"]
_TRANSACTION_TOTALS_KEY = [*_SESSION_KEY, "transaction_id"]
_SUM_COLUMNS = ("purchase_events", "shipping", "total_revenue")
_TRANSACTION_TOTALS_SCHEMA = """
    user_pseudo_id string, ga_session_id bigint, transaction_id string,
    purchase_events bigint, shipping double, total_revenue double
"""
_SESSION_METRICS_SCHEMA = """
    user_pseudo_id string, ga_session_id bigint, purchase_events bigint,
    distinct_transactions bigint, shipping double, total_revenue double
"""

# Deduplication keeps each transaction's first delivery, ordered by these columns.
_DELIVERY_ORDER_COLUMNS = ("received_at", "event_timestamp", DEVICE, "revenue")
_PURCHASE_SCHEMA = """
    transaction_id string, user_pseudo_id string, event_timestamp bigint, revenue double,
    deliveries bigint, received_at timestamp
"""


class SessionMetricsStream(StreamJob):
    """Maintains purchase, transaction, shipping and revenue totals per session.

    Distinct counts are not additive, so totals are stored per session and transaction ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        bucket = week_bucket(col("ga_session_id"))
        self._tallies = KeyedTable(
            spark,
            f"{folder}/tallies",
            _TRANSACTION_TOTALS_SCHEMA,
            _TRANSACTION_TOTALS_KEY,
            bucket,
        )
        self._metrics = KeyedTable(
            spark, f"{folder}/metrics", _SESSION_METRICS_SCHEMA, _SESSION_KEY, bucket
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return events_with_session_id(normalize_events(raw_df)).select(
            *_SESSION_KEY,
            clean_transaction_id(col("ec_transaction_id")).alias("transaction_id"),
            "event_name",
            "ep_shipping",
            "ec_purchase_revenue",
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        sum_exprs = [F.sum(column).alias(column) for column in _SUM_COLUMNS]
        batch_totals_df = batch_df.groupBy(_TRANSACTION_TOTALS_KEY).agg(
            *to_agg_columns(sales_measures())
        )
        updates_df = materialize(batch_totals_df.to(self._tallies.schema))
        buckets = self._tallies.buckets_of(updates_df)
        self._tallies.rewrite(
            buckets,
            lambda existing_df: existing_df.unionByName(updates_df)
            .groupBy(_TRANSACTION_TOTALS_KEY)
            .agg(*sum_exprs),
            batch_name,
        )
        affected_totals_df = filter_by_matching_keys(
            self._tallies.read(buckets), updates_df, *_SESSION_KEY
        )
        transaction_count = count("transaction_id").alias("distinct_transactions")
        self._metrics.upsert(
            affected_totals_df.groupBy(_SESSION_KEY).agg(transaction_count, *sum_exprs)
        )

    def result(self) -> DataFrame:
        return self._metrics.read()


class UniquePurchaseStream(StreamJob):
    """Deduplicates intraday transactions, keeping the first delivery and a delivery count."""

    sources = ("intraday_events",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key = "transaction_id"
        self._table = KeyedTable(
            spark, f"{folder}/purchases", _PURCHASE_SCHEMA, [key], hash_bucket(key)
        )

    def prepare(self, intraday_df: DataFrame) -> DataFrame:
        purchases_df = get_tracked_purchases(
            normalize_events(intraday_df, keep=["received_at"])
        )
        return purchases_df.select(
            "transaction_id", *_DELIVERY_ORDER_COLUMNS, lit(1).alias("deliveries")
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._table.merge(batch_df, _deduplicate_purchases, label=batch_name)

    def result(self) -> DataFrame:
        return self._table.read().drop("received_at")


def _deduplicate_purchases(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("transaction_id")
        .agg(
            F.min(nulls_last_sort_key(*_DELIVERY_ORDER_COLUMNS)).alias("first"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select(
            "transaction_id",
            *(f"first.{column}" for column in _DELIVERY_ORDER_COLUMNS),
            "deliveries",
        )
    )
