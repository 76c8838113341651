"""Streaming jobs that monitor campaign traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from clicktrail.analysis.ads import landing_events, select_logged_clicks, match_landings
from clicktrail.columns import DEVICE
from clicktrail.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_to_seconds,
    floor_to_multiple,
    week_bucket,
    expand_week_buckets,
)
from clicktrail.operators.normalize import normalize_events
from clicktrail.operators.relational import filter_by_matching_keys, where_computed
from clicktrail.operators.touches import label_with_url_fallback
from clicktrail.runtime import materialize
from clicktrail.sources.tables import KeyedTable, PartitionedTable
from clicktrail.streaming.job import StreamJob

_HOURLY_KEY = ["hour_start", "channel"]
_HOURLY_COUNT_COLUMNS = ("touches", "paid_clicks", "late_touches")
_HOURLY_SCHEMA = "hour_start bigint, channel string, touches bigint, paid_clicks bigint, late_touches bigint"

_CLICK_KEY = ["gclid", "clicked_micros"]
_CLICK_MATCH_SCHEMA = "gclid string, clicked_micros bigint, landing_events bigint, first_landing_micros bigint"
_LANDING_SCHEMA = "gclid string, event_timestamp bigint, week bigint, batch string"


class HourlyTouchStream(StreamJob):
    """Counts touches by UTC event-time hour and channel, also writing late ones to `late_touches`.

    Lateness is based on each row's `received_at`, regardless of which micro-batch contains it.
    """

    sources = ("intraday_events",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_threshold_seconds: int = SECONDS_PER_HOUR,
    ):
        super().__init__(spark, folder)
        self._late_micros = late_threshold_seconds * MICROS_PER_SECOND
        bucket = week_bucket(col("hour_start"))
        self._hours = KeyedTable(
            spark, f"{folder}/hours", _HOURLY_SCHEMA, _HOURLY_KEY, bucket
        )

    def prepare(self, intraday_df: DataFrame) -> DataFrame:
        hour = floor_to_multiple(
            micros_to_seconds("event_timestamp"), SECONDS_PER_HOUR
        ).alias("hour_start")
        is_late = self._is_late()
        conditions = ~is_late, ~is_late & col("has_click_id"), is_late
        counts = (
            condition.cast("long").alias(name)
            for condition, name in zip(conditions, _HOURLY_COUNT_COLUMNS)
        )
        return _extract_intraday_touches(intraday_df).select(hour, "channel", *counts)

    def writers(self, intraday_df: DataFrame) -> dict[str, DataStreamWriter]:
        late_writer = (
            _extract_intraday_touches(intraday_df)
            .filter(self._is_late())
            .writeStream.format("parquet")
        )
        return super().writers(intraday_df) | {
            "late": late_writer.option("path", f"{self.folder}/late_touches")
        }

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._hours.merge(batch_df, _aggregate_hourly_counts, label=batch_name)

    def result(self) -> DataFrame:
        return self._hours.read()

    def _is_late(self) -> Column:
        return unix_micros("received_at") - self._late_micros > col("event_timestamp")


class ClickLandingStream(StreamJob):
    """Stores every logged click and matches it to its landing events in any arrival order."""

    sources = ("ad_click_log", "raw_events")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._landings = PartitionedTable(
            spark, f"{folder}/landings", _LANDING_SCHEMA, ["week", "batch"]
        )
        bucket = week_bucket(micros_to_seconds("clicked_micros"))
        self._matches = KeyedTable(
            spark, f"{folder}/matches", _CLICK_MATCH_SCHEMA, _CLICK_KEY, bucket
        )

    def prepare(self, click_log_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        landings_df = landing_events(normalize_events(raw_df))
        combined_df = select_logged_clicks(click_log_df).unionByName(
            landings_df, allowMissingColumns=True
        )
        timestamp_micros = coalesce("clicked_micros", "event_timestamp")
        return combined_df.withColumn(
            "week", week_bucket(micros_to_seconds(timestamp_micros))
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Match new clicks and rematch stored clicks in nearby weeks that have new landings."""
        batch_df = materialize(batch_df)
        new_landings_df = batch_df.filter(isnotnull("event_timestamp"))
        self._landings.replace(new_landings_df.withColumn("batch", lit(batch_name)))

        weeks = _include_adjacent_weeks(
            {week for (week,) in batch_df.select("week").distinct().collect()}
        )
        clicks_df = materialize(
            filter_by_matching_keys(self._matches.read(weeks), new_landings_df, "gclid")
            .select(_CLICK_KEY)
            .union(batch_df.filter(isnotnull("clicked_micros")).select(_CLICK_KEY))
            .distinct()
        )
        landings_df = filter_by_matching_keys(
            self._landings.read(week=_include_adjacent_weeks(weeks)), clicks_df, "gclid"
        )
        self._matches.upsert(match_landings(clicks_df, landings_df), clicks_df)

    def result(self) -> DataFrame:
        return self._matches.read()


def _aggregate_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_HOURLY_KEY).agg(
        *(F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
    )


def _extract_intraday_touches(intraday_df: DataFrame) -> DataFrame:
    click_id = coalesce(
        "collected_traffic_source.gclid", "collected_traffic_source.dclid"
    )
    extra_columns = ["received_at", "has_click_id"]
    normalized_df = normalize_events(
        intraday_df.withColumn("has_click_id", click_id.isNotNull()), keep=extra_columns
    )
    return (
        label_with_url_fallback(normalized_df)
        .withColumnRenamed("touch_label", "channel")
        .select(DEVICE, "event_timestamp", "event_name", "channel", *extra_columns)
        .transform(where_computed, isnotnull("event_timestamp") & isnotnull("channel"))
    )


def _include_adjacent_weeks(weeks: set[int]) -> set[int]:
    return expand_week_buckets(weeks, days_before=1, days_after=1)
