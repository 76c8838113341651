"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.runtime import create_scratch_dir
from clicktrail.sources.export import stream_table
from clicktrail.streaming.attribution import ChannelReportStream, DeviceLastClickStream
from clicktrail.streaming.campaigns import ClickLandingStream, HourlyTouchStream
from clicktrail.streaming.job import StreamJob
from clicktrail.streaming.sales import SessionMetricsStream, UniquePurchaseStream


def stream_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each session's purchases, shipping and revenue as events arrive."""
    return _run_streaming_job(SessionMetricsStream, spark, data_dir)


def stream_device_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-click attribution for each session.

    Results are updated when late events change a session or the one it inherits its label from.
    """
    return _run_streaming_job(DeviceLastClickStream, spark, data_dir)


def stream_blended_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the blended report for all dates as shards and late events arrive."""
    return _run_streaming_job(ChannelReportStream, spark, data_dir)


def stream_unique_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate intraday transactions repeated by redeliveries or receipt page reloads."""
    return _run_streaming_job(UniquePurchaseStream, spark, data_dir)


def stream_hourly_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intraday touches per hour and channel, with a separate count for late arrivals."""
    return _run_streaming_job(HourlyTouchStream, spark, data_dir)


def stream_click_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every paid click to its landing events, to identify clicks that have none."""
    return _run_streaming_job(ClickLandingStream, spark, data_dir)


def _run_streaming_job(
    kind: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = kind(spark, create_scratch_dir(spark, "stream"))
    return job.run(*(stream_table(spark, data_dir, table) for table in job.sources))
