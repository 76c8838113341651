"""Shared input loaders and default dates for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clicktrail.analysis.ads import compute_daily_spend
from clicktrail.functions.dates import DateRange
from clicktrail.jobs.treated_table import read_treated
from clicktrail.operators.journeys import build_journey_steps
from clicktrail.operators.normalize import normalize_events, get_treated_columns
from clicktrail.plans.session_facts import (
    label_valid_events,
    session_facts,
    aggregate_session_totals,
)
from clicktrail.sources.export import (
    filter_by_date_range,
    has_table,
    read_table,
    table_path,
)

TREATED_TABLE = "treated_events"

RUN_DATE = date(2026, 1, 13)
REPORT_DATES = DateRange(date(2025, 12, 1), date(2025, 12, 31))

# Events have no unique ID, so event-level results include these columns instead.
EVENT_COLUMNS = ("user_pseudo_id", "event_timestamp", "event_name")


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def treated(
    spark: SparkSession, data_dir: str, dates: DateRange | None = None
) -> DataFrame:
    """Return treated (normalized) events, covering at least `dates` if given.

    Reads the treated table if `treated_events.parquet` exists in the data directory.
    Otherwise, normalizes the raw export on the fly.
    """
    if has_table(spark, data_dir, TREATED_TABLE):
        treated_df = read_treated(spark, table_path(data_dir, TREATED_TABLE), dates)
        return treated_df.select(get_treated_columns())
    raw_df = read_raw_events(spark, data_dir)
    return normalize_events(filter_by_date_range(raw_df, dates) if dates else raw_df)


def sessions(
    spark: SparkSession, data_dir: str, native_labels: bool = False
) -> DataFrame:
    return aggregate_session_totals(
        label_valid_events(treated(spark, data_dir)), native_labels
    )


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_facts(treated(spark, data_dir))


def steps(
    spark: SparkSession, data_dir: str, with_abandoned: bool = False
) -> DataFrame:
    return build_journey_steps(sessions(spark, data_dir), with_abandoned)


def spend(spark: SparkSession, data_dir: str) -> DataFrame:
    costs_df = read_table(spark, data_dir, "ad_costs")
    return compute_daily_spend(costs_df, read_table(spark, data_dir, "ad_campaigns"))
