"""Streaming attribution jobs that update earlier results when late events arrive."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.columns import SESSION
from clicktrail.jobs.credited_sessions import CreditedSessionStore
from clicktrail.jobs.report_table import ReportTable
from clicktrail.jobs.session_store import REBUILD_COLUMNS
from clicktrail.operators.last_click import LOOKBACK_DAYS
from clicktrail.operators.normalize import normalize_events, get_treated_columns
from clicktrail.plans.channel_report import (
    aggregate_report_totals,
    resolve_final_labels,
)
from clicktrail.plans.rules import BLENDED, Rules
from clicktrail.streaming.job import StreamJob


class DeviceLastClickStream(StreamJob):
    """Maintains one row per session with its device-level last-click attribution."""

    def __init__(
        self, spark: SparkSession, folder: str, lookback_days: int = LOOKBACK_DAYS
    ):
        super().__init__(spark, folder)
        rules = Rules(input_platform=None, lookback_days=lookback_days)
        self._credited = CreditedSessionStore(spark, folder, rules)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return normalize_events(raw_df).select(*REBUILD_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self._credited.add(batch_df, batch_name)

    def result(self) -> DataFrame:
        attribution_columns = "session_attribution", "basis", "session_attribution_date"
        return self._credited.read().select(
            *SESSION, "event_date", *attribution_columns
        )


class ChannelReportStream(StreamJob):
    """Stores all normalized events and maintains a channel report covering every date."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = BLENDED):
        if rules.distinct_transactions:
            raise ValueError(
                "Stored session summaries count purchase events, not transactions."
            )
        super().__init__(spark, folder)
        self._rules = rules
        self._credited = CreditedSessionStore(
            spark, folder, rules, get_treated_columns()
        )
        self._report = ReportTable(spark, f"{folder}/report", rules)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return normalize_events(raw_df)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Store the batch and recompute totals for affected dates from the attributed sessions."""
        if affected_dates := self._credited.add(batch_df, batch_name):
            sessions_df = resolve_final_labels(
                self._credited.read(affected_dates), self._rules
            )
            self._report.replace(
                aggregate_report_totals(sessions_df, self._rules),
                clear={"event_date": affected_dates},
            )

    def result(self) -> DataFrame:
        return self._report.read()
