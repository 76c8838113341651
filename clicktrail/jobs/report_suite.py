"""Publish multiple channel reports together from the stored treated table."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicktrail.functions.dates import DateRange
from clicktrail.jobs.report_table import MEASURES, ReportTable, prune_inactive_devices
from clicktrail.jobs.treated_table import read_treated
from clicktrail.plans.channel_report import build_channel_reports
from clicktrail.plans.rules import Rules
from clicktrail.sources.tables import read_stored


class ReportSpec(NamedTuple):
    """A report's rules and the date range to publish."""

    rules: Rules
    dates: DateRange


def publish_reports(
    spark: SparkSession,
    treated_path: str,
    output_dir: str,
    reports: Mapping[str, ReportSpec],
    sentinel: str | None = None,
    placeholder_transactions: Sequence[str] | None = None,
) -> None:
    """Write each report to the table `<output_dir>/<name>`, overwriting its date range.

    Other dates and reports are left unchanged. Reports with the same dates and sessions share one
    pass over the events, and produce the same rows as if they were run separately.

    Args:
        treated_path: Path to the treated table. The raw export is not read.
        sentinel: The shop's placeholder value for an unknown source or medium.
        placeholder_transactions: LIKE patterns matching the shop's invalid transaction IDs. As with
            `sentinel`, this overrides every report's rules; if omitted, each keeps its own setting.
    """
    overrides = {}
    if sentinel is not None:
        overrides["sentinel"] = sentinel
    if placeholder_transactions is not None:
        overrides["placeholder_transactions"] = tuple(placeholder_transactions)
    variants_by_dates = defaultdict(dict)
    for name, (rules, dates) in reports.items():
        variants_by_dates[dates][name] = rules.but(**overrides)

    for dates, variants in variants_by_dates.items():
        history_days = max(rules.warm_up_days for rules in variants.values())
        events = read_treated(spark, treated_path, dates.with_history(history_days))
        if len(dates) == 1 and not any(
            rules.blend_users for rules in variants.values()
        ):
            events = prune_inactive_devices(events, dates)
        for name, report_df in build_channel_reports(events, dates, variants).items():
            table = ReportTable(spark, f"{output_dir}/{name}", variants[name])
            table.replace(report_df, clear={"event_date": dates})


def read_published_reports(
    spark: SparkSession, output_dir: str, names: Iterable[str]
) -> DataFrame:
    """Union the named reports into one DataFrame, with each report's name in a `report` column.

    `session_attribution` is null for reports that are not grouped by the device-level label.
    """

    def read_report(name: str) -> DataFrame:
        df = read_stored(spark, f"{output_dir}/{name}")
        if "session_attribution" not in df.columns:
            df = df.withColumn("session_attribution", lit(None).cast("string"))
        label_cols = "final_session_attribution", "session_attribution"
        return df.select(
            lit(name).alias("report"), "event_date", *label_cols, *MEASURES
        )

    return reduce(DataFrame.union, map(read_report, names))
