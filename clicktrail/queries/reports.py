"""Channel attribution reports and their variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clicktrail.analysis import audits
from clicktrail.functions.dates import DateRange, day_before
from clicktrail.operators.last_click import LOOKBACK_DAYS
from clicktrail.operators.normalize import normalize_events
from clicktrail.plans import channel_report as plan
from clicktrail.plans.rules import BLENDED, DEVICE_DAILY, DEVICE_RANGE, PRESETS, Rules
from clicktrail.queries import inputs
from clicktrail.queries.inputs import REPORT_DATES, RUN_DATE
from clicktrail.sources.deliveries import union_intraday_events
from clicktrail.sources.export import filter_by_date_range, read_table

BACKFILL_DATES = DateRange(date(2025, 12, 1), date(2026, 1, 7))
EXTENDED_DATES = DateRange(date(2025, 6, 1), date(2025, 12, 28))


def device_daily_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the previous day's web sessions, users, purchases and revenue by device last click."""
    return _report(
        spark, data_dir, DateRange.single(day_before(run_date)), DEVICE_DAILY
    )


def device_daily_backfill(
    spark: SparkSession, data_dir: str, dates: DateRange = BACKFILL_DATES
) -> DataFrame:
    """Backfill the daily report. Unlike daily runs, this includes session revenue after midnight."""
    return _report(spark, data_dir, dates, DEVICE_DAILY)


def device_range_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Build the device-level last-click web report, with UTM parameters as a fallback."""
    return _report(spark, data_dir, dates, DEVICE_RANGE)


def blended_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Build the web report with attribution across a signed-in user's apps and devices."""
    return _report(spark, data_dir, dates, BLENDED)


def extended_history_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXTENDED_DATES,
    history_days: int = 90,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build a multi-month blended report, reading history beyond the lookback window."""
    rules = BLENDED.but(history_days=history_days, lookback_days=lookback_days)
    return _report(spark, data_dir, dates, rules)


def raw_utm_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Build the device range report using only UTM parameters from undecoded URLs as touchpoints."""
    return _report(spark, data_dir, dates, PRESETS["raw_utm"])


def last_non_direct_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Build the device range report using last non-direct click attribution."""
    return _report(spark, data_dir, dates, PRESETS["last_non_direct"])


def revenue_with_shipping_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Build the device range report with shipping included in revenue."""
    return _report(spark, data_dir, dates, PRESETS["revenue_with_shipping"])


def blended_web_only_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Build the blended report without app events, so only web sessions contribute touchpoints."""
    return _report(spark, data_dir, dates, PRESETS["blended_web_only"])


def untruncated_blended_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Build the blended report without truncating channel labels at the first hyphen."""
    return _report(spark, data_dir, dates, PRESETS["untruncated_blended"])


def corrected_blended_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Build the blended report with full labels, deduplicated sessions and repaired-event revenue."""
    return _report(spark, data_dir, dates, PRESETS["corrected_blended"])


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full export by date and final channel, using the daily rules."""
    return plan.channel_report(inputs.treated(spark, data_dir), rules=DEVICE_DAILY)


def channel_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full export by date, final channel and device label, using the range rules."""
    return plan.channel_report(inputs.treated(spark, data_dir), rules=DEVICE_RANGE)


def intraday_channel_report(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Build today's provisional daily report from the daily shards and intraday events."""
    dates = DateRange.single(today)
    intraday_df = read_table(spark, data_dir, "intraday_events")
    raw_df = union_intraday_events(inputs.read_raw_events(spark, data_dir), intraday_df)
    treated_df = normalize_events(
        filter_by_date_range(raw_df, dates.with_history(DEVICE_DAILY.warm_up_days))
    )
    return plan.channel_report(treated_df, dates, DEVICE_DAILY)


def attribution_disagreements(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Return sessions whose user-level and device-level last clicks differ, with their revenue."""
    return audits.find_identity_mismatches(
        _read_treated_with_lookback(spark, data_dir, dates, BLENDED), dates
    )


def report_variant_comparison(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Compare each channel's totals under the daily, range and blended rules."""
    variants = {"daily": DEVICE_DAILY, "range": DEVICE_RANGE, "blended": BLENDED}
    return audits.compare_attribution_rules(
        _read_treated_with_lookback(spark, data_dir, dates, BLENDED), dates, variants
    )


def revenue_leakage_audit(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Return tracked web revenue that the range report drops or double-counts, by day and cause."""
    return audits.audit_revenue_leakage(
        _read_treated_with_lookback(spark, data_dir, dates, DEVICE_RANGE), dates
    )


def hyphen_cut_audit(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Return the channels that the blended report truncates or merges, with the affected revenue."""
    return audits.audit_hyphen_truncation(
        _read_treated_with_lookback(spark, data_dir, dates, BLENDED), dates
    )


def _read_treated_with_lookback(
    spark: SparkSession, data_dir: str, dates: DateRange, rules: Rules
) -> DataFrame:
    return inputs.treated(spark, data_dir, dates.with_history(rules.warm_up_days))


def _report(
    spark: SparkSession, data_dir: str, dates: DateRange, rules: Rules
) -> DataFrame:
    return plan.channel_report(
        _read_treated_with_lookback(spark, data_dir, dates, rules), dates, rules
    )
