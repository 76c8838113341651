"""Queries that run a table-writing job end to end and report on its output."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from clicktrail.analysis.conversions import build_click_conversions
from clicktrail.analysis.orders import current_orders, reconcile_orders
from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.dates import (
    DateRange,
    format_compact_date,
    day_before,
    to_epoch_seconds,
)
from clicktrail.functions.labels import UNAVAILABLE
from clicktrail.functions.purchases import PLACEHOLDER_TRANSACTIONS, is_purchase
from clicktrail.jobs import intake
from clicktrail.jobs.conversion_upload import write_conversion_upload
from clicktrail.jobs.last_touch_snapshot import LastTouchSnapshot
from clicktrail.jobs.order_table import OrderTable
from clicktrail.jobs.report_suite import (
    ReportSpec,
    publish_reports,
    read_published_reports,
)
from clicktrail.jobs.report_table import ReportTable, run_pending_nightly_jobs
from clicktrail.jobs.session_store import write_session_facts
from clicktrail.jobs.treated_table import TreatedTable, backfill_shards
from clicktrail.operators.normalize import (
    RECOVERED_COLUMNS,
    normalize_events,
    get_treated_columns,
)
from clicktrail.plans.rules import DEVICE_DAILY, DEVICE_RANGE, PRESETS
from clicktrail.plans.session_facts import label_valid_events, aggregate_session_totals
from clicktrail.queries import inputs
from clicktrail.queries.inputs import EVENT_COLUMNS, REPORT_DATES, RUN_DATE
from clicktrail.runtime import create_scratch_dir
from clicktrail.sources.deliveries import (
    RESTATED,
    daily_delivery,
    intraday_delivery,
    restated_delivery,
    union_restated_versions,
    apply_restatements,
)
from clicktrail.sources.export import (
    filter_by_date_range,
    read_table,
    read_with_inferred_schema,
    scan_daily_shard,
    table_path,
)
from clicktrail.sources.json_lines import LOADED

BACKFILL_SHARDS = DateRange(date(2025, 9, 1), date(2026, 1, 12))
NIGHTS = DateRange(date(2026, 1, 11), RUN_DATE)
SNAPSHOT_INSTANT = datetime(2026, 1, 13, 3, tzinfo=timezone.utc)
PUBLISHED_RANGE_PRESETS = (
    "device_range",
    "blended",
    "raw_utm",
    "blended_web_only",
    "untruncated_blended",
    "revenue_with_shipping",
)


def write_treated_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the previous day's shard into a treated table and return the stored rows."""
    table = _create_treated_table(spark)
    table.load(daily_delivery(scan_daily_shard(spark, data_dir, run_date)))
    return table.read().select(get_treated_columns())


def backfill_treated_events(
    spark: SparkSession, data_dir: str, shards: DateRange = BACKFILL_SHARDS
) -> DataFrame:
    """Backfill a treated table from a range of shards and summarize it by event date."""
    table = _create_treated_table(spark)
    backfill_shards(table, data_dir, shards.first, shards.last)
    return _summarize_table(
        table,
        ["event_date"],
        count("ep_ga_session_id").alias("with_session_id"),
        count("treated_manual_source").alias("with_source"),
    )


def nightly_attribution_run(
    spark: SparkSession, data_dir: str, run_dates: DateRange = NIGHTS
) -> DataFrame:
    """Load all earlier shards, run the nightly job for each date, and return the daily report."""
    is_historical = col("table_suffix") <= format_compact_date(
        day_before(day_before(run_dates.first))
    )
    treated_table = _create_treated_table(spark)
    report_table = ReportTable(spark, create_scratch_dir(spark, "report"))
    treated_table.load(
        daily_delivery(inputs.read_raw_events(spark, data_dir).filter(is_historical))
    )
    run_pending_nightly_jobs(treated_table, report_table, data_dir, run_dates)
    return report_table.read()


def publish_report_suite(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    dates: DateRange = REPORT_DATES,
    sentinel: str = UNAVAILABLE,
    placeholder_transactions: Sequence[str] = PLACEHOLDER_TRANSACTIONS,
) -> DataFrame:
    """Normalize the export once, then publish and return the daily report and six range reports."""
    treated_path = create_scratch_dir(spark, "treated")
    output_dir = create_scratch_dir(spark, "reports")
    TreatedTable(spark, treated_path).load(
        daily_delivery(inputs.read_raw_events(spark, data_dir))
    )
    report_specs = {
        "device_daily_report": ReportSpec(
            DEVICE_DAILY, DateRange.single(day_before(run_date))
        ),
        **{
            f"{name}_report": ReportSpec(PRESETS[name], dates)
            for name in PUBLISHED_RANGE_PRESETS
        },
    }
    publish_reports(
        spark,
        treated_path,
        output_dir,
        report_specs,
        sentinel,
        placeholder_transactions,
    )
    return read_published_reports(spark, output_dir, report_specs)


def merge_restated_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge restated shards into a treated table and summarize it by shard and event date."""
    table = _create_treated_table(spark)
    table.load(daily_delivery(inputs.read_raw_events(spark, data_dir)))
    table.load(restated_delivery(read_table(spark, data_dir, "restated_events")))
    return _summarize_table(
        table,
        ["table_suffix", "event_date", (col("origin") == RESTATED).alias("restated")],
        count("session_traffic_source_source").alias("with_native_source"),
    )


def merge_intraday_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load intraday events, then the daily shards that supersede them; summarize by shard date."""
    table = _create_treated_table(spark)
    table.load(intraday_delivery(read_table(spark, data_dir, "intraday_events")))
    table.load(daily_delivery(inputs.read_raw_events(spark, data_dir)))
    group_cols = [col("table_suffix").alias("shard_day"), "origin"]
    return _summarize_table(
        table, group_cols, count_if(is_purchase()).alias("purchases")
    )


def recover_mistyped_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add values recovered from mistyped parameters to a treated table; return affected events."""
    table = _create_treated_table(spark)
    delivery = daily_delivery(inputs.read_raw_events(spark, data_dir))
    table.load(delivery)
    table.add_recovered_params(delivery)
    recovered_count = sum(
        (isnotnull(recovered_col) & isnull(original_col)).cast("int")
        for recovered_col, original_col in RECOVERED_COLUMNS.items()
    )
    events_df = table.read().select(
        *EVENT_COLUMNS, *RECOVERED_COLUMNS, recovered_count.alias("recovered")
    )
    return events_df.filter(col("recovered") > 0)


def refresh_restated_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Write the device range report, refresh it for restated shards, and return the diff."""
    report_table = ReportTable(spark, create_scratch_dir(spark, "report"), DEVICE_RANGE)
    raw_df = filter_by_date_range(
        inputs.read_raw_events(spark, data_dir),
        dates.with_history(DEVICE_RANGE.warm_up_days),
    )
    report_table.rebuild(normalize_events(raw_df), dates)

    restated_df = read_table(spark, data_dir, "restated_events")
    return report_table.refresh(
        normalize_events(apply_restatements(raw_df, restated_df)),
        normalize_events(union_restated_versions(raw_df, restated_df)),
        dates,
    )


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session fact table and return the stored rows."""
    treated_df = inputs.treated(spark, data_dir)
    return write_session_facts(treated_df, create_scratch_dir(spark, "sessions")).read()


def last_touch_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_INSTANT
) -> DataFrame:
    """Snapshot last touches per device and user as of a day earlier, then merge the latest shard."""
    raw_df = inputs.read_raw_events(spark, data_dir)
    shard_col = col("table_suffix")
    (latest_shard,) = raw_df.agg(F.max(shard_col)).first()
    snapshot = LastTouchSnapshot(spark, create_scratch_dir(spark, "snapshot"))
    snapshot.merge(raw_df.filter(shard_col < latest_shard), as_of - timedelta(days=1))
    snapshot.merge(raw_df.filter(shard_col == latest_shard), as_of)
    return snapshot.read()


def snapshot_last_click(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_INSTANT
) -> DataFrame:
    """Attribute intraday sessions started since `as_of`, using only the snapshot as history."""
    snapshot = LastTouchSnapshot(spark, create_scratch_dir(spark, "snapshot"))
    snapshot.merge(inputs.read_raw_events(spark, data_dir), as_of)
    delivery = intraday_delivery(read_table(spark, data_dir, "intraday_events"))
    intraday_df = label_valid_events(normalize_events(delivery.events))
    attributed_df = snapshot.credit(
        aggregate_session_totals(intraday_df).filter(
            col("start_second") >= to_epoch_seconds(as_of)
        )
    )
    return attributed_df.select(
        *SESSION, "session_attribution", "basis", "purchases", "revenue"
    )


def validate_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that attribution would fail on or skip, and count issues per shard."""
    raw_df = read_with_inferred_schema(spark, data_dir, "raw_events")
    return intake.validate_export(
        raw_df, f"{create_scratch_dir(spark, 'validated')}/events"
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated export and report the impact of duplicates per shard."""
    output_path = table_path(create_scratch_dir(spark, "distinct"), "raw_events")
    return intake.deduplicate_export(
        inputs.read_raw_events(spark, data_dir), output_path
    )


def load_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON lines as treated events, quarantine invalid ones, and return each line's status."""
    lines_df = read_table(spark, data_dir, "export_lines")
    treated_df, quarantined_df = intake.load_json_lines(
        lines_df, create_scratch_dir(spark, "json"), "export"
    )
    return (
        treated_df.withColumn("status", lit(LOADED))
        .unionByName(quarantined_df, allowMissingColumns=True)
        .select(
            "file_name",
            "line_number",
            "status",
            "event_date",
            "event_timestamp",
            "user_pseudo_id",
            "event_name",
            "treated_manual_source",
            "treated_manual_medium",
            "ep_ga_session_id",
            "ep_page_title",
            "ec_purchase_revenue",
        )
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each order's current state and reconcile it with the tracked purchases."""
    order_table = OrderTable(spark, create_scratch_dir(spark, "orders"))
    order_table.apply(read_table(spark, data_dir, "order_updates"))
    return reconcile_orders(order_table.read(), inputs.treated(spark, data_dir))


def paid_click_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ad platform's uploads and retractions, and return them with the withheld orders."""
    orders_df = current_orders(read_table(spark, data_dir, "order_updates"))
    conversions_df = build_click_conversions(orders_df, inputs.treated(spark, data_dir))
    return write_conversion_upload(
        conversions_df, create_scratch_dir(spark, "conversions")
    )


def _create_treated_table(spark: SparkSession) -> TreatedTable:
    return TreatedTable(spark, create_scratch_dir(spark, "treated"))


def _summarize_table(
    table: TreatedTable, group_cols: list[Column | str], *counts: Column
) -> DataFrame:
    return (
        table.read()
        .groupBy(group_cols)
        .agg(
            count("*").alias("events"),
            count_distinct(DEVICE).alias("devices"),
            *counts,
            F.sum("ec_purchase_revenue").alias("revenue"),
        )
    )
