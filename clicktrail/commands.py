"""CLI entry points for the jobs. Each parameter after `spark` becomes a command-line option."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clicktrail.analysis.conversions import build_click_conversions
from clicktrail.analysis.orders import current_orders
from clicktrail.functions.dates import DateRange, format_compact_date
from clicktrail.jobs import intake
from clicktrail.jobs.conversion_upload import write_conversion_upload
from clicktrail.jobs.last_touch_snapshot import LastTouchSnapshot
from clicktrail.jobs.order_table import OrderTable
from clicktrail.jobs.report_suite import ReportSpec, publish_reports
from clicktrail.jobs.report_table import (
    ReportTable,
    run_nightly_job,
    run_pending_nightly_jobs,
)
from clicktrail.jobs.session_store import write_session_facts
from clicktrail.jobs.treated_table import TreatedTable, backfill_shards, read_treated
from clicktrail.operators.last_click import LOOKBACK_DAYS
from clicktrail.operators.normalize import normalize_events
from clicktrail.plans.rules import DEVICE_RANGE, Rules
from clicktrail.queries.catalog import Query
from clicktrail.sources import deliveries
from clicktrail.sources.export import (
    has_table,
    read_table,
    read_with_inferred_schema,
    scan_shards,
    stream_table,
)
from clicktrail.sources.tables import read_stored
from clicktrail.streaming.job import StreamJob

_ROWS_SHOWN = 50
_CELL_WIDTH = 80


def validate(spark: SparkSession, data: str, output: str) -> None:
    """Write accepted and quarantined events to a new folder; show validation results per shard."""
    raw = read_with_inferred_schema(spark, data, "raw_events")
    _show_latest_shards(intake.validate_export(raw, output))


def deduplicate(spark: SparkSession, data: str, output: str) -> None:
    """Write the deduplicated export to a new folder and show counts of dropped duplicates."""
    _show_latest_shards(
        intake.deduplicate_export(read_table(spark, data, "raw_events"), output)
    )


def load_json(spark: SparkSession, data: str, output: str, delivery: str) -> None:
    """Load JSON lines as treated events and quarantine invalid lines."""
    treated, quarantined = intake.load_json_lines(
        read_table(spark, data, "export_lines"), output, delivery
    )
    print(f"Lines loaded: {treated.count()}, quarantined: {quarantined.count()}")


def backfill(
    spark: SparkSession,
    data: str,
    treated: str,
    first: date,
    last: date,
    grouped: bool = False,
) -> None:
    """Backfill the treated table with new or corrected daily shards in the date range."""
    _show_loaded_shards(
        backfill_shards(TreatedTable(spark, treated), data, first, last, grouped)
    )


def intraday(spark: SparkSession, data: str, treated: str) -> None:
    """Load provisional events from the intraday feed for dates that have no daily shard yet."""
    feed = deliveries.intraday_delivery(read_table(spark, data, "intraday_events"))
    _show_loaded_shards(TreatedTable(spark, treated).load(feed))


def restate(spark: SparkSession, data: str, treated: str) -> None:
    """Overwrite shards of the treated table with their latest restated export."""
    exports = deliveries.restated_delivery(read_table(spark, data, "restated_events"))
    _show_loaded_shards(TreatedTable(spark, treated).load(exports))


def recover_params(spark: SparkSession, data: str, treated: str) -> None:
    """Extend the treated table with amounts and session ids sent with an unexpected value type."""
    delivery_builders = {
        "restated_events": deliveries.restated_delivery,
        "raw_events": deliveries.daily_delivery,
        "intraday_events": deliveries.intraday_delivery,
    }
    TreatedTable(spark, treated).add_recovered_params(
        *(
            build_delivery(read_table(spark, data, table))
            for table, build_delivery in delivery_builders.items()
            if has_table(spark, data, table)
        )
    )


def nightly(
    spark: SparkSession,
    data: str,
    treated: str,
    output: str,
    run_date: date,
    since: date | None = None,
) -> None:
    """Load the shard for the day before the run date and write that day's report."""
    tables = TreatedTable(spark, treated), ReportTable(spark, output)
    if since:
        run_statuses = run_pending_nightly_jobs(
            *tables, data, DateRange(since, run_date)
        )
    else:
        run_statuses = {run_date: run_nightly_job(*tables, data, run_date)}
    print(f"Nights run: {', '.join(map(str, run_statuses)) or 'none'}")
    if pending := [str(day) for day, finished in run_statuses.items() if not finished]:
        raise FileNotFoundError(
            f"No shard has arrived yet for the run on {', '.join(pending)}."
        )


def report(
    spark: SparkSession,
    treated: str,
    output: str,
    first: date,
    last: date,
    rules: Rules = DEVICE_RANGE,
    lookback_days: int = LOOKBACK_DAYS,
    history_days: int | None = None,
) -> None:
    """Build and write the channel report for the date range from the treated table."""
    rules = rules.but(lookback_days=lookback_days, history_days=history_days)
    dates = DateRange(first, last)
    events = read_treated(spark, treated, dates.with_history(rules.warm_up_days))
    ReportTable(spark, output, rules).rebuild(events, dates)


def publish(
    spark: SparkSession,
    treated: str,
    output: str,
    first: date,
    last: date,
    reports: Mapping[str, Rules],
    sentinel: str | None = None,
    placeholder_transactions: Sequence[str] | None = None,
) -> None:
    """Publish multiple reports from the treated table, each to a folder named after the report."""
    specs = {
        name: ReportSpec(rules, DateRange(first, last))
        for name, rules in reports.items()
    }
    publish_reports(spark, treated, output, specs, sentinel, placeholder_transactions)


def refresh(
    spark: SparkSession,
    data: str,
    treated: str,
    output: str,
    first: date,
    last: date,
    rules: Rules = DEVICE_RANGE,
    lookback_days: int = LOOKBACK_DAYS,
    history_days: int | None = None,
) -> None:
    """Refresh a report after `restate`. Use the same dates and options it was built with."""
    rules = rules.but(lookback_days=lookback_days, history_days=history_days)
    dates = DateRange(first, last)
    events = read_treated(spark, treated, dates.with_history(rules.warm_up_days))
    changed = deliveries.union_restated_versions(
        read_table(spark, data, "raw_events"),
        read_table(spark, data, "restated_events"),
    )
    diff = ReportTable(spark, output, rules).refresh(
        events, normalize_events(changed), dates
    )
    diff.groupBy("outcome").count().show()


def session_facts(spark: SparkSession, treated: str, output: str) -> None:
    """Rebuild the session fact table from the treated table."""
    write_session_facts(read_treated(spark, treated), output)


def snapshot(
    spark: SparkSession,
    data: str,
    output: str,
    first: date,
    last: date,
    as_of: datetime,
) -> None:
    """Merge new or changed shards in the date range into the snapshot; advance its as-of time."""
    shard_range = format_compact_date(first), format_compact_date(last)
    raw = scan_shards(spark, data, *shard_range)
    if has_table(spark, data, "restated_events"):
        restated = scan_shards(spark, data, *shard_range, table="restated_events")
        raw = deliveries.apply_restatements(raw, restated)
    LastTouchSnapshot(spark, output).merge(raw, as_of)


def orders(spark: SparkSession, data: str, output: str) -> None:
    """Upsert the back-office change feed into the current orders table."""
    OrderTable(spark, output).apply(read_table(spark, data, "order_updates"))


def conversions(
    spark: SparkSession,
    data: str,
    treated: str,
    output: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Write conversion uploads and retractions for the search ad platform."""
    orders_df = current_orders(read_table(spark, data, "order_updates"))
    conversions_df = build_click_conversions(
        orders_df, read_treated(spark, treated), lookback_days
    )
    write_conversion_upload(conversions_df, output).groupBy("action").count().show()


def stream(
    spark: SparkSession,
    job: type[StreamJob],
    data: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run or resume a streaming job."""
    streams = (
        stream_table(spark, data, table, files_per_batch) for table in job.sources
    )
    job(spark, output).run(*streams, every=every)


def query(
    spark: SparkSession, name: Query, data: str, output: str | None = None
) -> None:
    """Run a predefined query; write its result to a new folder, or show its first rows."""
    _write_or_show(name(spark, data), output)


def export(spark: SparkSession, table: str, output: str | None = None) -> None:
    """Export a table's current rows to a new, unpartitioned folder, or show its first rows."""
    _write_or_show(read_stored(spark, table), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_ROWS_SHOWN, truncate=_CELL_WIDTH)


def _show_loaded_shards(shards: list[str]) -> None:
    range_suffix = f" ({shards[0]} to {shards[-1]})" if shards else ""
    print(f"Shards loaded: {len(shards)}{range_suffix}")


def _show_latest_shards(counts: DataFrame) -> None:
    counts.orderBy("table_suffix", ascending=False).show(_ROWS_SHOWN)
