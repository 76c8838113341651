"""Channel report tables: the nightly job and incremental refresh after shards are restated."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.dates import (
    SECONDS_PER_DAY,
    DateRange,
    format_compact_date,
    day_before,
)
from clicktrail.functions.purchases import amounts_differ
from clicktrail.jobs.treated_table import TreatedTable
from clicktrail.operators.relational import flag_candidates
from clicktrail.operators.revisions import (
    collect_distinct_dates,
    get_change_scope_from_events,
    with_base_session_key,
)
from clicktrail.plans.channel_report import channel_report, filter_report_events
from clicktrail.plans.rules import DEVICE_DAILY, Rules
from clicktrail.runtime import materialize
from clicktrail.sources.deliveries import DAILY, RESTATED, daily_delivery
from clicktrail.sources.export import scan_daily_shard
from clicktrail.sources.tables import PartitionedTable

_AMOUNT_COLUMNS = ("total_revenue", "shipping")
_COUNT_COLUMNS = ("sessions", "purchases", "users")
MEASURES = (*_AMOUNT_COLUMNS, *_COUNT_COLUMNS)


class RefreshScope(NamedTuple):
    """The report dates `affected` by a change, and the event dates `needed` to recompute them."""

    affected: list[date]
    needed: list[date]


class ReportTable(PartitionedTable):
    """A channel report computed with `rules`, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEVICE_DAILY):
        schema = (
            "event_date date, final_session_attribution string, total_revenue double, "
            "shipping double, sessions bigint, purchases bigint, users bigint"
        )
        if rules.show_device_label:
            schema += ", session_attribution string"
        super().__init__(spark, path, schema, ["event_date"], small_partitions=True)
        self.rules = rules

    def rebuild(
        self, treated: DataFrame, dates: DateRange, metadata: dict | None = None
    ) -> None:
        """Compute the report for `dates` and overwrite those partitions."""
        self.replace(
            channel_report(treated, dates, self.rules), {"event_date": dates}, metadata
        )

    def refresh(
        self, treated: DataFrame, changed_events: DataFrame, dates: DateRange
    ) -> DataFrame:
        """Incrementally refresh a report that was built for `dates` and return the diff.

        Args:
            treated: All current events.
            changed_events: The events added or removed since the report was built, or any superset
                of them, such as both versions of the restated shards.

        Returns:
            The diff from `compare_reports`. Only dates with changes are rewritten.
        """
        stored = self.read(event_date=dates)
        scope = compute_refresh_scope(treated, changed_events, dates, self.rules)
        is_affected, is_needed = (
            col("event_date").isin(scope_dates) for scope_dates in scope
        )
        recomputed = channel_report(
            treated.filter(is_needed), dates, self.rules
        ).filter(is_affected)
        diff = materialize(
            compare_reports(stored, stored.filter(~is_affected).union(recomputed))
        )

        outcome = col("outcome")
        if changed_dates := collect_distinct_dates(diff.filter(outcome != "same")):
            refreshed = diff.filter(
                col("event_date").isin(changed_dates) & (outcome != "removed")
            )
            self.replace(refreshed, clear={"event_date": changed_dates})
        return diff


def run_nightly_job(
    treated_table: TreatedTable,
    report_table: ReportTable,
    data_dir: str,
    run_date: date,
) -> bool:
    """Load the previous day's shard, then compute and write that day's report.

    The report ignores later shards, so rerunning a past date produces the same rows.

    Returns:
        True if the run is complete, or False if its shard has not arrived yet.
    """
    report_day = DateRange.single(day_before(run_date))
    shard = format_compact_date(report_day.last)
    treated_table.load(
        daily_delivery(scan_daily_shard(treated_table.spark, data_dir, run_date))
    )
    is_complete = treated_table.shards().get(shard) in (DAILY, RESTATED)
    history = treated_table.read(
        report_day.with_history(report_table.rules.warm_up_days)
    )
    history = history.filter(col("table_suffix") <= shard)
    if not report_table.rules.blend_users:
        history = prune_inactive_devices(history, report_day)
    report_table.rebuild(history, report_day, {str(run_date): is_complete})
    return is_complete


def run_pending_nightly_jobs(
    treated_table: TreatedTable,
    report_table: ReportTable,
    data_dir: str,
    run_dates: DateRange,
) -> dict[date, bool]:
    """Run the incomplete nightly jobs in date order and return the completion status of each."""
    completion_by_date = report_table.notes()
    return {
        run_date: run_nightly_job(treated_table, report_table, data_dir, run_date)
        for run_date in run_dates
        if not completion_by_date.get(str(run_date))
    }


def compute_refresh_scope(
    treated: DataFrame, changed_events: DataFrame, dates: DateRange, rules: Rules
) -> RefreshScope:
    """Find the report dates that `changed_events` affect and the event dates they depend on."""
    combined = treated.withColumn("changed", lit(False)).unionByName(
        changed_events.withColumn("changed", lit(True)), allowMissingColumns=True
    )
    # Computing the change scope takes several passes, but only needs the first and last event
    # of each key.
    timestamp_col = "event_timestamp_seconds"
    events = materialize(
        with_base_session_key(filter_report_events(combined, dates, rules))
        .groupBy(*SESSION, "event_date")
        .agg(
            bool_or("changed").alias("changed"),
            array(F.min(timestamp_col), F.max(timestamp_col)).alias(timestamp_col),
        )
        .withColumn(timestamp_col, explode(timestamp_col))
    )
    change_scope = get_change_scope_from_events(events, col("changed"))
    if change_scope is None:
        return RefreshScope([], [])
    lookback = rules.lookback_days * SECONDS_PER_DAY
    affected_events = events.filter(change_scope.reaches(col(timestamp_col), lookback))
    affected_dates = collect_distinct_dates(affected_events.filter(dates.covers()))

    # Sessions on the affected dates, and the sessions they inherit attribution from, must be read
    # in full, whichever dates their events fall on.
    report_events = events.filter(col("event_date").isin(affected_dates))
    start, end = report_events.agg(
        F.min(timestamp_col) - lookback, F.max(timestamp_col)
    ).first()
    input_scope = get_change_scope_from_events(
        events, col(timestamp_col).between(start, end)
    )
    return RefreshScope(
        affected_dates,
        collect_distinct_dates(input_scope.events) if input_scope else [],
    )


def compare_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two reports with a full outer join.

    Each row has the new values, the old revenue and session count, and an `outcome` of `added`,
    `removed`, `changed` or `same`.
    """
    join_keys = [column for column in new_df.columns if column not in MEASURES]
    has_changed = lit(False)
    for name in _AMOUNT_COLUMNS:
        has_changed |= amounts_differ(col(name), col(f"old_{name}"))
    for name in _COUNT_COLUMNS:
        has_changed |= col(name) != col(f"old_{name}")
    outcome = (
        when(isnull("old_sessions"), "added")
        .when(isnull("sessions"), "removed")
        .when(has_changed, "changed")
        .otherwise("same")
    )
    joined = new_df.join(
        old_df.withColumnsRenamed({name: f"old_{name}" for name in MEASURES}),
        join_keys,
        "full",
    )
    return joined.select(
        *new_df.columns, outcome.alias("outcome"), "old_total_revenue", "old_sessions"
    )


def prune_inactive_devices(events: DataFrame, dates: DateRange) -> DataFrame:
    """Filter out most devices with no events on `dates`. Remaining devices keep all their events.

    An inactive device has no session to report, and can only affect attribution through a
    signed-in user.
    """
    device_hash = xxhash64(DEVICE)
    flagged = flag_candidates(
        events, "_seen", device_hash, events.filter(dates.covers()).select(device_hash)
    )
    return flagged.filter("_seen").drop("_seen")
