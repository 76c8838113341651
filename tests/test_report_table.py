from datetime import date
from unittest.mock import Mock

import pytest

from clicktrail import BLENDED, DEVICE_DAILY, DateRange, channel_report
from clicktrail.jobs.report_table import (
    ReportTable,
    compute_refresh_scope,
    run_nightly_job,
    run_pending_nightly_jobs,
)
from clicktrail.jobs.treated_table import TreatedTable
from tests.builders import (
    DAY,
    DECEMBER,
    DIRECT,
    T,
    event,
    get_input_files,
    purchase,
    stopped_at_commit,
    treated,
    values,
    visit,
    write_table,
)
from tests.comparison import assert_same_rows

CHANNEL_COLUMN = "final_session_attribution"


def test_nightly_jobs_resume_after_crash_and_ignore_later_shards(spark, tmp_path):
    rows = [
        visit(T),
        visit(T + 9, "late / ad", table_suffix="20251202"),
        visit(T + DAY),
    ]
    data_dir = write_table(tmp_path, "raw_events", rows)
    treated_table = TreatedTable(spark, f"{data_dir}/treated")
    report_table = ReportTable(spark, f"{data_dir}/report")
    run_dates = DateRange(date(2025, 12, 2), date(2025, 12, 3))

    with stopped_at_commit(4):
        run_pending_nightly_jobs(treated_table, report_table, data_dir, run_dates)
    assert run_pending_nightly_jobs(
        treated_table, report_table, data_dir, run_dates
    ) == {run_dates.last: True}
    assert (
        run_pending_nightly_jobs(treated_table, report_table, data_dir, run_dates) == {}
    )
    run_nightly_job(treated_table, report_table, data_dir, run_dates.first)
    assert values(
        report_table.read(), "event_date", CHANNEL_COLUMN, "sessions", by="event_date"
    ) == [
        (date(2025, 12, 1), DIRECT, 1),
        (date(2025, 12, 2), "late / ad", 1),
    ]


def test_nightly_job_stays_pending_until_shard_arrives(spark, tmp_path):
    data_dir = write_table(tmp_path, "raw_events", [])
    run_date = date(2025, 12, 2)
    treated_table = TreatedTable(spark, f"{data_dir}/treated")
    report_table = ReportTable(spark, f"{data_dir}/report")
    assert run_pending_nightly_jobs(
        treated_table, report_table, data_dir, DateRange.single(run_date)
    ) == {run_date: False}
    write_table(tmp_path, "raw_events", [visit(T)])
    assert run_pending_nightly_jobs(
        treated_table, report_table, data_dir, DateRange.single(run_date)
    ) == {run_date: True}
    assert report_table.read().count() == 1


@pytest.mark.parametrize(
    ("rules", "devices", "channel"),
    [
        (DEVICE_DAILY, ["d1", "d1"], "own / ad"),
        (BLENDED, ["d1", "absent", "d1"], "other / ad"),
    ],
)
def test_nightly_job_includes_inactive_devices_only_when_blending(
    spark, tmp_path, rules, devices, channel
):
    same_device_visit = visit(T - 2 * DAY, "own / ad")
    cross_device_visit = visit(T - DAY, "other / ad", user="u")
    prior_visits = [
        same_device_visit,
        cross_device_visit | {"user_pseudo_id": "absent"},
    ]
    rows = [
        row | {"table_suffix": "20251201"}
        for row in [*prior_visits, visit(T, user="u")]
    ]
    data_dir = write_table(tmp_path, "raw_events", rows)
    report_table = ReportTable(spark, f"{data_dir}/report", rules)
    report_table.rebuild = Mock(wraps=report_table.rebuild)
    run_nightly_job(
        TreatedTable(spark, f"{data_dir}/treated"),
        report_table,
        data_dir,
        date(2025, 12, 2),
    )
    assert values(report_table.rebuild.call_args.args[0], "user_pseudo_id") == devices
    assert values(report_table.read(), CHANNEL_COLUMN, by="event_date") == [channel]


def test_refresh_propagates_changes_across_dates_and_devices(spark, tmp_path):
    unchanged_rows = [
        visit(T + 5 * DAY, user="u"),
        event(T + 10 * DAY, 77, device="reopened tab"),
        purchase(T + 28 * DAY, 88, device="unrelated"),
    ]
    deleted_rows = [visit(T + DAY, device="erased")]
    inserted_rows = [
        visit(T - 20 * DAY, "late / ad", user="u", device="phone", platform="IOS"),
        event(T - 20 * DAY, 77, device="reopened tab"),
    ]
    report_table = ReportTable(spark, str(tmp_path), BLENDED)
    report_table.rebuild(treated(spark, unchanged_rows + deleted_rows), DECEMBER)
    unaffected_files = get_input_files(report_table.read(), "2025-12-29")
    current_df = treated(spark, unchanged_rows + inserted_rows)
    changed_df = treated(spark, deleted_rows + inserted_rows)

    diff_df = report_table.refresh(current_df, changed_df, DECEMBER)
    assert values(
        diff_df, "event_date", CHANNEL_COLUMN, "outcome", by="event_date"
    ) == [
        (date(2025, 12, 2), DIRECT, "removed"),
        (date(2025, 12, 6), DIRECT, "removed"),
        (date(2025, 12, 6), "late / ad", "added"),
        (date(2025, 12, 11), DIRECT, "removed"),
        (date(2025, 12, 29), DIRECT, "same"),
    ]
    assert_same_rows(report_table.read(), channel_report(current_df, DECEMBER, BLENDED))
    assert get_input_files(report_table.read(), "2025-12-29") == unaffected_files

    files_before_rerun = set(tmp_path.rglob("*"))
    assert set(
        values(
            report_table.refresh(current_df, changed_df, DECEMBER),
            "outcome",
            by="outcome",
        )
    ) == {"same"}
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_refresh_scope_ends_at_lookback_boundary(spark):
    changed_event = visit(T - 20 * DAY, "late / ad")
    events_df = treated(
        spark, [changed_event, visit(T + 10 * DAY), visit(T + 11 * DAY)]
    )
    scope = compute_refresh_scope(
        events_df, treated(spark, [changed_event]), DECEMBER, BLENDED
    )
    assert scope.affected == [date(2025, 12, 11)]


def test_refresh_reads_only_dates_with_events_from_attribution_candidates(spark):
    changed_event = visit(T + 20 * DAY)
    candidate_events = [event(T + 19 * DAY, 7, "a / a"), event(T + 2 * DAY, 7)]
    events_df = treated(
        spark,
        [changed_event, *candidate_events, visit(T + 10 * DAY), visit(T + 29 * DAY)],
    )
    scope = compute_refresh_scope(
        events_df,
        treated(spark, [changed_event]),
        DECEMBER,
        BLENDED.but(lookback_days=3),
    )
    assert [day.day for day in scope.needed] == [3, 20, 21]
