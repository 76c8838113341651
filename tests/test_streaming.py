"""Check that streaming matches batch results regardless of event order, batching or restarts."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clicktrail.jobs import credited_sessions
from clicktrail.queries import streams_sql
from clicktrail.sources.export import stream_table
from clicktrail.streaming.attribution import ChannelReportStream, DeviceLastClickStream
from clicktrail.streaming.campaigns import ClickLandingStream, HourlyTouchStream
from clicktrail.streaming.sales import SessionMetricsStream, UniquePurchaseStream
from tests.builders import (
    DAY,
    DIRECT,
    T,
    make_arrow_table,
    event,
    stopped_at_commit,
    stored_files_read,
    values,
    visit,
)
from tests.comparison import assert_same_rows, run_sql


def append_input_file(data_dir: Path, table: str, rows) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, data_dir / "landing")
    (data_dir / "landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def restart_job(spark, job_cls, data_dir: Path):
    streams = (
        stream_table(spark, str(data_dir), table, files_per_batch=1)
        for table in job_cls.sources
    )
    return job_cls(spark, str(data_dir / "job")).run(*streams)


@pytest.mark.parametrize(
    ("kind", "sql", "last_commit"),
    [
        (SessionMetricsStream, streams_sql.STREAM_SESSION_METRICS, 1),
        (DeviceLastClickStream, streams_sql.STREAM_DEVICE_LAST_CLICK, 3),
        (ChannelReportStream, streams_sql.STREAM_BLENDED_REPORT, 4),
        (UniquePurchaseStream, streams_sql.STREAM_UNIQUE_PURCHASES, 1),
        (HourlyTouchStream, streams_sql.STREAM_HOURLY_TOUCHES, 1),
        (ClickLandingStream, streams_sql.STREAM_CLICK_LANDINGS, 1),
    ],
    ids=["metrics", "last click", "report", "purchases", "touches", "landings"],
)
def test_crash_recovery_with_out_of_order_data(
    spark, dirty_dir, tmp_path, kind, sql, last_commit
):
    def append_input_fraction(start, end):
        for table in kind.sources:
            rows = pq.read_table(Path(dirty_dir, f"{table}.parquet"))
            append_input_file(
                tmp_path, table, rows[int(start * len(rows)) : int(end * len(rows))]
            )

    append_input_fraction(0, 0.5)
    restart_job(spark, kind, tmp_path)
    append_input_fraction(0.5, 0.99)
    with stopped_at_commit(last_commit, just_after=True):
        restart_job(spark, kind, tmp_path)
    append_input_fraction(0.99, 1)
    result = restart_job(spark, kind, tmp_path).toArrow()

    assert_same_rows(result, run_sql(sql, dirty_dir))
    if kind is HourlyTouchStream:
        late_touches = spark.read.parquet(str(tmp_path / "job" / "late_touches"))
        assert late_touches.count() == sum(result["late_touches"].to_pylist()) > 0


def test_running_job_processes_new_files(spark, tmp_path):
    append_input_file(tmp_path, "raw_events", make_arrow_table([visit(T, revenue=1.0)]))
    job = SessionMetricsStream(spark, str(tmp_path / "job"))
    (query,) = job.start(
        stream_table(spark, str(tmp_path), "raw_events"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert values(job.result(), "total_revenue", by="ga_session_id") == [1.0]
        append_input_file(
            tmp_path, "raw_events", make_arrow_table([visit(T, revenue=2.0)])
        )
        # The first call may return on a trigger that listed the directory before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert values(job.result(), "total_revenue", by="ga_session_id") == [3.0]
    finally:
        query.stop()


def test_late_id_merges_synthetic_session_and_moves_touch_outside_lookback(
    spark, tmp_path
):
    def run_batch(*rows):
        append_input_file(tmp_path, "raw_events", make_arrow_table(list(rows)))
        result = restart_job(spark, DeviceLastClickStream, tmp_path)
        return values(result, "session_key", "session_attribution", by="session_key")

    earlier_ts, later_ts = T - 20 * DAY, T + 25 * DAY
    assert run_batch(visit(earlier_ts), event(T, None, "a / a"), visit(later_ts)) == [
        (earlier_ts, DIRECT),
        (T, "a / a"),
        (later_ts, "a / a"),
    ]
    assert run_batch(event(T + 5000, earlier_ts)) == [
        (earlier_ts, DIRECT),
        (later_ts, DIRECT),
    ]
    assert run_batch(event(device=None)) == [(earlier_ts, DIRECT), (later_ts, DIRECT)]


def test_late_sign_in_reattributes_other_device_and_clears_stale_date(spark, tmp_path):
    def run_batch(*rows):
        append_input_file(tmp_path, "raw_events", make_arrow_table(list(rows)))
        result = restart_job(spark, ChannelReportStream, tmp_path)
        rows = values(
            result, "event_date", "final_session_attribution", by="event_date"
        )
        return [(event_date.day, channel) for event_date, channel in rows]

    rows = visit(T + DAY, "a / a"), visit(T + 20 * DAY, device="laptop", user="u")
    assert run_batch(*rows) == [(2, "a / a"), (21, DIRECT)]
    assert run_batch(event(T, T + DAY, user="u")) == [(1, DIRECT), (21, "a / a")]


def test_late_event_is_processed_without_full_history_scan(
    spark, tmp_path, monkeypatch
):
    weeks = range(T - 140 * DAY, T + 141 * DAY, 7 * DAY)
    other_visits = [visit(ts + DAY, "x / x", device="other") for ts in weeks]
    laptop_visits = [visit(ts + 2 * DAY, device="laptop", user="u") for ts in weeks]
    append_input_file(
        tmp_path, "raw_events", make_arrow_table(other_visits + laptop_visits)
    )
    restart_job(spark, ChannelReportStream, tmp_path)

    def spy_credit_sessions(sessions, rules):
        credited_devices.extend(row.user_pseudo_id for row in sessions.collect())
        return original_credit_sessions(sessions, rules)

    credited_devices = []
    original_credit_sessions = credited_sessions.credit_sessions
    monkeypatch.setattr(credited_sessions, "credit_sessions", spy_credit_sessions)
    append_input_file(
        tmp_path, "raw_events", make_arrow_table([visit(T, "late / ad", user="u")])
    )
    with stored_files_read() as files:
        report = restart_job(spark, ChannelReportStream, tmp_path)

    def get_partitions_read(table):
        return set(re.findall(rf"/job/{table}/\w+=([^/]+)", " ".join(files)))

    inherited = report.filter("final_session_attribution = 'late / ad'")
    days = [
        event_date.day
        for event_date in values(inherited, "event_date", by="event_date")
    ]
    assert days == [1, 3, 10, 17, 24, 31]
    assert set(credited_devices) == {"d1", "laptop"} and len(credited_devices) <= 12
    assert get_partitions_read("events") == {"2025-12-01"}
    assert len(get_partitions_read("key_days")) == 1
    assert (
        len(get_partitions_read("credited")) <= 6
        and len(get_partitions_read("sessions")) <= 11
    )
