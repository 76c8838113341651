from datetime import date
from unittest.mock import Mock

import pytest

from clicktrail import BLENDED, DEVICE_DAILY, DEVICE_RANGE, DateRange
from clicktrail.cli import main
from clicktrail.jobs.report_suite import (
    ReportSpec,
    publish_reports,
    read_published_reports,
)
from clicktrail.jobs.treated_table import TreatedTable
from clicktrail.plans.channel_report import credit_sessions
from clicktrail.queries.maintenance import publish_report_suite
from clicktrail.sources.deliveries import daily_delivery
from tests.builders import (
    DAY,
    DECEMBER,
    DIRECT,
    T,
    make_df,
    purchase,
    shuffled_writes,
    stopped_at_commit,
    values,
    visit,
    write_table,
)

PLACEHOLDER_CHANNEL = "unknown / unknown"
CHANNEL_COLUMN = "final_session_attribution"


@pytest.fixture(scope="module")
def treated_dir(spark, tmp_path_factory):
    purchases = [
        purchase(T + DAY, T + DAY, transaction=transaction_id)
        for transaction_id in ("A", "test-1")
    ]
    path = str(tmp_path_factory.mktemp("treated"))
    TreatedTable(spark, path).load(
        daily_delivery(make_df(spark, [visit(T, PLACEHOLDER_CHANNEL), *purchases]))
    )
    return path


@pytest.fixture
def lookbacks(monkeypatch):
    """Spy on `credit_sessions` and return its call list, which updates with each call."""
    credit_spy = Mock(wraps=credit_sessions)
    monkeypatch.setattr("clicktrail.plans.channel_report.credit_sessions", credit_spy)
    return credit_spy.call_args_list


def test_cli_rule_overrides_apply_to_every_report(spark, treated_dir, tmp_path):
    table_args = f"--treated {treated_dir} --output {tmp_path} --first 2025-12-02 --last 2025-12-02"
    rule_args = "--sentinel unknown --placeholder-transactions test-%,none"
    main(
        f"publish {table_args} --reports device_daily,device_range {rule_args}".split()
    )
    published_df = read_published_reports(
        spark, str(tmp_path), ["device_daily", "device_range"]
    )
    assert values(
        published_df, CHANNEL_COLUMN, "session_attribution", "purchases", by="report"
    ) == [
        (DIRECT, None, 1),
        (DIRECT, DIRECT, 2),
    ]


def test_rerun_overwrites_only_requested_report_and_dates(spark, treated_dir, tmp_path):
    suite = {
        "daily": ReportSpec(DEVICE_DAILY, DECEMBER),
        "range": ReportSpec(DEVICE_RANGE, DECEMBER),
    }
    publish_reports(spark, treated_dir, str(tmp_path), suite)
    rerun_suite = {
        "range": ReportSpec(DEVICE_RANGE, DateRange.single(date(2025, 12, 2)))
    }
    publish_reports(spark, treated_dir, str(tmp_path), rerun_suite, sentinel="unknown")

    published_df = read_published_reports(spark, str(tmp_path), suite)
    assert values(published_df, "report", CHANNEL_COLUMN, by="event_date") == [
        ("daily", PLACEHOLDER_CHANNEL),
        ("range", PLACEHOLDER_CHANNEL),
        ("daily", PLACEHOLDER_CHANNEL),
        ("range", DIRECT),
    ]


def test_suite_writes_shard_ordered_export_without_shuffle(spark, tmp_path):
    data_dir = write_table(tmp_path, "raw_events", [visit(T), visit(T + DAY)])
    with shuffled_writes() as writes_with_shuffle, stopped_at_commit(just_after=True):
        publish_report_suite(spark, data_dir)
    assert writes_with_shuffle == []


def test_reports_share_lookback_but_truncate_and_blend_independently(
    spark, tmp_path, lookbacks
):
    rows = [
        visit(T - 5 * DAY, "my-blog / referral", user="u"),
        visit(T, device="d2", user="u"),
    ]
    treated_path = str(tmp_path / "treated")
    output_path = str(tmp_path / "reports")
    TreatedTable(spark, treated_path).load(daily_delivery(make_df(spark, rows)))
    blended_rules = BLENDED.but(input_platform="WEB")
    variants = {
        "by_device": DEVICE_RANGE,
        "cut": blended_rules,
        "short": blended_rules.but(lookback_days=1, history_days=30),
        "whole": blended_rules.but(cut_at_hyphen=False),
    }
    suite = {name: ReportSpec(rules, DECEMBER) for name, rules in variants.items()}
    publish_reports(spark, treated_path, output_path, suite)
    channels = values(
        read_published_reports(spark, output_path, suite), CHANNEL_COLUMN, by="report"
    )
    assert channels == [DIRECT, "my", DIRECT, "my-blog / referral"]
    assert len(lookbacks) == 2


def test_daily_report_limits_lookback_to_active_devices(spark, tmp_path, lookbacks):
    rows = [visit(T - DAY, "a / b"), visit(T - DAY, "c / d", device="absent"), visit(T)]
    treated_path = str(tmp_path / "treated")
    output_path = str(tmp_path / "reports")
    TreatedTable(spark, treated_path).load(daily_delivery(make_df(spark, rows)))
    suite = {"daily": ReportSpec(DEVICE_DAILY, DateRange.single(date(2025, 12, 1)))}
    publish_reports(spark, treated_path, output_path, suite)
    assert values(
        read_published_reports(spark, output_path, suite), CHANNEL_COLUMN, by="report"
    ) == ["a / b"]
    assert values(lookbacks[0].args[0], "user_pseudo_id", by="start_second") == [
        "d1",
        "d1",
    ]
