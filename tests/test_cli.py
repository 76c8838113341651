from datetime import datetime, timezone

import pytest

from clicktrail import read_stored
from clicktrail.cli import main
from tests.builders import DAY, DIRECT, T, param, purchase, values, visit, write_table

DATE_ARGS = "--first 2025-12-01 --last 2025-12-02"


def test_end_to_end_from_export_to_refreshed_report(spark, tmp_path, capsys):
    write_table(tmp_path, "raw_events", [visit(T, "a / a"), visit(T + DAY)])
    restatement = visit(T, exported_at=datetime(2025, 12, 5, tzinfo=timezone.utc))
    write_table(tmp_path, "restated_events", [restatement])
    data_arg = f"--data {tmp_path}"
    treated_arg = f"--treated {tmp_path}/treated"
    report_args = (
        f"{treated_arg} --output {tmp_path}/report {DATE_ARGS} --rules blended"
    )

    def read_channels():
        report_df = read_stored(spark, f"{tmp_path}/report")
        return values(report_df, "final_session_attribution", by="event_date")

    main(f"backfill {data_arg} {treated_arg} {DATE_ARGS} --grouped yes".split())
    assert "Shards loaded: 2 (20251201 to 20251202)" in capsys.readouterr().out
    main(f"report {report_args}".split())
    assert read_channels() == ["a / a", "a / a"]

    main(f"restate {data_arg} {treated_arg}".split())
    main(f"recover-params {data_arg} {treated_arg}".split())
    main(f"refresh {data_arg} {report_args}".split())
    assert read_channels() == [DIRECT, DIRECT]

    with pytest.raises(ValueError, match="holds another table"):
        main(f"report {treated_arg} --output {tmp_path}/treated {DATE_ARGS}".split())


def test_daily_commands_run_end_to_end(spark, tmp_path):
    now = datetime(2025, 12, 2, 13, tzinfo=timezone.utc)
    tables = {
        "raw_events": [visit(T, "a / a")] * 2,
        "intraday_events": [
            visit(T + DAY, table_suffix="intraday_20251202", received_at=now)
        ],
        "export_lines": [{"file_name": "f", "line_number": 1, "line_text": "{}"}],
        "order_updates": [{"update_id": 1, "transaction_id": "T", "updated_at": now}],
    }
    for table, rows in tables.items():
        write_table(tmp_path, table, rows)
    data_arg = f"--data {tmp_path}"
    treated_arg = f"--treated {tmp_path}/treated"

    def run_command(command, options):
        main(f"{command} {options} --output {tmp_path}/{command}".split())

    run_command("validate", data_arg)
    run_command("deduplicate", data_arg)
    run_command("load-json", f"{data_arg} --delivery archive")
    run_command("orders", data_arg)
    run_command("snapshot", f"{data_arg} {DATE_ARGS} --as-of 2025-12-02T03:00Z")
    run_command("stream", f"{data_arg} --job session_metrics")
    main(f"intraday {data_arg} {treated_arg}".split())
    with pytest.raises(FileNotFoundError, match="2025-12-03"):
        run_command(
            "nightly",
            f"{data_arg} {treated_arg} --since 2025-12-02 --run-date 2025-12-03",
        )
    run_command("session-facts", treated_arg)
    run_command("export", f"--table {tmp_path}/session-facts")

    facts_df = spark.read.parquet(f"{tmp_path}/export")
    assert values(facts_df, "channel", "events", by="event_date") == [
        ("a / a", 2),
        ("a / a", 1),
    ]
    for table in ("load-json/treated", "orders", "snapshot/snapshot", "stream/metrics"):
        assert read_stored(spark, f"{tmp_path}/{table}").count() == 1
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 1


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ("raw_utm", ("a%20b / c", 10)),
        ("blended_web_only", (DIRECT, 10)),
        ("untruncated_blended", ("my-app / push", 10)),
        ("revenue_with_shipping", (DIRECT, 12)),
    ],
)
def test_report_command_writes_each_variant(spark, tmp_path, rules, expected):
    url = "/?utm_source=a%20b&utm_medium=c" if rules == "raw_utm" else None
    web_purchase = purchase(
        T + 9, T + 9, user="u", url=url, params=(param("shipping", 2.0),)
    )
    app_visit = visit(T, "my-app / push", device="phone", user="u", platform="IOS")
    root = write_table(tmp_path, "raw_events", [app_visit, web_purchase])
    main(f"backfill --data {root} --treated {root}/treated {DATE_ARGS}".split())
    main(
        f"report --treated {root}/treated --output {root}/out {DATE_ARGS} --rules {rules}".split()
    )
    (row,) = read_stored(spark, f"{root}/out").collect()
    assert (row.final_session_attribution, row.total_revenue) == expected


def test_query_command_prints_named_query_result(spark, dirty_dir, capsys):
    main(["query", "--name", "event_param_profile", "--data", dirty_dir])
    assert "ga_session_id" in capsys.readouterr().out


def test_report_command_raises_on_missing_treated_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(
            f"report --treated {tmp_path}/typo --output {tmp_path}/report {DATE_ARGS}".split()
        )


def test_unknown_job_name_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main("stream --job nothing --data x --output y".split())
    assert "click_landings" in capsys.readouterr().err
