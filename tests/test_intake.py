import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, lit, struct, to_json

from clicktrail.jobs import intake
from clicktrail.jobs.order_table import OrderTable
from clicktrail.operators import relational
from clicktrail.operators.normalize import get_treated_columns
from clicktrail.queries.maintenance import load_json_export, validate_raw_export
from clicktrail.sources.export import read_table
from clicktrail.sources.json_lines import parse_export_lines
from clicktrail.sources.schemas import EVENT_SCHEMA, SchemaMismatch
from tests.builders import DAY, T, event, make_df, param, stored_files_read, values
from tests.comparison import assert_same_rows

# Synthetic JSON lines grouped by expected parse status. Most are intentionally invalid.
LINES_BY_STATUS = {
    "blank": [None, "", "   "],
    "malformed": [
        *("\t", "42", "null", "[{}]", '"{}"', '{"event_name": "cut'),
        *("{} x", "{}{}", "{},{}", "{}]"),
        *("{'event_name': 'x'}", '{"a": NaN}', '{"a": 1,}', '{"unknown": [1, }'),
    ],
    "wrong_type": [
        '{"geo": "unknown"}',
        '{"geo": ""}',
        '{"geo": []}',
        '{"event_params": {}}',
        '{"event_params": [1]}',
        '{"event_params": [{"key": "a", "value": {"int_value": "x"}}]}',
        '{"is_active_user": "true"}',
        '{"event_timestamp": true}',
        '{"event_timestamp": 1.5}',
        '{"event_timestamp": " 1"}',
        '{"event_timestamp": "99999999999999999999"}',
        '{"ecommerce": {"purchase_revenue": "9.99"}}',
    ],
    "loaded": [
        " {} ",
        '{"geo": null, "event_params": [null, {}], "unknown": {"deep": [1]}}',
        '{"event_date": "never", "stream_id": 7, "_mismatch": "x"}',
        '{"ecommerce": {"purchase_revenue": 9, "unique_items": "-2"}}',
    ],
}


def make_lines_df(spark, texts):
    rows = [
        {"file_name": "f", "line_number": n, "line_text": text}
        for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, "export_lines")


def test_assigns_parse_status_to_each_line(spark):
    expected = [
        (text, status) for status, texts in LINES_BY_STATUS.items() for text in texts
    ]
    parsed_rows = parse_export_lines(
        make_lines_df(spark, [text for text, _ in expected])
    ).collect()
    assert [(row.line_text, row.status) for row in parsed_rows] == expected
    assert all(
        (row.event is not None) == (row.status == "loaded") for row in parsed_rows
    )


def test_parses_quoted_and_unquoted_large_integers_without_precision_loss(spark):
    large_int = 2**62 + 1
    texts = [
        json.dumps({"event_timestamp": value}) for value in (large_int, str(large_int))
    ]
    parsed_df = parse_export_lines(make_lines_df(spark, texts))
    assert values(parsed_df, "event.event_timestamp", by="line_number") == [
        large_int,
        large_int,
    ]


def test_json_round_trip_preserves_events_and_reload_overwrites_delivery(
    spark, dirty_raw, dirty_treated, tmp_path
):
    text = to_json(struct(*EVENT_SCHEMA.names)).alias("line_text")
    lines_df = dirty_raw.select(
        lit("f").alias("file_name"), lit(1).alias("line_number"), text
    )
    bad_delivery_df = make_lines_df(spark, ['{"event_date": "19990101"}', "42"])
    intake.load_json_lines(bad_delivery_df, str(tmp_path), "archive")
    loaded_df, quarantined_df = intake.load_json_lines(
        lines_df, str(tmp_path), "archive"
    )
    assert_same_rows(loaded_df.select(get_treated_columns()), dirty_treated)
    assert quarantined_df.isEmpty()


def test_sample_json_load_matches_reference_parser(spark, sample_dir):
    def parse_line(text):
        if not (text or "").strip(" "):
            return "blank", None
        try:
            fields = json.loads(text)
        except ValueError:
            return "malformed", None
        if not isinstance(fields, dict):
            return "malformed", None
        if any(isinstance(fields.get(name), str) for name in ("geo", "event_params")):
            return "wrong_type", None
        timestamp = fields.get("event_timestamp")
        if timestamp is not None and not str(timestamp).isdigit():
            return "wrong_type", None
        return "loaded", timestamp and int(timestamp)

    lines = read_table(spark, sample_dir, "export_lines").collect()
    loaded_rows = load_json_export(spark, sample_dir).collect()
    assert sorted((*row[:3], row.event_timestamp) for row in loaded_rows) == sorted(
        (file_name, line_number, *parse_line(text))
        for file_name, line_number, text in lines
    )


def test_validation_reports_all_schema_mismatches(spark, tmp_path):
    raw_df = make_df(spark, [event()]).drop("platform")
    raw_df = raw_df.withColumn("geo", col("geo").withField("city", lit(1)))
    with pytest.raises(
        SchemaMismatch, match="platform is missing; geo.city is int, not string"
    ):
        intake.validate_export(raw_df, str(tmp_path))


def test_validation_preserves_valid_rows_and_quarantines_invalid_rows_with_reasons(
    spark, tmp_path
):
    valid = event(T, table_suffix="20251202")
    tax = param("tax", 1)
    out_dir = tmp_path / "checked"
    invalid = [
        event(T + 1, T, device=None, event_date=""),
        event(T + 2, T, params=(tax, tax)),
    ]
    intake.validate_export(make_df(spark, [valid, *invalid]), str(out_dir))

    expected_df = make_df(spark, [valid])
    accepted_df = spark.read.schema(expected_df.schema).parquet(
        str(out_dir / "verdict=accepted")
    )
    assert accepted_df.select(expected_df.columns).collect() == expected_df.collect()
    quarantined_df = spark.read.parquet(str(out_dir / "verdict=quarantined"))
    assert values(quarantined_df, "findings") == [
        ["bad_date", "no_device"],
        ["repeated_param"],
    ]


def test_deduplicated_export_is_valid_input_for_downstream_jobs(spark, tmp_path):
    intake.deduplicate_export(
        make_df(spark, [event()] * 2), str(tmp_path / "raw_events.parquet")
    )
    counts_df = validate_raw_export(spark, str(tmp_path))
    assert values(counts_df, "table_suffix", "accepted", by="accepted") == [
        ("20251201", 1)
    ]


def test_deduplication_drops_only_exact_duplicates_and_is_idempotent(spark):
    param_a, param_b = param("a", 1), param("b", 2)
    distinct = [
        *(
            event(event_params=params)
            for params in (None, [], [None], [param_a, param_b], [param_b, param_a])
        ),
        event(geo={}),
    ]
    duplicates = [row | {"table_suffix": "20251202"} for row in distinct]
    df = intake.drop_duplicate_events(make_df(spark, duplicates + distinct + distinct))
    assert sorted(df.collect(), key=repr) == sorted(
        make_df(spark, distinct).collect(), key=repr
    )
    assert intake.drop_duplicate_events(df).count() == len(distinct)


def test_deduplication_keeps_distinct_events_when_bitmap_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "BITMAP_WORDS", 1)
    distinct = [event(T + second) for second in range(200)]
    df = intake.drop_duplicate_events(make_df(spark, distinct + distinct[:100]))
    assert values(df, "event_timestamp") == [row["event_timestamp"] for row in distinct]


def test_order_upsert_ignores_stale_and_duplicate_updates(spark, tmp_path):
    def make_update(update_id, day, status):
        ts = datetime.fromtimestamp(T + day * DAY, timezone.utc)
        return dict(
            update_id=update_id, transaction_id="T", order_status=status, updated_at=ts
        )

    order_table = OrderTable(spark, str(tmp_path))
    placed = make_update(9, 0, "placed")
    for batch in [
        [placed],
        [make_update(3, 20, "refunded")],
        [make_update(2, 20, "paid"), placed],
    ]:
        order_table.apply(make_df(spark, batch, "order_updates"))
    assert values(order_table.read(), "order_status", by="update_id") == ["refunded"]


def test_order_upsert_reads_only_affected_bucket(spark, tmp_path):
    updates = [{"update_id": n, "transaction_id": f"T{n}"} for n in range(20)]
    order_table = OrderTable(spark, str(tmp_path))
    order_table.apply(make_df(spark, updates, "order_updates"))
    with stored_files_read() as files_read:
        order_table.apply(make_df(spark, updates[:1], "order_updates"))
    assert (len(files_read), order_table.read().count()) == (1, 20)
