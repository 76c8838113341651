from datetime import date, datetime, timezone
from unittest.mock import Mock

import pytest

from clicktrail.jobs import treated_table
from clicktrail.jobs.treated_table import TreatedTable
from clicktrail.operators.normalize import get_treated_columns
from clicktrail.queries import inputs, reports
from clicktrail.sources.deliveries import (
    daily_delivery,
    intraday_delivery,
    restated_delivery,
)
from clicktrail.sources.schemas import RAW_EVENTS_SCHEMA
from tests.builders import (
    DAY,
    DECEMBER,
    T,
    event,
    get_input_files,
    make_df,
    param,
    purchase,
    shuffled_writes,
    stopped_at_commit,
    treated,
    values,
    visit,
)
from tests.comparison import assert_same_rows

EVENTS = [
    event(T, name="on time"),
    event(T, name="on time"),
    event(T + 1, name="late", table_suffix="20251202"),
    event(T + DAY, name="next day", params=(param("shipping", 7),)),
    event(T + 2 * DAY, name="undated", event_date="?"),
]


@pytest.fixture
def table(spark, tmp_path):
    return TreatedTable(spark, str(tmp_path))


def instant(hour):
    return datetime(2025, 12, 5, hour, tzinfo=timezone.utc)


def restated(spark, hour, name):
    rows = [event(T + DAY, name=name, exported_at=instant(hour))]
    return restated_delivery(make_df(spark, rows, "restated_events"))


def live(spark, *names):
    rows = [
        event(
            T + DAY,
            name=name,
            table_suffix="intraday_20251202",
            received_at=instant(hour),
        )
        for hour, name in enumerate(names)
    ]
    return intraday_delivery(make_df(spark, rows, "intraday_events"))


def test_interrupted_backfill_resumes_with_uncommitted_shards(spark, table):
    shards = daily_delivery(make_df(spark, EVENTS))
    with stopped_at_commit(2):
        table.load(shards, rows_per_commit=1)
    assert table.shards() == {"20251201": "daily"}
    assert table.load(shards) == ["20251202", "20251203"]
    assert table.load(shards) == []
    assert_same_rows(table.read().select(get_treated_columns()), treated(spark, EVENTS))
    assert (
        spark.read.parquet(
            *get_input_files(table.read(), "event_date=2025-12-01")
        ).count()
        == 3
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 3, 0, 2, 3)])
def test_keeps_highest_priority_delivery_regardless_of_load_order(spark, table, order):
    deliveries = [
        live(spark, "live"),
        daily_delivery(make_df(spark, EVENTS)),
        restated(spark, 1, "first restatement"),
        restated(spark, 2, "second restatement"),
    ]
    for index in order:
        table.load(deliveries[index])
    assert values(table.read(), "event_name", "origin") == [
        ("on time", "daily"),
        ("on time", "daily"),
        ("second restatement", "restated"),
        ("undated", "daily"),
    ]


def test_restatement_retry_completes_without_rewriting_other_shards(spark, table):
    table.load(daily_delivery(make_df(spark, EVENTS)))
    unaffected_files = get_input_files(table.read(), "table_suffix=2025120[13]")
    with stopped_at_commit():
        table.load(restated(spark, 1, "restated"))
    table.load(restated(spark, 1, "restated"))
    assert values(table.read(), "event_name") == [
        "on time",
        "on time",
        "restated",
        "undated",
    ]
    assert get_input_files(table.read(), "table_suffix=2025120[13]") == unaffected_files


def test_reloads_partial_shard_when_remaining_rows_arrive(spark, table):
    table.load(daily_delivery(make_df(spark, EVENTS[:1])))
    assert table.load(daily_delivery(make_df(spark, EVENTS[:2]))) == ["20251201"]
    assert table.read().count() == 2


def test_replaces_shard_only_when_content_changes(spark, table):
    def load_and_read(*rows):
        loaded_shards = table.load(daily_delivery(make_df(spark, list(rows))))
        return bool(loaded_shards), values(table.read(), "ec_purchase_revenue")

    purchase_a = purchase(T, T, 60.0)
    purchase_b = purchase(T + 1, T, 40.0)
    assert load_and_read(purchase(T, T), purchase(T, T)) == (True, [10, 10])
    assert load_and_read(purchase_a, purchase_b) == (True, [60, 40])
    assert load_and_read(purchase_b, purchase_a) == (False, [60, 40])
    assert load_and_read(purchase_a) == (True, [60])
    assert load_and_read(purchase_a | {"user_pseudo_id": None, "user_id": "d1"}) == (
        True,
        [60],
    )


def test_queries_read_treated_table_from_data_dir(spark, tmp_path):
    rows = [visit(T - 60 * DAY, "old / ad"), visit(T - DAY, "a / a"), purchase(T, T)]
    table = TreatedTable(spark, f"{tmp_path}/treated_events.parquet")
    table.load(daily_delivery(make_df(spark, rows)))
    (row,) = reports.blended_report(spark, str(tmp_path)).collect()
    assert (row.session_attribution, row.total_revenue) == ("a / a", 10)
    assert len(inputs.treated(spark, str(tmp_path), DECEMBER).inputFiles()) == 1


def test_updated_intraday_delivery_replaces_provisional_rows(spark, table):
    table.load(live(spark, "a"))
    table.load(live(spark, "a", "a", "b"))
    assert values(table.read(), "event_name", "origin") == [
        ("a", "intraday"),
        ("b", "intraday"),
    ]


def test_adds_recovered_columns_to_existing_and_new_shards(spark, table, tmp_path):
    shards = daily_delivery(make_df(spark, EVENTS))
    table.load(shards)
    with pytest.raises(ValueError, match="20251203"):
        table.add_recovered_params(daily_delivery(make_df(spark, EVENTS[:-1])))
    table.add_recovered_params(restated(spark, 1, "never loaded"), shards)
    assert_same_rows(table.read().select(get_treated_columns()), treated(spark, EVENTS))

    reopened = TreatedTable(spark, str(tmp_path))
    new_event = event(T + 3 * DAY, params=(param("shipping", 8),))
    reopened.load(daily_delivery(make_df(spark, [new_event])))
    assert values(
        reopened.read().filter("full_shipping > 0"), "event_date", "full_shipping"
    ) == [
        (date(2025, 12, 2), 7.0),
        (date(2025, 12, 4), 8.0),
    ]


@pytest.mark.parametrize(("grouped", "files"), [(False, 2), (True, 4)])
def test_load_repartitions_to_reduce_file_count_unless_grouped(
    spark, table, grouped, files
):
    df = spark.range(100, numPartitions=2).selectExpr("string(id % 2) AS table_suffix")
    assert table.load(daily_delivery(df.to(RAW_EVENTS_SCHEMA)), grouped=grouped) == [
        "0",
        "1",
    ]
    assert (len(table.read().inputFiles()), table.read().count()) == (files, 100)


def test_load_skips_shuffle_when_input_is_clustered_by_shard(spark, configure, table):
    configure("spark.sql.files.maxPartitionBytes", "100m")
    df = spark.range(100, numPartitions=2).selectExpr(
        "string(id DIV 25) AS table_suffix"
    )
    with shuffled_writes() as shuffled:
        table.load(daily_delivery(df.to(RAW_EVENTS_SCHEMA)))
    assert (shuffled, len(table.read().inputFiles()), table.read().count()) == (
        [],
        4,
        100,
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "100m"


def test_column_backfill_processes_export_once(spark, monkeypatch, table):
    shards = daily_delivery(make_df(spark, EVENTS))
    table.load(shards)
    of_shards_spy = Mock(wraps=treated_table.of_shards)
    monkeypatch.setattr(treated_table, "of_shards", of_shards_spy)
    table.add_recovered_params(shards)
    assert of_shards_spy.call_count == 1
    assert values(table.read().filter("full_shipping > 0"), "full_shipping") == [7.0]


def test_column_backfill_rejects_changed_shard_and_updates_others(spark, table):
    table.load(daily_delivery(make_df(spark, EVENTS)))
    with pytest.raises(ValueError, match=r"\['20251201'\]"):
        table.add_recovered_params(daily_delivery(make_df(spark, EVENTS[1:])))
    assert_same_rows(table.read().select(get_treated_columns()), treated(spark, EVENTS))
    assert values(table.read().filter("full_shipping > 0"), "full_shipping") == [7.0]
