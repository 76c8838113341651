"""Test physical plan properties that affect scalability."""

import re
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from clicktrail import DEVICE_DAILY, DateRange, channel_report
from clicktrail.jobs.intake import drop_duplicate_events
from clicktrail.jobs.treated_table import TreatedTable
from clicktrail.operators import repair
from clicktrail.operators.last_click import (
    both_last_clicks,
    chained_last_click,
    device_last_click,
    user_last_click,
)
from clicktrail.operators.relational import look_up
from clicktrail.operators.sessions import summarize_sessions
from clicktrail.queries import (
    analyses,
    estimates,
    events,
    inputs,
    maintenance,
    reports,
    reports_sql,
    sessions,
)
from clicktrail.sources.deliveries import daily_delivery
from clicktrail.sources.folders import estimate_input_bytes
from clicktrail.sources.schemas import RAW_EVENTS_SCHEMA
from tests.builders import (
    SimulatedCrash,
    T,
    make_arrow_table,
    event,
    make_df,
    values,
    visit,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explained(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def crowded_dir(configure, tmp_path):
    """Write 400 sessions, one per device, and set the input per sort task to 1/20 of the file."""
    rows = [visit(T, device=f"d{i}") for i in range(400)]
    data_dir = write_table(tmp_path, "raw_events", rows)
    input_bytes = (tmp_path / "raw_events.parquet").stat().st_size
    configure("spark.clicktrail.inputBytesPerSort", input_bytes // 20)
    return data_dir


def assert_no_skew(df: DataFrame) -> None:
    """Assert all `crowded_dir` sessions are present in partitions under twice the target size."""
    # Collect all columns so that Spark does not prune the operators that compute them.
    rows = df.withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in rows).values()
    assert sum(partition_sizes) == 400
    assert max(partition_sizes) < 40


def measure_shuffle_bytes(df: DataFrame) -> dict[int, list[int]]:
    """Execute the plan and return the bytes per partition, keyed by shuffle ID."""
    df.collect()
    bytes_by_shuffle = {}
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            map_stats = node.mapStats().get()
            bytes_by_shuffle[map_stats.shuffleId()] = list(
                map_stats.bytesByPartitionId()
            )
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return bytes_by_shuffle


def test_normalization_does_not_shuffle(spark, dirty_dir, explained):
    assert "Exchange" not in explained(events.normalize_events(spark, dirty_dir))


@pytest.mark.parametrize(
    "query", [events.normalize_events, events.extract_utm_tags, reports.blended_report]
)
def test_codegen_methods_are_within_jit_size_limit(
    spark, configure, dirty_dir, explained, query
):
    configure("spark.sql.adaptive.enabled", False)
    code = explained(query(spark, dirty_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.blended_report,
        reports.corrected_blended_report,
        sessions.inactivity_sessions,
        analyses.lookback_sensitivity,
        analyses.multi_touch_attribution,
    ],
)
def test_plan_has_single_scan_and_no_joins_or_python_udfs(
    spark, dirty_dir, explained, query
):
    plan = explained(query(spark, dirty_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|Pandas|SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "whole_scans"),
    [
        (reports.report_variant_comparison, 2),
        (reports.intraday_channel_report, 1),
        (maintenance.validate_raw_export, 1),
        (sessions.backfill_user_id, 1),
    ],
)
def test_raw_export_has_no_redundant_full_scans(
    spark, configure, dirty_dir, query, whole_scans
):
    """Count full scans, excluding those filtered by shard or non-null transaction ID."""
    configure("spark.sql.adaptive.enabled", False)
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent_executions = status_store.executionsList().takeRight(20)
        executions = (
            recent_executions.apply(i) for i in range(recent_executions.size())
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_plans = get_recent_plans()
    query(spark, dirty_dir).collect()
    new_plans = "\n".join(
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    )
    scan_filters = re.findall(
        r"Location: .*raw_events.*\n(?:PushedFilters: (.*))?", new_plans
    )
    pushdown_pattern = r"In\(table_suffix|IsNotNull\(ecommerce.transaction_id"
    assert (
        sum(not re.search(pushdown_pattern, filters) for filters in scan_filters)
        == whole_scans
    )


def test_only_first_shuffle_contains_event_level_data(spark):
    labelled_df = spark.range(100_000, numPartitions=50).selectExpr(
        "string(id % 2000) AS user_pseudo_id",
        "string(NULL) AS user_id",
        "DATE '2025-12-01' AS event_date",
        f"{T} * 1000000L + id AS event_timestamp",
        "1L AS ep_ga_session_id",
        "sha2(string(id), 256) AS touch_label",
    )
    shuffles = measure_shuffle_bytes(
        summarize_sessions(labelled_df, native_labels=False)
    )
    first_bytes, *later_bytes = (
        sum(shuffles[shuffle_id]) for shuffle_id in sorted(shuffles)
    )
    assert max(later_bytes) < first_bytes / 5


@pytest.mark.parametrize(
    "query",
    [
        sessions.session_touch_table,
        sessions.summarize_sessions,
        estimates.purchase_propensity,
        reports.extended_history_report,
        maintenance.session_facts,
        analyses.native_reclassification_matrix,
    ],
)
def test_session_repair_sorts_only_relevant_timestamps(
    spark, monkeypatch, tmp_path, query
):
    rows = [event(T + second, None if second == 50 else T) for second in range(100)]
    mock_search = Mock(side_effect=SimulatedCrash)
    monkeypatch.setattr(repair, "_search_own_slice", mock_search)
    with pytest.raises(SimulatedCrash):
        query(spark, write_table(tmp_path, "raw_events", rows))
    searched_timestamps = values(mock_search.call_args.args[0], "event_timestamp")
    assert searched_timestamps == [
        rows[second]["event_timestamp"] for second in (0, 50, 51)
    ]


@pytest.mark.parametrize(
    "query",
    [
        sessions.summarize_sessions,
        estimates.purchase_propensity,
        reports.extended_history_report,
        maintenance.session_facts,
        analyses.native_reclassification_matrix,
    ],
)
def test_session_repair_has_bounded_partition_sizes(
    spark, monkeypatch, crowded_dir, query
):
    mock_search = Mock(side_effect=SimulatedCrash)
    monkeypatch.setattr(repair, "_search_own_slice", mock_search)
    with pytest.raises(SimulatedCrash):
        query(spark, crowded_dir)
    assert_no_skew(mock_search.call_args.args[0])


@pytest.mark.parametrize(
    "query", [estimates.purchase_propensity, maintenance.session_facts]
)
def test_partial_session_aggregation_has_bounded_partition_sizes(
    spark, monkeypatch, crowded_dir, query
):
    def check_skew_and_abort(*args):
        assert_no_skew(repair.session_pieces(*args))
        raise SimulatedCrash

    monkeypatch.setattr(
        "clicktrail.operators.sessions.session_pieces", check_skew_and_abort
    )
    with pytest.raises(SimulatedCrash):
        query(spark, crowded_dir)


def test_blended_session_aggregation_has_bounded_partition_sizes(
    spark, monkeypatch, crowded_dir
):
    mock_total_by_channel = Mock()
    monkeypatch.setattr(
        "clicktrail.operators.metrics.total_by_channel", mock_total_by_channel
    )
    reports.extended_history_report(spark, crowded_dir)
    assert_no_skew(mock_total_by_channel.call_args.args[0])


def test_higher_sort_parallelism_preserves_results_and_shuffle_count(
    spark, configure, dirty_dir
):
    baseline_shuffles = measure_shuffle_bytes(reports.blended_report(spark, dirty_dir))
    configure(
        "spark.clicktrail.inputBytesPerSort",
        estimate_input_bytes(inputs.read_raw_events(spark, dirty_dir)) // 12,
    )
    report_df = reports.blended_report(spark, dirty_dir)
    shuffles = measure_shuffle_bytes(report_df)
    assert len(shuffles) == len(baseline_shuffles)
    assert max(map(len, shuffles.values())) >= 12
    assert_same_rows(report_df, run_sql(reports_sql.BLENDED_REPORT, dirty_dir))


@pytest.mark.parametrize(
    "credit", [device_last_click, user_last_click, chained_last_click]
)
def test_sort_parallelism_applies_to_every_lookback_window(
    spark, configure, dirty_dir, credit
):
    baseline_df = credit(inputs.sessions(spark, dirty_dir))
    baseline_shuffles = measure_shuffle_bytes(baseline_df)
    configure(
        "spark.clicktrail.inputBytesPerSort",
        estimate_input_bytes(inputs.read_raw_events(spark, dirty_dir)) // 12,
    )
    attributed_df = credit(inputs.sessions(spark, dirty_dir))
    shuffles = measure_shuffle_bytes(attributed_df)
    assert len(shuffles) == len(baseline_shuffles)
    # The other two shuffles are aggregations: events into partial sessions, then into sessions.
    assert sum(len(sizes) >= 12 for sizes in shuffles.values()) == len(shuffles) - 2
    assert_same_rows(attributed_df, baseline_df)


@pytest.mark.parametrize(
    "query", [maintenance.session_facts, analyses.native_reclassification_matrix]
)
def test_stage_task_counts_scale_with_input_size(spark, configure, tmp_path, query):
    export_dir = tmp_path / "raw_events.parquet"
    export_dir.mkdir()
    for i in range(40):
        pq.write_table(
            make_arrow_table([visit(T, device=f"d{i}")]), export_dir / f"{i}.parquet"
        )
    input_bytes = estimate_input_bytes(inputs.read_raw_events(spark, str(tmp_path)))
    configure("spark.clicktrail.inputBytesPerSort", input_bytes // 20)

    tracker = spark.sparkContext.statusTracker()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    result_df = query(spark, str(tmp_path))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    task_counts = [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs]
    assert min(task_counts, default=0) >= 20
    assert not any(export_dir.name in file for file in result_df.inputFiles())


def test_deduplication_does_not_shuffle_unique_events(spark):
    ids_df = spark.range(5000).selectExpr("least(id, 4990) AS id")
    raw_df = ids_df.selectExpr(
        "id AS event_timestamp", "sha2(string(id), 512) AS user_id"
    )
    deduplicated_df = drop_duplicate_events(raw_df.to(RAW_EVENTS_SCHEMA))
    assert (
        sum(map(sum, measure_shuffle_bytes(deduplicated_df).values())) < 5000 * 128 / 4
    )
    assert deduplicated_df.count() == 4991


def test_raw_scan_uses_predicate_pushdown_and_column_pruning(
    spark, dirty_dir, explained
):
    plan = explained(reports.device_range_report(spark, dirty_dir), "formatted")
    (pushed_filters,), (read_schema,) = re.findall("PushedFilters.*", plan), re.findall(
        "ReadSchema.*", plan
    )
    assert "GreaterThanOrEqual(event_date,20251101)" in pushed_filters
    assert "EqualTo(platform,WEB)" in pushed_filters
    assert not re.search(
        "geo|privacy_info|user_id|campaign_name|transaction_id", read_schema
    )


def test_reports_prune_treated_table_partitions_by_date(spark, tmp_path, explained):
    table = TreatedTable(spark, str(tmp_path))
    table.load(daily_delivery(make_df(spark, [event()])))
    report_df = channel_report(
        table.read(), DateRange.single(date(2025, 12, 1)), DEVICE_DAILY
    )
    touch_filters, revenue_filters = re.findall(
        "PartitionFilters: .*", explained(report_df, "formatted")
    )
    assert ">= 2025-11-01" in touch_filters
    assert ">= 2025-12-01" in revenue_filters


@pytest.mark.parametrize(
    ("credit", "expected_shuffles"),
    [(lambda df: user_last_click(device_last_click(df)), 11), (both_last_clicks, 9)],
)
def test_hot_device_session_user_or_event_does_not_skew_shuffles(
    spark, configure, credit, expected_shuffles
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    # On a single date, one device has a third of the events, mostly in one session or with a null
    # session ID. Another third are duplicates of a single event.
    ids_df = spark.range(180_000).selectExpr("least(id, 120000) AS id")
    labelled_df = ids_df.selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 9001)) AS user_pseudo_id",
        "if(id % 3 = 0, 'undefined', NULL) AS user_id",
        "DATE '2025-12-01' AS event_date",
        f"{T} * 1000000L + id * 700001 AS event_timestamp",
        "CASE WHEN id < 40000 THEN 1 WHEN id < 80000 THEN id END AS ep_ga_session_id",
        "if(id % 7 = 0, 'a / b', NULL) AS touch_label",
        "'WEB' AS platform",
        "'c / d' AS ga_session_attr",
    )
    attributed_df = credit(summarize_sessions(labelled_df))
    shuffles = measure_shuffle_bytes(
        attributed_df.select("basis", "basis_user_id")
    ).values()
    assert len(shuffles) == expected_shuffles
    assert max(max(sizes) / sum(sizes) for sizes in shuffles) < 3 / 32


def test_report_is_unchanged_after_partial_shuffle_output_loss(
    spark, configure, dirty_dir
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    report_df = reports.blended_report(spark, dirty_dir)
    shuffles = measure_shuffle_bytes(report_df)
    tracker = spark._jsc.sc().env().mapOutputTracker()
    output_counts = list(map(tracker.getNumAvailableOutputs, shuffles))

    shuffle_server_id = spark._jsc.sc().env().blockManager().shuffleServerId()
    for shuffle_id, count in zip(shuffles, output_counts):
        for map_index in range(0, count, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) == count // 2

    assert_same_rows(report_df, run_sql(reports_sql.BLENDED_REPORT, dirty_dir))
    assert list(map(tracker.getNumAvailableOutputs, shuffles)) == output_counts


def test_lookup_against_unmaterialized_aggregate_uses_skew_join(
    spark, configure, explained
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, 1) AS key", "id"
    )
    joined_df = look_up(
        skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("least")), "key"
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in explained(joined_df)
