from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from clicktrail.columns import SESSION
from clicktrail.functions.aggregates import to_agg_columns, earliest_value, total
from clicktrail.jobs.session_store import write_session_facts
from clicktrail.operators.repair import (
    final_aggregates,
    repair_session_ids,
    session_pieces,
    filter_valid_events,
)
from clicktrail.operators.timeline import SLICE_SECONDS_KEY
from clicktrail.operators.visits import sessionize_by_inactivity
from clicktrail.plans.session_facts import label_valid_events, aggregate_session_totals
from clicktrail.queries import sessions, sessions_sql
from tests.builders import DAY, T, event, treated, values
from tests.comparison import assert_same_rows, run_sql


def test_missing_session_id_is_borrowed_or_synthesized(spark):
    cases = {
        "at the tolerance": ([event(T + 5, T + 1800)], T + 1800, "borrowed"),
        "past the tolerance": ([event(T + 5, T + 1801)], T, "synthetic"),
        "old id, hours later": ([event(T + 30_000, T - 5000)], T - 5000, "borrowed"),
        "only the next id counts": (
            [event(T + 5, T + 1801), event(T + 6, T + 1)],
            T,
            "synthetic",
        ),
        "simultaneous ids": ([event(T, T + 2), event(T, T + 1)], T + 1, "borrowed"),
        "only an earlier id": ([event(T - 1, T - 1)], T, "synthetic"),
        "next day": ([event(T + DAY, T + 1)], T, "synthetic"),
    }
    rows = [
        row | {"user_pseudo_id": name}
        for name, (other_events, _, _) in cases.items()
        for row in [event(T, name="orphan"), *other_events]
    ]
    orphans = repair_session_ids(treated(spark, rows)).filter(
        col("event_name") == "orphan"
    )
    assert set(values(orphans, *SESSION, "repair")) == {
        (name, key, repair) for name, (_, key, repair) in cases.items()
    }


@pytest.mark.parametrize("slice_seconds", [1, 10**9])
def test_repair_and_summary_match_sql_at_any_slice_size(
    spark, configure, dirty_dir, slice_seconds
):
    configure(SLICE_SECONDS_KEY, slice_seconds)
    for query, sql in [
        (sessions.repair_session_ids, sessions_sql.REPAIR_SESSION_IDS),
        (sessions.session_touch_table, sessions_sql.SESSION_TOUCH_TABLE),
    ]:
        assert_same_rows(query(spark, dirty_dir), run_sql(sql, dirty_dir))


@pytest.mark.parametrize("slice_seconds", [1, 600, DAY])
def test_two_stage_aggregation_matches_direct_group_by(
    configure, dirty_treated, slice_seconds
):
    configure(SLICE_SECONDS_KEY, slice_seconds)
    events = filter_valid_events(dirty_treated)
    measures = {"events": total(lit(1)), "name": earliest_value(col("event_name"))}
    repaired = repair_session_ids(events, tolerance=600)
    partial_aggs = session_pieces(
        events, measures, split_by=["platform"], tolerance=600
    )
    assert_same_rows(
        partial_aggs.groupBy(*SESSION, "platform").agg(*final_aggregates(measures)),
        repaired.groupBy(*SESSION, "platform").agg(*to_agg_columns(measures)),
    )


def test_session_summary_uses_microsecond_order_across_midnight(spark):
    rows = [
        event(T + 0.1, 7),
        event(T + 0.2, 7, "a / a", user="u2"),
        event(T + DAY, 7, "c / c", user="u1"),
        event(T + DAY, 7, "b / b"),
        event(T + DAY + 1, 7),
    ]
    summary = aggregate_session_totals(label_valid_events(treated(spark, rows)))
    columns = (
        "event_date",
        "start_second",
        "user_id",
        "entry_touch",
        "last_touch",
        "events",
    )
    expected = date(2025, 12, 1), T, "u2", None, "c / c", 5
    assert values(summary, *columns, by="events") == [expected]


def test_composite_session_keys_do_not_collide(spark):
    events = treated(spark, [event(T, 23, device="a1"), event(T, 123, device="a")])
    assert aggregate_session_totals(label_valid_events(events)).count() == 2


def test_rerun_does_not_duplicate_session_when_date_changes(spark, tmp_path):
    write_session_facts(treated(spark, [event(T + DAY, 7)]), str(tmp_path))
    table = write_session_facts(
        treated(spark, [event(T, 7), event(T + DAY, 7)]), str(tmp_path)
    )
    assert values(table.read(), "event_date", "events", by="events") == [
        (date(2025, 12, 1), 2)
    ]


def test_new_visit_starts_only_when_inactivity_exceeds_30_minutes(spark):
    rows = [
        event(T, 1),
        event(T + 1800, 2),
        event(T + 3600, 1),
        event(T + 5400.001, 1, "a / a"),
    ]
    visits = sessionize_by_inactivity(label_valid_events(treated(spark, rows)))
    assert values(
        visits, "events", "repaired_sessions", "entry_touch", by="start_timestamp"
    ) == [
        (3, 2, None),
        (1, 1, "a / a"),
    ]
