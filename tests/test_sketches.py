"""Compare sketch estimates with exact results on dirty data and sets exceeding sketch capacity."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from clicktrail import DateRange
from clicktrail.analysis import sketches
from clicktrail.columns import IDENTITIES
from clicktrail.queries import analyses_sql, estimates, maintenance_sql
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def facts(dirty_dir):
    return run_sql(maintenance_sql.SESSION_FACTS, dirty_dir).to_pandas()


@pytest.fixture(scope="module")
def crowd(spark):
    """Return four days of data for channels a and b: 200,000 devices each, with 50% overlap."""
    return spark.range(400_000).selectExpr(
        "if(id < 200000, 'a', 'b') AS channel",
        "date_add(DATE '2025-12-01', int(id % 4)) AS event_date",
        "string(if(id < 200000, id, id - 100000)) AS user_pseudo_id",
    )


def test_rolling_user_estimates_are_within_tolerance(spark, dirty_dir, facts):
    rows = estimates.approx_rolling_channel_users(spark, dirty_dir).collect()
    assert {row[:2]: row.sessions for row in rows} == Counter(
        zip(facts.channel, facts.event_date)
    )
    for row in rows:
        for days in (7, 30):
            recent = facts.event_date.between(
                row.event_date - timedelta(days - 1), row.event_date
            )
            exact = facts[
                recent & (facts.channel == row.channel)
            ].user_pseudo_id.nunique()
            assert row[f"users_{days}d"] == pytest.approx(exact, rel=0.03)


def test_stored_sketches_estimate_users_for_arbitrary_date_range(
    spark, crowd, tmp_path
):
    sketches.AudienceSketches(spark, str(tmp_path)).update(crowd)
    date_range = DateRange(date(2025, 12, 2), date(2025, 12, 9))
    users = sketches.AudienceSketches(spark, str(tmp_path)).users(date_range)
    assert dict(users.collect()) == pytest.approx(
        {"a": 150_000, "b": 150_000}, rel=0.03
    )


def test_top_channel_overlap_matches_exact_counts(spark, dirty_dir, facts):
    counts = Counter(facts.channel)
    channels = sorted(
        sorted(counts, key=lambda channel: (-counts[channel], channel))[:20]
    )
    users = {
        channel: set(facts[facts.channel == channel].user_pseudo_id)
        for channel in channels
    }
    assert sorted(estimates.approx_channel_overlap(spark, dirty_dir).collect()) == [
        (a, b, len(users[a]), len(users[b]), len(users[a] & users[b]))
        for a, b in combinations(channels, 2)
    ]


def test_large_audience_overlap_is_within_tolerance(crowd):
    (pair,) = sketches.estimate_channel_overlap(crowd).collect()
    assert pair[2:] == pytest.approx((200_000, 200_000, 100_000), rel=0.03)


def test_quantile_rank_error_is_within_one_percent(spark, dirty_dir):
    steps = run_sql(
        f"{analyses_sql.PURCHASE_JOURNEYS} ORDER BY step_number", dirty_dir
    ).to_pandas()
    journeys = steps.groupby(["user_pseudo_id", "purchase_session_key"]).agg(
        channel=("channel", "last"),
        revenue=("journey_revenue", "last"),
        seconds_to_purchase=("seconds_before", "first"),
    )
    rows = estimates.approx_journey_quantiles(spark, dirty_dir).collect()
    assert len(rows) == 2 * journeys.channel.nunique()
    for row in rows:
        exact = sorted(journeys[journeys.channel == row.channel][row.measure])
        assert row.journeys == len(exact)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.01) * len(exact)))
            max_rank = min(len(exact), math.ceil((quantile + 0.01) * len(exact)))
            assert exact[min_rank - 1] <= row[name] <= exact[max_rank - 1]


def test_heavy_hitters_match_exact_counts_on_dirty_data(spark, dirty_dir, dirty_raw):
    events, expected = dirty_raw.collect(), []
    for kind, column in IDENTITIES.items():
        counts = Counter(row[column] for row in events if row[column] is not None)
        total = counts.total()
        expected += [
            (kind, id_, n, total) for id_, n in counts.items() if n * 1000 >= total
        ]
    assert sorted(
        estimates.approx_heavy_identities(spark, dirty_dir).collect()
    ) == sorted(expected)


def test_finds_heavy_hitter_at_exact_threshold_in_long_tail(spark):
    events = spark.range(100_000).selectExpr(
        "CASE WHEN id < 100 THEN 'heavy' WHEN id < 199 THEN 'light' ELSE string(id) END"
        " AS user_pseudo_id",
        "string(NULL) AS user_id",
    )
    assert sketches.find_heavy_hitter_ids(events).collect() == [
        ("device", "heavy", 100, 100_000)
    ]
