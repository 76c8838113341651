"""Test last-click attribution against hand-computed results.

Each case uses its own device and user IDs so that all cases can run in a single job.
"""

import pytest

from clicktrail.operators import last_click
from clicktrail.plans.session_facts import label_valid_events, aggregate_session_totals
from tests.builders import DAY, DIRECT, T, event, treated, values, visit

A, B = "a / cpc", "b / email"
SAFEFRAME = "x.safeframe.googlesyndication.com / referral"
MONTH = 30 * DAY

# Case name -> (input events, expected device, user and blended labels for the last session).
CASES = {
    "entry touch": ([visit(T, A), visit(T + 9, B)], (B, B, B)),
    "exactly 30 days": ([visit(T, A), visit(T + MONTH)], (A, DIRECT, A)),
    "a second too old": ([visit(T, A), visit(T + MONTH + 1)], (DIRECT,) * 3),
    "same second": ([event(T, 1, A), event(T + 0.5, 2)], (DIRECT,) * 3),
    "tied donors": (
        [event(T, 1, B), event(T + 0.5, 2, A), visit(T + 9)],
        (B, DIRECT, B),
    ),
    "own later touch": ([visit(T), event(T + 9, T, A)], (DIRECT,) * 3),
    "not passed on": (
        [visit(T, A), visit(T + 20 * DAY), visit(T + 40 * DAY)],
        (DIRECT,) * 3,
    ),
    "overlapping donor": (
        [visit(T), event(T + 600, T, A), visit(T + 300)],
        (A, DIRECT, A),
    ),
    "direct hides": ([visit(T, A), visit(T + 9, DIRECT), visit(T + 99)], (DIRECT,) * 3),
    "newer on the app": (
        [
            visit(T, A, user="u"),
            visit(T + 9, B, user="u", device="app"),
            visit(T + 99, user="u"),
        ],
        (A, B, B),
    ),
    "newer on the device": (
        [visit(T, B, user="u", device="app"), visit(T + 9, A), visit(T + 99, user="u")],
        (A, B, A),
    ),
    "newer but direct": (
        [
            visit(T, B, user="u", device="app"),
            visit(T + 9, DIRECT),
            visit(T + 99, user="u"),
        ],
        (DIRECT, B, B),
    ),
    "equally new": (
        [visit(T, B, user="u", device="app"), visit(T, A), visit(T + 99, user="u")],
        (A, B, B),
    ),
    "anonymous strangers": ([visit(T, A, device="other"), visit(T + 9)], (DIRECT,) * 3),
}


def build_sessions(spark, rows):
    return aggregate_session_totals(label_valid_events(treated(spark, rows)))


def one_after_the_other(sessions):
    return last_click.user_last_click(last_click.device_last_click(sessions))


@pytest.fixture(
    scope="module", params=[one_after_the_other, last_click.both_last_clicks]
)
def last_sessions(request, spark):
    rows = [
        row
        | {
            key: row[key] and f"{case_name}:{row[key]}"
            for key in ("user_pseudo_id", "user_id")
        }
        for case_name, (events, _) in CASES.items()
        for row in events
    ]
    attributed_df = request.param(build_sessions(spark, rows))
    sorted_df = last_click.blend_identities(attributed_df).orderBy(
        "start_second", "session_key"
    )
    return {row.user_pseudo_id.partition(":")[0]: row for row in sorted_df.collect()}


@pytest.mark.parametrize("name", CASES)
def test_last_session_has_expected_attribution(last_sessions, name):
    row = last_sessions[name]
    labels = (
        row.session_attribution,
        row.session_attribution_user_id,
        row.attr_w_user_id,
    )
    assert labels == CASES[name][1]


def test_user_attribution_ignores_events_without_device_id(spark):
    df = build_sessions(
        spark, [visit(T, A, device=None, user="u"), visit(T + 9, user="u")]
    )
    attributed_df = last_click.user_last_click(df)
    assert values(attributed_df, "session_attribution_user_id", by="start_second") == [
        DIRECT
    ]


def test_user_and_device_with_same_id_are_attributed_independently(spark):
    rows = [
        visit(T, A, device="x"),
        visit(T + 1, device="other", user="x"),
        visit(T + 2, B, device="other", user="x"),
        visit(T + 3, device="x", user="x"),
    ]
    df = last_click.both_last_clicks(build_sessions(spark, rows))
    label_cols = "session_attribution", "session_attribution_user_id"
    assert values(df, *label_cols, by="start_second") == [
        (A, A),
        (DIRECT,) * 2,
        (B, B),
        (A, B),
    ]


@pytest.mark.parametrize(
    ("native", "computed", "expected"),
    [
        ("google / organic", DIRECT, (DIRECT, 1)),
        (DIRECT, SAFEFRAME, (SAFEFRAME, 1)),
        (SAFEFRAME, A, (A, 2)),
        (B, SAFEFRAME, ("google / cpc", 3)),
        (None, SAFEFRAME, ("google / cpc", 3)),
        (None, A, (A, 4)),
        ("Google / organic", A, ("Google / organic", 5)),
    ],
)
def test_native_label_reconciliation_rules(spark, native, computed, expected):
    df = spark.createDataFrame(
        [(native, computed)], "ga_session_attr string, own string"
    )
    reconciled_df = last_click.reconcile_native_label(df, "own")
    assert values(
        reconciled_df, "final_session_attribution", "rule_number", by="own"
    ) == [expected]


def test_chained_attribution_renews_on_each_visit_until_gap_exceeds_lookback(spark):
    start_times = [T + MONTH, T + 2 * MONTH, T + 3 * MONTH + 1, T + 3 * MONTH + 2]
    rows = [visit(T, A), event(T + MONTH, 5), *map(visit, start_times)]
    chained_df = last_click.chained_last_click(build_sessions(spark, rows))
    assert values(chained_df, "channel", "hops", by="start_second") == [
        (A, 0),
        (A, 1),
        (A, 1),
        (A, 2),
        (DIRECT, None),
        (DIRECT, None),
    ]
