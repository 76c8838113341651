import pytest

from clicktrail.analysis import multi_touch, shopping
from clicktrail.operators.journeys import build_journey_steps, add_step_numbers
from clicktrail.plans.session_facts import label_valid_events, aggregate_session_totals
from tests.builders import DAY, DIRECT, T, event, purchase, treated, values, visit

A, B = "a / a", "b / b"


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        visit(T - 31 * DAY, "too / old"),
        visit(T - 21 * DAY, A),
        visit(T - 14 * DAY, A),
        visit(T - 7 * DAY, B),
        purchase(T, T, 150.0),
        visit(T + DAY, B),
    ]
    return aggregate_session_totals(label_valid_events(treated(spark, rows)))


def test_steps_respect_lookback_and_mark_post_purchase_sessions_abandoned(sessions):
    df = add_step_numbers(build_journey_steps(sessions, with_abandoned=True))
    assert values(
        df, "channel", "step_number", "step_count", "bought", by="start_second"
    ) == [
        (A, 1, 4, True),
        (A, 2, 4, True),
        (B, 3, 4, True),
        (DIRECT, 4, 4, True),
        (B, 1, 1, False),
    ]


def test_each_attribution_model_allocates_expected_revenue(sessions):
    credit_rows = multi_touch.compute_credit_by_model(
        build_journey_steps(sessions)
    ).collect()
    revenue = {(row.model, row.channel): row.credited_revenue for row in credit_rows}
    expected = {
        "last": [0, 0, 150],
        "first": [150, 0, 0],
        "linear": [75, 37.5, 37.5],
        "position": [75, 15, 60],
        "time_decay": [30, 40, 80],
    }
    for model, amounts in expected.items():
        assert [revenue[model, channel] for channel in (A, B, DIRECT)] == pytest.approx(
            amounts
        )


def test_top_paths_collapse_consecutive_duplicate_channels(sessions):
    (top_path,) = multi_touch.get_top_paths(build_journey_steps(sessions)).collect()
    assert tuple(top_path) == (1, f"{A} > {B} > {DIRECT}", 1, 150.0, 4.0, 21.0 * DAY)


def test_top_paths_group_and_break_ties_by_path_string(spark):
    touches_by_device = {
        "in one slice": [(0, A), (1, B)],
        "days apart": [(0, A), (DAY, B)],
        "in one label": [(0, f"{A} > {B}")],
        "reversed": [(0, B), (1, A)],
        "short": [(0, A)],
    }
    rows = [
        purchase(T + 2 * DAY, T + 2 * DAY, device=device)
        for device in touches_by_device
    ]
    for device, touches in touches_by_device.items():
        for offset, label in touches:
            utm_tags = dict(
                zip(("manual_source", "manual_medium"), label.split(" / ", 1))
            )
            rows.append(visit(T + offset, device=device, collected=utm_tags))
    df = build_journey_steps(
        aggregate_session_totals(label_valid_events(treated(spark, rows)))
    )
    assert values(
        multi_touch.get_top_paths(df, limit=2), "path", "journeys", by="path_rank"
    ) == [
        (f"{A} > {B} > {DIRECT}", 3),
        (f"{A} > {DIRECT}", 1),
    ]
    assert multi_touch.get_top_paths(df.limit(0)).isEmpty()


def test_funnel_requires_steps_in_order(spark):
    view, cart, checkout, buy = shopping.FUNNEL_EVENTS
    steps_by_channel = {
        "all at once / x": [(0, buy), (0, checkout), (0, cart), (0, view)],
        "cart too early / x": [(0, cart), (1, view), (2, checkout), (3, buy)],
        "paid too early / x": [
            (0, view),
            (1, checkout),
            (2, cart),
            (3, buy),
            (4000, checkout),
        ],
        "second attempt / x": [
            (0, cart),
            (900, view),
            (1800, cart),
            (2700, checkout),
            (2701, buy),
        ],
    }
    rows = [
        event(T + offset, T, channel, name=event_name, device=channel)
        for channel, steps in steps_by_channel.items()
        for offset, event_name in steps
    ]
    funnel_df = shopping.build_shopping_funnel(treated(spark, rows))
    assert values(
        funnel_df, "viewed", "carted", "checked_out", "purchased", by="channel"
    ) == [
        (1, 1, 1, 1),
        (1, 0, 0, 0),
        (1, 1, 1, 0),
        (1, 1, 1, 1),
    ]
