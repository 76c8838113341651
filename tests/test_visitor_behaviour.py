"""Check visit classification and site search on synthetic data against hand-computed results."""

import pytest

from clicktrail.analysis.breakdowns import aggregate_by_visit_kind
from clicktrail.analysis.shopping import summarize_search_outcomes
from clicktrail.operators.timeline import SLICE_SECONDS_KEY
from tests.builders import (
    DAY,
    DIRECT,
    T,
    event,
    param,
    purchase,
    treated,
    values,
    visit,
)


def numbered(day, session_num, touch=None, **kwargs):
    return visit(
        T + day * DAY,
        touch,
        params=(param("ga_session_number", session_num),),
        **kwargs
    )


def search(ts, term, session=T, **kwargs):
    return event(ts, session, params=(param("search_term", term),), **kwargs)


def test_visit_is_returning_only_if_previous_session_was_observed(spark):
    events = [
        *(numbered(0, 1, "a / a"), numbered(0, 0), numbered(0, 2)),
        numbered(1, 2),
        numbered(2, 4),
        numbered(3, 2, device="other"),
        numbered(4, -1),
        numbered(60, 3),
    ]
    report = aggregate_by_visit_kind(treated(spark, events))
    assert values(
        report, "channel", "basis", "visit_kind", "sessions", by="event_date"
    ) == [
        ("a / a", "entry", "new", 1),
        ("a / a", "inherited", "returning", 1),
        ("a / a", "inherited", "returning_unseen", 1),
        (DIRECT, "default", "returning_unseen", 1),
        ("a / a", "inherited", "unnumbered", 1),
        (DIRECT, "default", "returning", 1),
    ]


@pytest.mark.parametrize("slice_seconds", [1, 600])
def test_term_outcomes_count_only_events_strictly_after_first_search(
    spark, configure, slice_seconds
):
    configure(SLICE_SECONDS_KEY, slice_seconds)
    events = [
        search(T, " BOOTS ", touch="a / a"),
        search(T + 1, "Café", session=None),
        purchase(T + 1, T, 5.0),
        search(T + 2, "boots"),
        search(T + 3, "  ", revenue=99.0),
        *[purchase(T + 4, T, 20.0)] * 2,
        *(search(T + 4, "hats"), search(T + 4, "socks")),
    ]
    assert sorted(summarize_search_outcomes(treated(spark, events)).collect()) == [
        ("a / a", "boots", 2, 1, 1, 0, 1, 45),
        ("a / a", "café", 1, 1, 1, 0, 1, 40),
        ("a / a", "hats", 1, 1, 0, 1, 0, 0),
        ("a / a", "socks", 1, 1, 0, 1, 0, 0),
    ]
