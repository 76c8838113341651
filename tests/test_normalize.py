from datetime import date

import pytest

from clicktrail.functions.params import INTEGER, Param
from clicktrail.operators.normalize import (
    RECOVERED_COLUMNS,
    normalize_events,
    recover_mistyped_params,
)
from tests.builders import T, event, make_df, param, treated, values

CORRECTED_COLUMNS = (
    "treated_manual_source",
    "treated_manual_medium",
    "treated_manual_campaign_name",
)
FIRST_USER = {"source": "ads", "medium": "paid", "name": "launch"}


def test_all_null_event_yields_one_row_with_74_columns(spark):
    (row,) = treated(spark, [{}]).collect()
    assert len(row) == 74
    assert {name: value for name, value in row.asDict().items() if value} == {
        "origem_dados": "app"
    }


@pytest.mark.parametrize(
    ("details", "expected"),
    [
        (
            {
                "name": "first_visit",
                "collected": {"gclid": "g"},
                "traffic_source": FIRST_USER,
            },
            ("ads", "paid", "launch"),
        ),
        ({"name": "first_open", "collected": {"gclid": "g"}}, (None, None, None)),
        (
            {"name": "first_visit", "touch": "blog", "traffic_source": FIRST_USER},
            ("blog", "paid", "launch"),
        ),
        (
            {
                "touch": "google / organic",
                "collected": {"gclid": "", "manual_campaign_name": "x"},
            },
            ("google", "cpc", "(cpc)"),
        ),
        (
            {"touch": "Google / organic", "collected": {"gclid": "g"}},
            ("google", "cpc", None),
        ),
        ({"collected": {"gclid": "g", "dclid": "d"}}, ("google", "cpc", None)),
        ({"collected": {"dclid": "d"}}, ("dbm", "cpm", "(cpm)")),
        (
            {"collected": {"dclid": "d"}, "url": "/?gbraid=1"},
            ("google", "cpc", "(cpm)"),
        ),
        ({"touch": "news / email", "url": "/?%67braid=1"}, ("news", "email", None)),
    ],
)
def test_traffic_source_correction(spark, details, expected):
    assert values(treated(spark, [event(**details)]), *CORRECTED_COLUMNS) == [expected]


def test_event_date_parses_only_valid_yyyymmdd(spark):
    invalid_dates = [
        "20250229",
        "2025011",
        "2025011T",
        "20250101\n",
        "00000101",
        "２0250101",
        None,
    ]
    events = [
        event(T + n, event_date=date_str)
        for n, date_str in enumerate(["20240229", *invalid_dates])
    ]
    assert (
        values(treated(spark, events), "event_date") == [date(2024, 2, 29)] + [None] * 7
    )


def test_timestamp_seconds_are_floored_before_and_after_epoch(spark):
    events_df = treated(spark, [event(-0.5), event(1.999)])
    assert values(events_df, "event_timestamp_seconds") == [-1, 1]


@pytest.mark.parametrize("key", ["coupon", "transaction_id"])
def test_param_extraction_uses_only_first_match_and_declared_type(spark, key):
    param_lists = [
        [None, param(None, "no key"), param(key, "first"), param(key, "second")],
        [param(key, 5), param(key, "second")],
        [param(key.upper(), "other key")],
        [],
        None,
    ]
    events = [
        event(T + n, event_params=entries) for n, entries in enumerate(param_lists)
    ]
    assert values(treated(spark, events), f"ep_{key}") == [
        "first",
        None,
        None,
        None,
        None,
    ]


def test_strict_mode_rejects_duplicates_only_for_extracted_params(spark):
    def normalize_with_duplicate_param(key):
        raw_df = make_df(spark, [event(params=(param(key, "a"), param(key, "b"))), {}])
        return normalize_events(raw_df, strict_params=True).collect()

    assert len(normalize_with_duplicate_param("not_extracted")) == 2
    with pytest.raises(Exception, match="repeats an extracted parameter"):
        normalize_with_duplicate_param("coupon")


def test_extracts_custom_params(spark):
    raw_df = make_df(
        spark, [event(params=(param("it's \\ odd", "yes"), param("entrances", 1)))]
    )
    params = [Param("it's \\ odd", alias="odd"), Param("entrances", INTEGER)]
    assert values(
        normalize_events(raw_df, params=params), "ep_odd", "ep_entrances"
    ) == [("yes", 1)]


def test_recovers_only_plain_numbers_from_string_params(spark):
    events = [
        event(
            T,
            "123",
            params=(param("shipping", 0), param("tax", "-1.50"), param("value", 2.5)),
        ),
        event(T + 1, "9" * 19, params=(param("shipping", "1e3"), param("tax", " 1"))),
        event(T + 2, "-1", params=(param("shipping", "1."), param("value", "1\n"))),
    ]
    recovered = values(
        recover_mistyped_params(make_df(spark, events)), *RECOVERED_COLUMNS
    )
    assert recovered == [(0.0, -1.5, 2.5, 123), (None,) * 4, (None,) * 4]
