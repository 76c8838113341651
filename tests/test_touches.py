import pytest

from clicktrail.operators import touches
from tests.builders import DIRECT, event, treated, values

TAGGED_URL = "/?utm_source=a+b&utm_medium=c"


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("/?utm_medium=m&utm_source=caf%C3%A9+x", ("café x", "m")),
        ("/?x_utm_source=a%26b&utm_medium=c#top", ("a", "c#top")),
        ("/?utm_source=autm_source=b&utm_medium=", ("a", "")),
        ("/?%75tm%5Fsource=hidden", ("hidden", None)),
        ("/?utm_source=%2541", ("%41", None)),
        ("/?utm_source=%E9", ("�", None)),
        ("/?utm_source=a+%41&off=50%", ("a+%41", None)),
        ("/?utm_source=%+1", ("%+1", None)),
        ("/?UTM_SOURCE=a", (None, None)),
        pytest.param(
            "/?q=" + "%41" * 50_000 + "&utm_source=far", ("far", None), id="very long"
        ),
    ],
)
def test_extracts_utm_params_from_url(spark, url, expected):
    utm_df = touches.extract_utm(treated(spark, [event(url=url)]))
    assert values(utm_df, "utm_source", "utm_medium") == [expected]


@pytest.mark.parametrize(
    ("details", "standard", "daily"),
    [
        ({}, None, None),
        ({"touch": "lone"}, "lone / (not set)", "lone / (not set)"),
        (
            {"touch": "Data Not Available / cpc"},
            "(not set) / cpc",
            "Data Not Available / cpc",
        ),
        (
            {"touch": "data not available / data not available"},
            "data not available / data not available",
            None,
        ),
        (
            {"touch": "Data Not Available / Data Not Available", "url": TAGGED_URL},
            "a b / c",
            None,
        ),
        ({"touch": "x / y", "url": TAGGED_URL}, "x / y", "x / y"),
        ({"url": "/?utm_source=lone"}, None, None),
    ],
)
def test_touch_labels_with_and_without_url_fallback(spark, details, standard, daily):
    events = treated(spark, [event(**details)])
    assert values(touches.label_with_url_fallback(events), "touch_label") == [standard]
    assert values(touches.label_without_url(events), "touch_label") == [daily]


def test_raw_url_label_ignores_collected_tags_and_skips_decoding(spark):
    events = treated(spark, [event(touch="x / y", url="/?utm_source=a+%41")])
    assert values(touches.label_from_raw_url(events), "touch_label") == [
        "a+%41 / (not set)"
    ]


def test_ignored_direct_touch_does_not_fall_back_to_url(spark):
    events = treated(spark, [event(touch=DIRECT, url=TAGGED_URL)])
    assert values(touches.label_ignoring_direct(events), "touch_label") == [None]
