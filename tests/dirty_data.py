"""Synthetic test tables with deliberate data quality issues.

Low-cardinality values and timestamps make ties, overlaps and exact boundary cases common.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.builders import DAY, DIRECT, T, event, param, write_table

# Days from December 1. Several are exactly 30 days apart or on a reporting window boundary.
DAY_OFFSETS = (
    -95,
    -61,
    -31,
    -30,
    -7,
    -1,
    0,
    0,
    8,
    12,
    16,
    23,
    29,
    30,
    30,
    31,
    37,
    40,
    41,
    42,
    42,
)

# Seconds from noon, covering ties, time slice and repair tolerance boundaries, and midnight.
SECOND_OFFSETS = (
    0,
    0,
    0.5,
    1,
    599.999,
    600,
    1800,
    1801,
    3601,
    7200,
    43199,
    43200,
    43201,
)

DEVICES = ("busy",) * 8 + ("a", "a1", "", "ü", "\U0001f600", "～", None, *"bcdefghijk")
USERS = (None,) * 12 + ("", "undefined")
EVENT_NAMES = (
    *("view_item", "add_to_cart", "begin_checkout", "purchase") * 2,
    *("page_view", "first_visit", "first_open", "view_promotion", "select_promotion"),
    *("Purchase", "refund", None),
)
PLATFORMS = ("WEB",) * 8 + ("web", "IOS", "Android", None)
SAFEFRAME = "x.safeframe.googlesyndication.com / referral"
TOUCHES = (
    *(
        "google / organic",
        "google / youtube",
        "news / e-mail",
        "my-blog / referral",
        "-x / y",
    ),
    *(
        "Data Not Available / Data Not Available",
        "data not available / DATA not available",
    ),
    *("Data Not Available / cpc", " / ", "lone", "Ação / rádio", "a-b." + SAFEFRAME),
    *(SAFEFRAME, DIRECT),
)
NATIVE_CHANNELS = (
    None,
    None,
    "(not set) / (not set)",
    "google / organic",
    "ads / cpc",
    SAFEFRAME,
    DIRECT,
)
URLS = (
    *(
        "",
        "https://shop.example/",
        "https://shop.example/p#top",
        "https://shop.example/p!?wbraid",
    ),
    *("/?utm_source=a+b&utm_medium=c%C3%A9", "/?x_utm_source=a%26b&utm_medium=c#top"),
    *(
        "/?utm_source=100%&utm_medium=a+b",
        "/?utm_source=%E9&utm_medium=%F0%9F",
        "/?utm_source=",
    ),
    *("/?utm%5Fsource=a&%75tm_medium=b", "/?utm_source=autm_source=b&utm_medium=%+1\n"),
)
TRANSACTION_IDS = (
    *(f"T{n}" for n in range(40)),
    "",
    "(not set)",
    "x nao-aplicavel",
    None,
)
CLICK_IDS = ("g1", "g2", "g3", "")
SEARCH_TERMS = (
    "boots",
    " Boots ",
    "red  boots",
    "CAFÉ",
    "café",
    "cafe",
    "\tboots",
    " ",
    "",
    7,
)
SESSION_NUMBERS = (1, 2, 2, 3, 5, 0, -1, "1", 2**63 - 1)
CONSENTS = ("Yes",) * 4 + ("No", "no", None)


def write_dirty_tables(
    output_dir: Path, seed: int = 0, num_sessions: int = 450
) -> None:
    rng = random.Random(seed)
    raw_events = _events(rng, num_sessions, DAY_OFFSETS)
    tables = {
        "raw_events": [row for row in raw_events if row["table_suffix"] <= "20260112"],
        "restated_events": _make_restated_events(rng, raw_events),
        "intraday_events": _make_intraday_events(rng),
        "export_lines": _make_export_lines(rng, raw_events),
        "ad_campaigns": [
            {
                "campaign_id": 1,
                "ad_source": "google",
                "ad_medium": "cpc",
                "campaign_name": "sale",
            },
            {"campaign_id": 2, "ad_source": "radio", "ad_medium": "audio"},
            {"campaign_id": 3, "ad_source": "half", "campaign_name": "sale"},
        ],
        "ad_click_log": [_make_click(rng) for _ in range(80)],
        "ad_costs": _make_costs(rng),
        "order_updates": _make_order_updates(rng),
    }
    for table, rows in tables.items():
        write_table(output_dir, table, rows)


def _instant(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def _maybe_choice(rng: random.Random, probability: float, choices: tuple):
    return rng.choice(choices) if rng.random() < probability else None


def _events(
    rng: random.Random, num_sessions: int, day_offsets: tuple[int, ...]
) -> list[dict]:
    rows = []
    for _ in range(num_sessions):
        noon = T + DAY * rng.choice(day_offsets)
        device = rng.choice(DEVICES)
        native_channel = rng.choice(NATIVE_CHANNELS)
        start_index = rng.randrange(len(SECOND_OFFSETS))
        session_id = int(noon + SECOND_OFFSETS[start_index]) + rng.choice(
            (0, 0, 0, 1, 1800, 1801, -30 * DAY)
        )
        for _ in range(rng.choice((1, 1, 2, 3, 8))):
            event_time = noon + rng.choice(
                SECOND_OFFSETS[start_index : start_index + 4]
            )
            row = _with_visit_details(
                _make_event(rng, event_time, session_id, device, native_channel)
            )
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(
                    row
                    | {"table_suffix": _format_shard_name(noon + rng.choice((0, DAY)))}
                )
    rng.shuffle(rows)
    return rows


def _make_event(
    rng: random.Random,
    event_time: float,
    session_id: int,
    device: str,
    native_channel: str,
) -> dict:
    device_user_id = f"u{DEVICES.index(device) // 2 + (rng.random() < 0.03)}"
    extra_params = (
        param("shipping", rng.choice((2.5, 0.0, 7, "3.25", "1e3", None))),
        param("session_engaged", rng.choice((1, "1", 0, "0"))),
        param("promotion_id", rng.choice(("p1", "p2", "", None))),
        param(
            rng.choice(("tax", "value", "shipping")),
            rng.choice((1.5, 0, "-2", "3\n", "٣")),
        ),
        rng.choice(
            (param("ga_session_id", 7), param(None, 1), param("Coupon", "x"), None)
        ),
    )
    row = event(
        event_time,
        rng.choice((session_id,) * 8 + (None, None, str(session_id))),
        _maybe_choice(rng, 0.2, TOUCHES),
        device=device,
        user=rng.choice((*USERS, *[device_user_id] * 5)),
        name=rng.choice(EVENT_NAMES),
        native=native_channel if rng.random() < 0.85 else rng.choice(NATIVE_CHANNELS),
        url=_maybe_choice(rng, 0.2, URLS),
        revenue=_maybe_choice(rng, 0.3, (0.0, 9.99, 120.5)),
        transaction=_maybe_choice(rng, 0.6, TRANSACTION_IDS),
        params=tuple(extra for extra in extra_params if rng.random() < 0.4),
        collected={
            "gclid": _maybe_choice(rng, 0.06, CLICK_IDS),
            "dclid": _maybe_choice(rng, 0.03, ("d",)),
            "manual_campaign_name": _maybe_choice(rng, 0.4, ("spring", "")),
            "manual_term": _maybe_choice(rng, 0.3, ("shoes", "bags")),
        },
        platform=rng.choice(PLATFORMS),
        geo=_maybe_choice(rng, 0.7, ({"region": "North"}, {"region": ""}, {})),
        traffic_source=_maybe_choice(
            rng, 0.5, ({"source": "ads", "medium": "paid"}, {"medium": "m"})
        ),
        table_suffix=_format_shard_name(
            event_time + rng.choice((0,) * 20 + (DAY, 3 * DAY))
        ),
    )
    row["device"] = {
        "category": rng.choice(("desktop", "Mobile", "tablet", "tv", None))
    }
    corruptions = (
        {"event_timestamp": None},
        {"event_params": rng.choice((None, []))},
        {
            "event_date": rng.choice(
                (None, "", "20251232", "2025-12-01", "2025121", "20251201\n")
            )
        },
        {"event_date": _format_shard_name(event_time + rng.choice((-DAY, 40 * DAY)))},
    )
    return row | (_maybe_choice(rng, 0.1, corruptions) or {})


def _with_visit_details(row: dict) -> dict:
    """Add consent and an optional search term and session number, deterministically per row."""
    rng = random.Random(repr(row))
    extra_params = (
        param("search_term", rng.choice(SEARCH_TERMS)),
        param("ga_session_number", rng.choice(SESSION_NUMBERS)),
    )
    params = row["event_params"]
    return row | {
        "event_params": params
        and [*params, *(extra for extra in extra_params if rng.random() < 0.4)],
        "privacy_info": {"ads_storage": rng.choice(CONSENTS)},
    }


def _format_shard_name(epoch_seconds: float) -> str:
    return _instant(epoch_seconds).strftime("%Y%m%d")


def _make_restated_events(rng: random.Random, raw_events: list[dict]) -> list[dict]:
    rows = []
    for hours, day in enumerate((-7, 16, 16, 20)):
        shard = _format_shard_name(T + day * DAY)
        sampled_events = [
            row
            for row in raw_events
            if row["table_suffix"] == shard and rng.random() < 0.7
        ]
        export_metadata = {
            "table_suffix": shard,
            "exported_at": _instant(T) + timedelta(50, hours=hours),
        }
        rows += [
            row | export_metadata for row in sampled_events + _events(rng, 5, (day,))
        ]
    return rows


def _make_intraday_events(rng: random.Random) -> list[dict]:
    rows = []
    for row in _events(rng, 60, (42, 43, 43)):
        event_time = (row["event_timestamp"] or T * 10**6) / 10**6
        for _ in range(rng.choice((1, 1, 2))):
            received_at = _instant(
                event_time + rng.choice((1, 1, 3600, 3600.5, 9 * DAY))
            )
            shard = f"intraday_{row['table_suffix']}"
            rows.append(row | {"table_suffix": shard, "received_at": received_at})
    return rows


def _make_export_lines(rng: random.Random, raw_events: list[dict]) -> list[dict]:
    lines = [
        json.dumps(row)[: rng.choice((None, None, 50))] for row in raw_events[:40]
    ] + [None, " ", "7"]
    return [
        {"file_name": "events.json", "line_number": line_number, "line_text": line}
        for line_number, line in enumerate(lines, 1)
    ]


def _make_click(rng: random.Random) -> dict:
    return {
        "gclid": rng.choice((*CLICK_IDS[1:], "never-landed")),
        "campaign_id": rng.choice((1, 2, 9, None)),
        "search_keyword": rng.choice(("shoes", "bags", None)),
        "clicked_at": _instant(
            T + DAY * rng.choice(DAY_OFFSETS[4:]) + rng.choice((0, 1, 60, 61, 43200))
        ),
    }


def _make_costs(rng: random.Random) -> list[dict]:
    rows = [
        {
            "ad_id": ad_id,
            "campaign_id": rng.choice((1, 1, 2, 3, 9)),
            "cost_date": _instant(T + day * DAY).date(),
            "spend": rng.choice((None, 0.0, 12.5, 40.0)),
            "loaded_at": _instant(T + load_offset),
        }
        for ad_id in range(3)
        for day in sorted(set(DAY_OFFSETS))
        for load_offset in range(rng.choice((1, 2)))
    ]
    return rows + rows[::7]


def _make_order_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "transaction_id": rng.choice((*TRANSACTION_IDS[10:-1], "untracked")),
            "order_status": rng.choice(
                ("placed", "paid", "cancelled", "refunded", "Refunded")
            ),
            "order_total": rng.choice((None, 9.99, 120.5, 120.504, 120.51)),
            "updated_at": _instant(T + DAY * rng.choice((0, 0, 10, 20))),
        }
        for update_id in range(90)
    ]
    return rows + rows[::9]
