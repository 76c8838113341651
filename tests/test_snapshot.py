from datetime import datetime, timezone

import pytest

from clicktrail.jobs.last_touch_snapshot import LastTouchSnapshot
from tests.builders import DAY, T, event, make_df, stopped_at_commit, visit


def at(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def touches(snapshot):
    rows = snapshot.read().collect()
    assert len(rows) == len({(row.id_kind, row.id_value) for row in rows})
    return {row.id_value: row.last_touch for row in rows}


def test_merge_handles_late_events_expiry_restarts_and_replays(spark, tmp_path):
    late_shard = {"table_suffix": "20251202"}
    old_rows = [
        visit(T - 29 * DAY, "expires / x", device="idle"),
        visit(T - 9 * DAY, "runner-up / x", user="ann"),
        event(T, 5, "best / x", user="ann"),
        visit(T, "shared / x", device="kiosk", user="bob"),
        visit(T + 7200, "not yet / x", device="early"),
    ]
    new_rows = [
        event(T - 40 * DAY, 5, **late_shard),
        event(T - 1, T, device="kiosk", user="cy", **late_shard),
        visit(T + DAY, "fresh / x", device="new"),
    ]
    snapshot = LastTouchSnapshot(spark, str(tmp_path))
    snapshot.merge(make_df(spark, old_rows), at(T + 3600))
    assert touches(snapshot) == {
        "idle": "expires / x",
        "d1": "best / x",
        "ann": "best / x",
        "kiosk": "shared / x",
        "bob": "shared / x",
    }

    now = at(T + DAY + 3600)
    # Crash after the shard is stored, indexed and summarized, but before the snapshot is updated.
    with stopped_at_commit(4):
        snapshot.merge(make_df(spark, new_rows), now)
    for rows, merged_shards in (
        (old_rows, ["20251202"]),
        (new_rows, []),
        (old_rows + new_rows, []),
    ):
        assert snapshot.merge(make_df(spark, rows), now) == merged_shards
        assert touches(snapshot) == {
            "d1": "runner-up / x",
            "ann": "runner-up / x",
            "kiosk": "shared / x",
            "cy": "shared / x",
            "early": "not yet / x",
            "new": "fresh / x",
        }
    with pytest.raises(ValueError, match="back in time"):
        snapshot.merge(make_df(spark, []), at(T))


def test_remerges_shard_when_rows_are_added_updated_or_removed(spark, tmp_path):
    def merge_and_read(*rows):
        assert snapshot.merge(make_df(spark, list(rows)), at(T + DAY)) == ["20251201"]
        return touches(snapshot)

    snapshot = LastTouchSnapshot(spark, str(tmp_path))
    first = visit(T, "a / a")
    assert merge_and_read(first) == {"d1": "a / a"}
    assert merge_and_read(first, visit(T + 9, "b / b", user="u")) == {
        "d1": "b / b",
        "u": "b / b",
    }
    assert merge_and_read(first, visit(T + 9, "c / c", device="d2")) == {
        "d1": "a / a",
        "d2": "c / c",
    }
    assert merge_and_read(visit(T + 9, "b / b", user="u")) == {
        "d1": "b / b",
        "u": "b / b",
    }
