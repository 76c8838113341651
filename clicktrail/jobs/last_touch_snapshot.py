"""Snapshot of the current last touch per device and user, used to attribute untagged sessions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from clicktrail.columns import DEVICE, IDENTITIES, SESSION
from clicktrail.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_WEEK,
    to_epoch_seconds,
    expand_week_buckets,
)
from clicktrail.jobs.session_store import SessionStore
from clicktrail.operators.last_click import LOOKBACK_DAYS, device_last_click
from clicktrail.operators.normalize import normalize_events
from clicktrail.operators.relational import filter_by_matching_keys
from clicktrail.operators.revisions import ChangeScope
from clicktrail.sources.deliveries import list_shard_names
from clicktrail.sources.tables import ALL_PARTITIONS, PartitionedTable

_IDENTITY_KEYS = ["id_kind", "id_value"]
_SCHEMA = """
    id_kind string, id_value string, touch_second bigint, last_touch string,
    user_pseudo_id string, session_key bigint
"""


class LastTouchSnapshot:
    """A table with one row per identity with an unexpired touch, updated incrementally by shard.

    A late-arriving event can change a session's start time or user, or remove the session. Each row
    therefore references its source session, and session summaries are stored alongside the snapshot
    to find the next most recent touch when that session is revised.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, lookback_days: int = LOOKBACK_DAYS
    ):
        self._lookback_days = lookback_days
        self._store = SessionStore(spark, base_dir)
        # Touches expire across the whole table every night, so every write is a full overwrite.
        self._table = PartitionedTable(
            spark, f"{base_dir}/snapshot", _SCHEMA, ["id_kind"]
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*_IDENTITY_KEYS, "last_touch", "touch_second")

    def credit(self, sessions: DataFrame) -> DataFrame:
        """Apply `device_last_click` to post-snapshot sessions without reading their history."""
        snapshot_touches = (
            self.read()
            .filter(col("id_kind") == "device")
            .withColumnsRenamed({"id_value": DEVICE, "touch_second": "start_second"})
        )
        combined = sessions.unionByName(snapshot_touches, allowMissingColumns=True)
        attributed = device_last_click(combined, self._lookback_days)
        return attributed.filter(isnull("id_kind")).drop("id_kind")

    def merge(self, raw_events: DataFrame, as_of: datetime) -> list[str]:
        """Ingest new or changed shards from `raw_events` and advance the snapshot to `as_of`.

        Each shard must be complete, as it replaces the stored one. Returns the names of the merged
        shards, including any left pending by an interrupted merge.
        """
        as_of_seconds = to_epoch_seconds(as_of)
        checkpoint = self._table.notes()
        if as_of_seconds < checkpoint.get("as_of", as_of_seconds):
            raise ValueError("A snapshot cannot be moved back in time.")

        # The store's metadata records the merge ID of each shard. The snapshot's metadata records
        # the ID of the last merge applied to it.
        merge_id = checkpoint.get("merge", 0) + 1
        shard_merge_ids = self._store.notes()
        events = normalize_events(
            raw_events.withColumnRenamed("table_suffix", "batch"), keep=["batch"]
        )
        incoming_shards = list_shard_names(raw_events)
        shards_to_load = [
            shard for shard in incoming_shards if shard not in shard_merge_ids
        ]
        if existing_shards := [
            shard for shard in incoming_shards if shard in shard_merge_ids
        ]:
            shards_to_load += self._store.differing(events, existing_shards)
        if shards_to_load:
            self._store.restate(
                events, shards_to_load, dict.fromkeys(shards_to_load, merge_id)
            )

        pending_shards = sorted(
            shard
            for shard, stored_id in self._store.notes().items()
            if stored_id == merge_id
        )
        if pending_shards or as_of_seconds != checkpoint.get("as_of"):
            scope = self._store.rebuild(pending_shards) if pending_shards else None
            snapshot = self._advanced(scope, checkpoint.get("as_of"), as_of_seconds)
            self._table.replace(
                snapshot, ALL_PARTITIONS, {"merge": merge_id, "as_of": as_of_seconds}
            )
        return pending_shards

    def _advanced(
        self, scope: ChangeScope | None, prev_as_of: int | None, as_of: int
    ) -> DataFrame:
        lookback_start = as_of - self._lookback_days * SECONDS_PER_DAY
        in_lookback = col("touch_second").between(lookback_start, as_of - 1)
        weeks = expand_week_buckets(
            [as_of // SECONDS_PER_WEEK], days_before=self._lookback_days
        )
        candidates = _extract_identity_touches(self._store.read(weeks)).filter(
            in_lookback
        )
        if prev_as_of is None:
            return _get_latest_touches(candidates)

        stored = self._table.read()
        revised_keys = scope.keys if scope else candidates.select(SESSION).limit(0)
        stale_touches = stored.join(revised_keys, SESSION, "semi")
        return _get_latest_touches(
            stored.filter(in_lookback)
            .join(revised_keys, SESSION, "anti")
            .unionByName(candidates.join(revised_keys, SESSION, "semi"))
            .unionByName(candidates.filter(col("touch_second") >= prev_as_of))
            .unionByName(
                filter_by_matching_keys(candidates, stale_touches, *_IDENTITY_KEYS)
            )
        )


def _extract_identity_touches(sessions: DataFrame) -> DataFrame:
    """Explode each session that has a touch into one row per non-null identity (device, user)."""
    ids = create_map(
        *(part for kind, name in IDENTITIES.items() for part in (lit(kind), name))
    )
    return (
        sessions.filter(isnotnull("last_touch"))
        .select(
            explode(ids).alias(*_IDENTITY_KEYS),
            col("start_second").alias("touch_second"),
            "last_touch",
            *SESSION,
        )
        .filter(isnotnull("id_value"))
    )


def _get_latest_touches(touches: DataFrame) -> DataFrame:
    latest = F.max(struct("touch_second", "last_touch", *SESSION))
    return (
        touches.groupBy(_IDENTITY_KEYS)
        .agg(latest.alias("best"))
        .select(*_IDENTITY_KEYS, "best.*")
    )
