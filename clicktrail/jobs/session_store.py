"""Session storage: the fact table for analysts and the summaries used by incremental jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicktrail.columns import SESSION
from clicktrail.functions.dates import week_bucket
from clicktrail.operators.normalize import normalize_events
from clicktrail.operators.revisions import (
    SESSION_DAY_KEY,
    ChangeScope,
    get_change_scope,
    key_days,
    get_full_refresh_scope,
    with_base_session_key,
)
from clicktrail.operators.touches import TOUCH_COLUMNS
from clicktrail.plans.channel_report import aggregate_sessions, filter_report_events
from clicktrail.plans.rules import BLENDED, Rules
from clicktrail.plans.session_facts import FACT_COLUMNS, session_facts
from clicktrail.runtime import materialize, scoped_parallelism
from clicktrail.sources.deliveries import find_changed_shards, restore_shard_name
from clicktrail.sources.schemas import RAW_EVENTS_SCHEMA
from clicktrail.sources.tables import (
    ALL_PARTITIONS,
    KeyedTable,
    PartitionedTable,
    create_empty_df,
)

# The minimum set of event columns needed to rebuild a session later.
REBUILD_COLUMNS = (*TOUCH_COLUMNS, "event_timestamp_seconds")

_SESSION_DATE_SCHEMA = "user_pseudo_id string, session_key bigint, event_date date"
_SUMMARY_SCHEMA = """
    user_pseudo_id string, session_key bigint, event_date date, start_second bigint,
    user_id string, entry_touch string, last_touch string,
    native_labels array<struct<platform: string, ga_session_attr: string>>,
    first_native_label string, counted_events bigint,
    purchase_events bigint, shipping double, total_revenue double, quoted_shipping double
"""


def write_session_facts(treated: DataFrame, path: str) -> PartitionedTable:
    """Rebuild the whole fact table, partitioned by session date."""
    facts = session_facts(treated).select(*FACT_COLUMNS)
    table = PartitionedTable(treated.sparkSession, path, facts.schema, ["event_date"])
    # A late event can move a session to another date, so also clear partitions that end up empty.
    with scoped_parallelism(treated):
        table.replace(facts, clear=ALL_PARTITIONS)
    return table


class SessionStore:
    """Stores ingested events and maintains an exact, up-to-date summary of every session.

    Events are partitioned by date and summaries by session start week. A third table indexes the
    dates on which each session key appears, so a batch reads only the partitions it can affect.

    Args:
        rules: Rules for labelling, repairing and aggregating events.
        columns: The treated columns to store. Must include `REBUILD_COLUMNS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rules: Rules = BLENDED,
        columns: Sequence[str] = REBUILD_COLUMNS,
    ):
        self._rules, self._columns = rules, columns
        empty_events = normalize_events(
            create_empty_df(spark, RAW_EVENTS_SCHEMA)
        ).withColumn("batch", lit(""))
        schema = self._stored_form(empty_events).schema
        self._events = PartitionedTable(
            spark, f"{base_dir}/events", schema, ["event_date", "batch"]
        )
        key_week, start_week = map(
            week_bucket, (col("session_key"), col("start_second"))
        )
        self._key_days = KeyedTable(
            spark,
            f"{base_dir}/key_days",
            _SESSION_DATE_SCHEMA,
            SESSION_DAY_KEY,
            key_week,
        )
        self._sessions = KeyedTable(
            spark, f"{base_dir}/sessions", _SUMMARY_SCHEMA, SESSION, start_week
        )

    def read(self, weeks: Iterable[int] | None = None) -> DataFrame:
        """Read the `aggregate_sessions` output for all stored events, optionally by start week."""
        return self._sessions.read(weeks)

    def add(self, treated: DataFrame, batch: str) -> ChangeScope | None:
        """Store a named batch of events and rebuild the sessions that it can affect.

        This is idempotent: adding the same batch again returns the same change scope, so an
        interrupted caller can retry its own work.
        """
        events = self._stored_form(treated.withColumn("batch", lit(batch)))
        self._events.replace(events)
        return self.rebuild([batch])

    def differing(self, treated: DataFrame, batches: list[str]) -> list[str]:
        """Return the subset of `batches` whose stored events differ from those in `treated`."""
        incoming = self._stored_form(treated).filter(col("batch").isin(batches))
        return find_changed_shards(
            incoming, self._read(batches).filter(~col("withdrawn")), "batch"
        )

    def restate(self, treated: DataFrame, batches: list[str], metadata: dict) -> None:
        """Insert or overwrite `batches` with the events in `treated`. Call `rebuild` on them next.

        Removed events are kept as `withdrawn` tombstones, so their sessions can still be found.
        """
        incoming = self._stored_form(treated).filter(col("batch").isin(batches))
        stored = self._read(batches).withColumn("withdrawn", lit(False))
        tombstones = stored.subtract(incoming).withColumn("withdrawn", lit(True))
        self._events.replace(incoming.union(tombstones), notes=metadata)

    def notes(self) -> dict:
        """Return the metadata recorded by calls to `restate`."""
        return self._events.notes()

    def rebuild(self, batches: list[str]) -> ChangeScope | None:
        """Recompute the session summaries that the given stored batches can affect."""
        if self._sessions.exists():
            changed_keys = materialize(key_days(self._seen(self._read(batches))))
            self._key_days.merge(changed_keys, lambda df: df.distinct())
            scope = get_change_scope(changed_keys, self._events_on, self._days_of)
        else:
            events = self._seen(self._events.read())
            self._key_days.merge(key_days(events), lambda df: df.distinct())
            scope = get_full_refresh_scope(events)
        if scope:
            summaries = aggregate_sessions(
                scope.events.filter(~col("withdrawn")), self._rules
            )
            self._sessions.upsert(
                scope.narrow(summaries, *SESSION), scope.keys, scope.weeks
            )
        return scope

    def _stored_form(self, treated: DataFrame) -> DataFrame:
        withdrawn = lit(False).alias("withdrawn")
        return with_base_session_key(treated.select(*self._columns, "batch", withdrawn))

    def _read(self, batches: list[str]) -> DataFrame:
        return self._events.read(batch=batches).withColumn(
            "batch", restore_shard_name("batch")
        )

    def _seen(self, events: DataFrame) -> DataFrame:
        projected = events.select(*REBUILD_COLUMNS, "session_key", "withdrawn")
        return filter_report_events(projected, None, self._rules)

    def _events_on(self, dates: list) -> DataFrame:
        return self._seen(self._events.read(event_date=dates))

    def _days_of(self, keys: DataFrame) -> DataFrame:
        return self._key_days.read(self._key_days.buckets_of(keys))
