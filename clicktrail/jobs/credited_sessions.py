"""Incremental last-click attribution: each batch recomputes only the sessions it can affect."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, unix_date

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.dates import SECONDS_PER_DAY, week_bucket, expand_week_buckets
from clicktrail.jobs.session_store import REBUILD_COLUMNS, SessionStore
from clicktrail.operators.relational import look_up
from clicktrail.operators.revisions import ChangeScope
from clicktrail.plans.channel_report import credit_sessions
from clicktrail.plans.rules import Rules
from clicktrail.runtime import materialize
from clicktrail.sources.tables import KeyedTable

_EPOCH = date(1970, 1, 1)


class CreditedSessionStore:
    """A `SessionStore` plus a date-partitioned table of its `credit_sessions` results."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules,
        columns: Sequence[str] = REBUILD_COLUMNS,
    ):
        self._rules = rules
        self._store = SessionStore(spark, folder, rules, columns)
        schema = credit_sessions(self._store.read(weeks=[]), rules).schema
        epoch_day = unix_date("event_date")
        self._table = KeyedTable(
            spark, f"{folder}/credited", schema, SESSION, epoch_day
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        return self._table.read(None if dates is None else _to_epoch_days(dates))

    def add(self, treated: DataFrame, batch: str) -> set[date]:
        """Ingest a named batch of events and return the dates whose sessions may have changed.

        Idempotent: adding the same batch again changes nothing and returns the same dates.
        """
        scope = self._store.add(treated, batch)
        if scope is None:
            return set()
        if not self._table.exists():
            self._table.upsert(credit_sessions(self._store.read(), self._rules))
            return scope.dates

        affected = materialize(self._heirs(scope))
        agg_exprs = collect_set(week_bucket(col("start_second"))), collect_set(
            "event_date"
        )
        weeks, affected_dates = affected.agg(*agg_exprs).first()
        history = self._store.read(
            expand_week_buckets(weeks, days_before=self._rules.lookback_days)
        )
        credited = credit_sessions(
            self._of_same_identity(history, affected), self._rules
        )

        dates = scope.dates.union(affected_dates)
        keys = affected.select(SESSION)
        changed_keys = scope.keys.union(keys)
        self._table.upsert(
            credited.join(keys, SESSION, "semi"), changed_keys, _to_epoch_days(dates)
        )
        return dates

    def _heirs(self, scope: ChangeScope) -> DataFrame:
        """Return changed sessions and any whose old or new attribution could depend on them."""
        days = self._rules.lookback_days
        sessions = self._store.read(expand_week_buckets(scope.weeks, days_after=days))
        in_window = sessions.filter(
            scope.reaches(col("start_second"), days * SECONDS_PER_DAY)
        )
        candidates = in_window.select(*SESSION, "user_id", "event_date", "start_second")
        return self._of_same_identity(candidates, scope.events)

    def _of_same_identity(self, sessions: DataFrame, reference: DataFrame) -> DataFrame:
        """Keep sessions that match `reference` on device, or on user if `blend_users` is set."""
        flagged, flags = sessions, []
        for id_column in [DEVICE, "user_id"] if self._rules.blend_users else [DEVICE]:
            flags.append(f"_same_{id_column}")
            lookup = (
                reference.select(id_column, lit(True).alias(flags[-1]))
                .dropna()
                .distinct()
            )
            flagged = look_up(flagged, lookup, id_column)
        return flagged.filter(coalesce(*flags)).drop(*flags)


def _to_epoch_days(dates: Iterable[date]) -> set[int]:
    return {(day - _EPOCH).days for day in dates}
