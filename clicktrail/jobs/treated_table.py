"""The table of treated (normalized) events, which reports can read instead of the nested export."""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clicktrail.functions.dates import DateRange, format_compact_date
from clicktrail.operators.normalize import (
    RECOVERED_COLUMNS,
    normalize_events,
    recover_mistyped_params,
    get_treated_columns,
)
from clicktrail.runtime import use_wide_row_settings
from clicktrail.sources.deliveries import (
    DAILY,
    INTRADAY,
    ORIGINS,
    Delivery,
    is_clustered_by_shard,
    daily_delivery,
    find_changed_shards,
    of_shards,
    restore_shard_name,
)
from clicktrail.sources.export import scan_shards
from clicktrail.sources.schemas import RAW_EVENTS_SCHEMA
from clicktrail.sources.tables import (
    PartitionedTable,
    create_empty_df,
    read_stored,
    read_stored_schema,
)

ROWS_PER_COMMIT = 2_000_000_000


class TreatedTable:
    """Treated events, each with its shard (`table_suffix`) and the `origin` of that shard.

    The table is partitioned by `event_date` and then by shard. A shard's late-arriving events get
    their own files under their earlier dates, so loading one shard never reads or rewrites another.
    Table metadata records which delivery of each shard is stored. This makes loads resumable, and
    the result independent of the order in which origins and restatements arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._path = spark, path
        stored_schema = read_stored_schema(spark, path) or StructType()
        self._open(recovers=set(RECOVERED_COLUMNS) <= set(stored_schema.names))

    def read(self, dates: DateRange | None = None) -> DataFrame:
        events = self._table.read(event_date=dates) if dates else self._table.read()
        return events.withColumn("table_suffix", restore_shard_name())

    def shards(self) -> dict[str, str]:
        """Return the origin of each stored shard, keyed by shard name."""
        return {name: ORIGINS[rank] for name, (rank, *_) in self._table.notes().items()}

    def load(
        self,
        delivery: Delivery,
        rows_per_commit: int = ROWS_PER_COMMIT,
        grouped: bool = False,
    ) -> list[str]:
        """Load the delivered shards that are new or supersede stored ones, and return their names.

        A shard supersedes one with a lower origin rank or version. On a tie, it is loaded only if
        its events differ, so corrections are loaded regardless of size and duplicates are skipped.

        Args:
            rows_per_commit: Approximate number of events per commit. An interruption loses only
                the current commit.
            grouped: Set if each input file contains a single shard, to skip the scan that detects
                this. Events are then written without a shuffle, which would create many small
                files if the input mixed shards.
        """
        stored_meta = self._table.notes()
        incoming_meta = self._notes_of(delivery)
        superseding = [
            name
            for name, meta in incoming_meta.items()
            if meta > stored_meta.get(name, [])
        ]
        same_version = [
            name
            for name, meta in incoming_meta.items()
            if meta == stored_meta.get(name)
        ]
        shards_to_load = sorted(superseding + self._differing(delivery, same_version))
        for shard_names in _iter_commit_batches(
            delivery, shards_to_load, rows_per_commit
        ):
            self._store(delivery, shard_names, grouped)
        return shards_to_load

    def add_recovered_params(self, *deliveries: Delivery) -> None:
        """Backfill the `recover_mistyped_params` columns and include them in all later loads.

        Treated events no longer have the other typed value fields and have no join key, so the
        shards are reprocessed from `deliveries`, which must contain every stored shard unchanged.
        """
        self._open(recovers=True)
        stored_meta = self._table.notes()
        for delivery in deliveries:
            incoming_meta = self._notes_of(delivery).items()
            pending_shards = [
                name
                for name, (*meta, _) in incoming_meta
                if stored_meta.get(name) == [*meta, False]
            ]
            for shard_names in _iter_commit_batches(
                delivery, sorted(pending_shards), ROWS_PER_COMMIT
            ):
                self._extend(delivery, shard_names)
        missing = sorted(
            name
            for name, (*_, recovered) in self._table.notes().items()
            if not recovered
        )
        if missing:
            raise ValueError(
                f"The stored deliveries of these shards were not given: {missing}"
            )

    def _store(
        self,
        delivery: Delivery,
        shard_names: list[str],
        grouped: bool = False,
        accept: Callable[[DataFrame], bool] | None = None,
    ) -> None:
        events = of_shards(delivery.events, shard_names)
        incoming_meta = self._notes_of(delivery)
        with use_wide_row_settings(events.sparkSession):
            self._table.replace(
                self._stored_form(events, delivery.origin),
                clear={"table_suffix": shard_names},
                notes={name: incoming_meta[name] for name in shard_names},
                # The intraday feed is no longer clustered by shard after deduplication.
                grouped=grouped
                or (delivery.origin != INTRADAY and is_clustered_by_shard(events)),
                accept=accept,
            )

    def _extend(self, delivery: Delivery, shard_names: list[str]) -> None:
        """Rewrite the given shards, skipping any whose existing column values would change.

        The staged files are compared before the commit, so events are normalized only once.
        """
        stored = self._table.read(table_suffix=shard_names).select(
            *get_treated_columns(), "table_suffix"
        )
        changed_shards = set()

        def check_unchanged(staged: DataFrame) -> bool:
            changed_shards.update(
                find_changed_shards(staged.select(stored.columns), stored)
            )
            return not changed_shards

        self._store(delivery, shard_names, accept=check_unchanged)
        if changed_shards and (
            unchanged_shards := sorted(set(shard_names) - changed_shards)
        ):
            self._store(delivery, unchanged_shards)

    def _open(self, recovers: bool) -> None:
        self._recovers = recovers
        schema = self._stored_form(
            create_empty_df(self.spark, RAW_EVENTS_SCHEMA), DAILY
        ).schema
        partition_by = ["event_date", "table_suffix"]
        self._table = PartitionedTable(self.spark, self._path, schema, partition_by)

    def _notes_of(self, delivery: Delivery) -> dict[str, list]:
        """Build per-shard metadata: origin rank, version and whether it gets recovered columns."""
        rank = ORIGINS.index(delivery.origin)
        shards = delivery.shards.items()
        return {name: [rank, shard.version, self._recovers] for name, shard in shards}

    def _differing(self, delivery: Delivery, shard_names: list[str]) -> list[str]:
        """Return the subset of `shard_names` whose delivered events differ from the stored ones."""
        if not shard_names:
            return []
        incoming = normalize_events(
            of_shards(delivery.events, shard_names), keep=["table_suffix"]
        )
        stored = self._table.read(table_suffix=shard_names).select(
            *get_treated_columns(), "table_suffix"
        )
        return find_changed_shards(incoming, stored)

    def _stored_form(self, raw_events: DataFrame, origin: str) -> DataFrame:
        extra_cols = ["table_suffix", "origin"]
        if self._recovers:
            raw_events = recover_mistyped_params(raw_events)
            extra_cols = [*extra_cols, *RECOVERED_COLUMNS]
        return normalize_events(
            raw_events.withColumn("origin", lit(origin)), extra_cols
        )


def read_treated(
    spark: SparkSession, path: str, dates: DateRange | None = None
) -> DataFrame:
    """Read a treated table, optionally filtered to `dates`. Intended for read-only jobs."""
    events = (
        read_stored(spark, path, event_date=dates)
        if dates
        else read_stored(spark, path)
    )
    return events.withColumn("table_suffix", restore_shard_name())


def backfill_shards(
    table: TreatedTable, data_dir: str, first: date, last: date, grouped: bool = False
) -> list[str]:
    """Load the daily shards from `first` to `last` that are missing or outdated in the table."""
    raw_events = scan_shards(
        table.spark, data_dir, format_compact_date(first), format_compact_date(last)
    )
    return table.load(daily_delivery(raw_events), grouped=grouped)


def _iter_commit_batches(
    delivery: Delivery, shard_names: list[str], rows_per_commit: int
) -> Iterator[list[str]]:
    batch, row_count = [], 0
    for name in shard_names:
        batch.append(name)
        row_count += delivery.shards[name].rows
        if row_count >= rows_per_commit:
            yield batch
            batch, row_count = [], 0
    if batch:
        yield batch
