"""Partitioned Parquet tables with atomically committed partition overwrites.

Tables are plain Parquet directories that any reader can open, with Spark partition discovery and
pruning. An in-place overwrite could lose rows if interrupted and could not clear a partition, so
new rows are staged, committed with a single rename, and then swapped in:

    event_date=2025-12-01/    current data
    _state.json               table schema and job progress metadata
    _drafts/<id>/             a staged, uncommitted write
    _pending/                 a committed write that is being swapped in
    _superseded/<id>/         data replaced by a write

Spark ignores names that start with an underscore. An interrupted swap is completed on the job's
next run. Files are never deleted, and each table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from clicktrail.runtime import materialize
from clicktrail.sources.folders import Folder

# Maps partition columns to their allowed values. An empty filter selects all partitions.
PartitionFilter = Mapping[str, Iterable]
ALL_PARTITIONS: PartitionFilter = {}

HASH_BUCKETS = 64

_STATE = "_state.json"
_SWITCH = "_switch.json"
_PENDING = "_pending"
# Spark's directory name for null or empty partition values, and the characters it escapes in paths.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class PartitionedTable:
    """Writer interface to a partitioned table. Readers use `read_stored` or plain Parquet.

    Args:
        schema: All columns, including partition columns. May append columns to the stored schema.
        small_partitions: Set if each partition is known to fit in one task, e.g. one day of a
            report. Otherwise adaptive query execution splits large partitions across write tasks.

    Raises:
        ValueError: If `path` contains a table with an incompatible schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        small_partitions: bool = False,
    ):
        self.spark = spark
        self.schema = _as_struct(schema)
        self._partition_by = list(partition_by)
        self._small_partitions = small_partitions
        self._folder = Folder(spark, path)
        stored_schema = read_stored_schema(spark, path)
        if (
            stored_schema
            and stored_schema.simpleString()
            != self.schema[: len(stored_schema)].simpleString()
        ):
            raise ValueError(
                f"{path} holds another table, with the columns {stored_schema.names}."
            )

    def exists(self) -> bool:
        return bool(_read_committed_state(self._folder))

    def notes(self) -> dict:
        """Return the progress metadata recorded by previous writes."""
        self._finish_switch()
        return _read_committed_state(self._folder).get("notes", {})

    def read(self, **only: Iterable) -> DataFrame:
        """Read the current rows. Unlike a row filter, `only` avoids listing other partitions."""
        self._finish_switch()
        return _read(
            self.spark,
            self._folder,
            self.schema,
            _build_partition_glob(self._partition_by, only),
        )

    def replace(
        self,
        df: DataFrame,
        clear: PartitionFilter | None = None,
        notes: dict | None = None,
        grouped: bool = False,
        accept: Callable[[DataFrame], bool] | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`.

        Args:
            clear: Partitions to drop even if `df` has no rows for them.
            notes: Progress metadata to commit atomically with the data.
            grouped: Set if `df` is already grouped by partition, to skip the shuffle.
            accept: Validates the staged data. If it returns false, the table is left unchanged.
        """
        layout = {"schema": self.schema.jsonValue(), "partition_by": self._partition_by}
        state = layout | {"notes": self.notes() | (notes or {})}
        write_id = uuid.uuid4().hex
        staging_dir = self._folder / "_drafts" / write_id
        df = df.to(self.schema) if grouped else self._by_partition(df.to(self.schema))
        df.write.partitionBy(self._partition_by).parquet(
            staging_dir.path, compression="zstd"
        )
        if accept and not accept(
            self.spark.read.schema(self.schema).parquet(staging_dir.path)
        ):
            return

        replaced_paths = set()
        if self._folder.holds(_STATE):
            staged_partitions = staging_dir.names(
                _build_partition_glob(
                    self._partition_by, ALL_PARTITIONS, to_leaves=True
                )
            )
            replaced_paths.update(
                [_STATE], filter(self._folder.holds, staged_partitions)
            )
            if clear is not None:
                replaced_paths.update(
                    self._folder.names(
                        _build_partition_glob(self._partition_by, clear, True)
                    )
                )
        staging_dir.write_text(_STATE, json.dumps(state))
        staging_dir.write_text(
            _SWITCH, json.dumps({"write": write_id, "outgoing": sorted(replaced_paths)})
        )
        self._commit(write_id)
        self._finish_switch()

    def _by_partition(self, df: DataFrame) -> DataFrame:
        if self._small_partitions:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *self._partition_by
            )
        return df.hint("rebalance", *self._partition_by)

    def _commit(self, write_id: str) -> None:
        self._folder.move(f"_drafts/{write_id}", _PENDING)

    def _finish_switch(self) -> None:
        """Archive replaced partitions, then move new ones in. Safe to retry from any point."""
        if not self._folder.holds(_PENDING):
            return
        manifest = json.loads(self._folder.read_text(f"{_PENDING}/{_SWITCH}"))
        archive_path = f"_superseded/{manifest['write']}"
        for name in manifest["outgoing"]:
            if not self._folder.holds(f"{archive_path}/{name}"):
                self._folder.move(name, f"{archive_path}/{name}")

        pending_dir = self._folder / _PENDING
        partition_glob = ""
        for column in self._partition_by:
            partition_glob += f"{column}=*"
            for name in pending_dir.names(partition_glob):
                if not self._folder.holds(name):
                    self._folder.move(f"{_PENDING}/{name}", name)
            partition_glob += "/"
        if pending_dir.holds(_STATE):
            self._folder.move(f"{_PENDING}/{_STATE}", _STATE)
        self._folder.move(_PENDING, f"{archive_path}/_write")


class KeyedTable:
    """A table with one row per key, updated by rewriting only the affected buckets.

    Args:
        bucket: Expression for a row's bucket number. Coarse time buckets avoid rewriting old rows.
            If it is not derived from the key, every update must specify the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        bucket: Column,
    ):
        self.schema = _as_struct(schema)
        self._key = list(key)
        self._bucket = bucket.cast("long").alias("bucket")
        bucketed_schema = StructType([*self.schema, StructField("bucket", LongType())])
        self._table = PartitionedTable(spark, path, bucketed_schema, ["bucket"])

    def exists(self) -> bool:
        return self._table.exists()

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        df = self._table.read() if buckets is None else self._table.read(bucket=buckets)
        return df.drop("bucket")

    def buckets_of(self, df: DataFrame) -> set[int]:
        return {bucket for (bucket,) in df.select(self._bucket).distinct().collect()}

    def upsert(
        self,
        df: DataFrame,
        revised_keys: DataFrame | None = None,
        buckets: set[int] | None = None,
    ) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key.

        Args:
            revised_keys: The keys in `df`, plus any other keys to delete.
            buckets: All buckets containing those keys before or after the upsert. Computed from
                the keys by default.
        """
        df = df.to(self.schema)
        if not self.exists():
            self.rewrite(set(), lambda _: df)
            return
        if revised_keys is None:
            revised_keys = df = materialize(df)
        self.rewrite(
            self.buckets_of(revised_keys) if buckets is None else buckets,
            lambda existing_df: existing_df.join(
                revised_keys, self._key, "anti"
            ).unionByName(df),
        )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Union `updates_df` with existing rows and reduce to one row per key using `combine`."""
        updates_df, buckets = combine(updates_df).to(self.schema), set()
        if self.exists():
            updates_df = materialize(updates_df)
            buckets = self.buckets_of(updates_df)
        self.rewrite(
            buckets,
            lambda existing_df: combine(existing_df.unionByName(updates_df)),
            label,
        )

    def rewrite(
        self,
        buckets: set[int],
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite `buckets` with `transform`, whose output must not fall in other existing buckets.

        Non-idempotent updates, such as incrementing counts, need a `label` as an idempotency key.
        The update is skipped if the most recent one had the same label.
        """
        if label is None or label != self._table.notes().get("label"):
            df = transform(self.read(buckets)).select("*", self._bucket)
            self._table.replace(df, clear={"bucket": buckets}, notes={"label": label})


def hash_bucket(key: str) -> Column:
    """Return the hash bucket for a key with no time component."""
    return pmod(xxhash64(key), lit(HASH_BUCKETS))


def read_stored(spark: SparkSession, path: str, **only: Iterable) -> DataFrame:
    """Read a table written by a job, preserving its exact column types and order.

    Args:
        only: Partition values to read, such as `event_date=[...]`.

    Raises:
        FileNotFoundError: If no table exists, so a mistyped path is not mistaken for an empty table.
        RuntimeError: If a partition swap is in progress, since rows may be missing.
    """
    folder = Folder(spark, path)
    if folder.holds(_PENDING):
        raise RuntimeError(
            f"{path} is being changed. Wait for its job, or run that job again."
        )
    if not (state := _read_committed_state(folder)):
        raise FileNotFoundError(f"There is no table at {path}.")
    partition_glob = _build_partition_glob(state["partition_by"], only)
    return _read(spark, folder, StructType.fromJson(state["schema"]), partition_glob)


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    state = _read_committed_state(Folder(spark, path))
    return StructType.fromJson(state["schema"]) if state else None


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).limit(0).to(_as_struct(schema))


def _read(
    spark: SparkSession, folder: Folder, schema: StructType, partition_glob: str
) -> DataFrame:
    paths = [
        f"{folder.path}/{name}"
        for name in (folder.names(partition_glob) if partition_glob else [""])
    ]
    if not paths or not folder.holds(_STATE):
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).option("basePath", folder.path).parquet(*paths)
    return df.selectExpr(schema.names)


def _read_committed_state(folder: Folder) -> dict:
    """Return the state of the last committed write, even if its swap is still pending."""
    for name in (f"{_PENDING}/{_STATE}", _STATE):
        if folder.holds(name):
            return json.loads(folder.read_text(name))
    return {}


def _build_partition_glob(
    partition_by: Sequence[str], only: PartitionFilter, to_leaves: bool = False
) -> str:
    """Build a partition directory glob, stopping at the last filtered column unless `to_leaves`."""
    columns = list(partition_by)
    while columns and columns[-1] not in only and not to_leaves:
        columns.pop()
    return "/".join(
        f"{name}={_build_glob_alternation(only[name]) if name in only else '*'}"
        for name in columns
    )


def _build_glob_alternation(values: Iterable) -> str:
    """Build an `{a,b}` glob. A single value stays literal to avoid a directory listing."""
    names = list(map(_escape_partition_value, values))
    return names[0] if len(names) == 1 else f"{{{','.join(names)}}}"


def _escape_partition_value(value) -> str:
    if value in (None, ""):
        return _HIVE_DEFAULT_PARTITION
    name = _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    return re.sub("[,}]", r"\\\g<0>", name)


def _as_struct(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
