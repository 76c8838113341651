"""Synthetic event builders and shared test helpers."""

import itertools
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clicktrail.functions.dates import DateRange
from clicktrail.operators.normalize import normalize_events
from clicktrail.sources.schemas import SCHEMAS
from clicktrail.sources.tables import PartitionedTable

DAY = 86_400
DECEMBER = DateRange(date(2025, 12, 1), date(2025, 12, 31))
DIRECT = "(direct) / (none)"

# Default event time: noon UTC on December 1, in epoch seconds.
T = int(datetime(2025, 12, 1, 12, tzinfo=timezone.utc).timestamp())

_VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}


def param(key: str | None, value: str | int | float | None) -> dict:
    return {
        "key": key,
        "value": None if value is None else {_VALUE_FIELD_BY_TYPE[type(value)]: value},
    }


def event(
    at: float = T,
    session: int | str | None = None,
    touch: str | None = None,
    *,
    device: str | None = "d1",
    user: str | None = None,
    name: str | None = "page_view",
    native: str | None = None,
    url: str | None = None,
    revenue: float | None = None,
    transaction: str | None = None,
    params: tuple[dict, ...] = (),
    collected: dict | None = None,
    **columns,
) -> dict:
    """A raw web event at an epoch second. `touch` and `native` are `source / medium` labels."""
    event_date = datetime.fromtimestamp(at, timezone.utc).strftime("%Y%m%d")
    base_params = {"ga_session_id": session, "page_location": url}
    manual_tags = (
        dict(zip(("manual_source", "manual_medium"), touch.split(" / ")))
        if touch
        else {}
    )
    campaign = dict(zip(("source", "medium"), native.split(" / "))) if native else None
    return {
        "table_suffix": event_date,
        "event_date": event_date,
        "event_timestamp": round(at * 1000) * 1000,
        "user_pseudo_id": device,
        "user_id": user,
        "event_name": name,
        "platform": "WEB",
        "session_traffic_source_last_click": {"manual_campaign": campaign},
        "collected_traffic_source": manual_tags | (collected or {}) or None,
        "event_params": [
            *(param(k, v) for k, v in base_params.items() if v is not None),
            *params,
        ],
        "ecommerce": {"purchase_revenue": revenue, "transaction_id": transaction},
    } | columns


def visit(at: int, touch: str | None = None, **details) -> dict:
    """Build a single-event session, using its timestamp in seconds as the session ID."""
    return event(at, at, touch, **details)


def purchase(
    at: float, session: int | None, revenue: float | None = 10.0, **details
) -> dict:
    return event(at, session, name="purchase", revenue=revenue, **details)


def make_arrow_table(rows: list[dict], table_name: str = "raw_events") -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "raw_events"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, table_name), SCHEMAS[table_name]
    )


def treated(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return normalize_events(make_df(spark, rows))


def write_table(folder: Path, table_name: str, rows: list[dict]) -> str:
    pq.write_table(make_arrow_table(rows, table_name), folder / f"{table_name}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str, by: str = "event_timestamp") -> list:
    """Collect one column as values or several as tuples, sorted by `by` and then by `columns`."""
    rows = df.orderBy(by, *columns).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at_commit(number: int = 1, just_after: bool = False) -> Iterator[None]:
    """Inject a crash just before or after the given commit and assert that the block raises."""
    original_commit = PartitionedTable._commit
    commit_counter = itertools.count(1)

    def crashing_commit(table, write_id):
        should_crash = next(commit_counter) == number
        if just_after or not should_crash:
            original_commit(table, write_id)
        if should_crash:
            raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "_commit", crashing_commit)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def get_input_files(df: DataFrame, pattern: str) -> set[str]:
    """Return the input files of `df` that match `pattern`, asserting there is at least one."""
    files = {file for file in df.inputFiles() if re.search(pattern, file)}
    assert files
    return files


@contextmanager
def stored_files_read() -> Iterator[set[str]]:
    """Record the input files of every `PartitionedTable.read` call within the block."""
    files = set()
    original_read = PartitionedTable.read

    def spy_read(table, **only):
        df = original_read(table, **only)
        files.update(df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "read", spy_read)
        yield files


@contextmanager
def shuffled_writes() -> Iterator[list[PartitionedTable]]:
    """Record the tables that shuffle before writing within the block."""
    tables = []
    original_by_partition = PartitionedTable._by_partition

    def spy_by_partition(table, df):
        tables.append(table)
        return original_by_partition(table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "_by_partition", spy_by_partition)
        yield tables
