import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from clicktrail.sources.folders import Folder
from clicktrail.sources.tables import KeyedTable, PartitionedTable, read_stored
from tests.builders import SimulatedCrash, get_input_files, stopped_at_commit

SCHEMA = "key bigint, amount bigint"


def content(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def summed(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], floor(col("key") / 10))


def test_replace_clears_target_partitions_and_preserves_others(spark, tmp_path):
    schema = "amount bigint, part string"
    table = PartitionedTable(spark, str(tmp_path / "a table"), schema, ["part"])
    assert content(table) == []

    table.replace(
        spark.createDataFrame(
            [(1, "007"), (2, "/, {%20}"), (3, None), (4, "x")], schema
        )
    )
    table.replace(
        spark.createDataFrame([(5, "x")], schema), clear={"part": ["/, {%20}", None]}
    )
    assert content(table) == [(1, "007"), (5, "x")]

    table.replace(spark.createDataFrame([(6, None)], schema))
    assert content(table) == [(1, "007"), (5, "x"), (6, None)]


def test_upsert_updates_inserts_and_deletes_without_rewriting_other_buckets(
    keyed, rows
):
    keyed.upsert(rows((1, 1), (2, 2), (15, 15), (25, 25)))
    unaffected_files = get_input_files(keyed.read(), "bucket=2")
    keyed.upsert(rows((1, 100), (3, 3)), revised_keys=rows((1, 0), (3, 0), (15, 0)))
    assert content(keyed) == [(1, 100), (2, 2), (25, 25), (3, 3)]
    assert get_input_files(keyed.read(), "bucket=2") == unaffected_files


def test_upsert_removes_moved_row_from_old_bucket(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], col("amount"))
    table.upsert(rows((1, 1), (2, 1)))
    table.upsert(rows((1, 2)), buckets={1, 2})
    assert content(table) == [(1, 2), (2, 1)]


@pytest.mark.parametrize("just_after", [False, True])
def test_labelled_merge_is_idempotent_after_crash(keyed, rows, just_after):
    keyed.merge(rows((1, 1), (15, 1)), summed, "first")
    with stopped_at_commit(just_after=just_after):
        keyed.merge(rows((1, 10), (25, 10)), summed, "second")
    for _ in range(2):
        keyed.merge(rows((1, 10), (25, 10)), summed, "second")
    assert content(keyed) == [(1, 11), (15, 1), (25, 10)]


def test_direct_parquet_read_excludes_uncommitted_and_replaced_rows(
    spark, keyed, rows, tmp_path
):
    keyed.upsert(rows((1, 1), (2, 2), (15, 15)))
    initial_files = {file.name for file in tmp_path.rglob("*.parquet")}
    stale_df = keyed.read()
    with stopped_at_commit():
        keyed.upsert(rows((1, 10)))
    keyed.upsert(rows((2, 20)))

    parquet_df = spark.read.parquet(str(tmp_path)).drop("bucket")
    assert sorted(parquet_df.collect()) == [(1, 1), (2, 20), (15, 15)]
    assert initial_files < {
        file.name for file in tmp_path.rglob("*.parquet")
    }, "nothing is deleted"
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


@pytest.mark.parametrize("moves", range(1, 8))
def test_partition_swap_recovers_from_crash_at_any_step(
    spark, tmp_path, monkeypatch, moves
):
    def open_table():
        return PartitionedTable(spark, str(tmp_path), schema, ["day", "shard"])

    def move_or_crash(*args):
        if next(counter) == moves:
            raise SimulatedCrash
        real_move(*args)

    schema = "amount int, day int, shard int"
    real_move = Folder.move
    counter = itertools.count()
    open_table().replace(
        spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 2, 2)], schema)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", move_or_crash)
        replacement_df = spark.createDataFrame([(4, 2, 2), (5, 3, 2)], schema)
        open_table().replace(
            replacement_df, clear={"shard": [2]}, notes={"loaded": True}
        )

    with pytest.raises(RuntimeError, match="being changed"):
        read_stored(spark, str(tmp_path))
    assert open_table().notes() == {"loaded": True}
    assert sorted(read_stored(spark, str(tmp_path)).collect()) == [
        (1, 1, 1),
        (4, 2, 2),
        (5, 3, 2),
    ]


def test_commit_io_does_not_grow_with_history(keyed, rows, monkeypatch):
    def record_result_size(method):
        def wrapper(*args):
            result = method(*args)
            result_sizes[-1].append(len(repr(result)))
            return result

        return wrapper

    result_sizes = []
    for name in ("names", "holds", "read_text", "move"):
        monkeypatch.setattr(Folder, name, record_result_size(getattr(Folder, name)))
    for amount in range(6):
        result_sizes.append([])
        keyed.upsert(rows((1, amount)))
    assert result_sizes[1] == result_sizes[-1]


def test_raises_on_missing_table_or_schema_mismatch(spark, keyed, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored(spark, str(tmp_path))
    keyed.upsert(rows((1, 1)))
    with pytest.raises(ValueError, match="holds another table"):
        PartitionedTable(
            spark, str(tmp_path), "other string, bucket bigint", ["bucket"]
        )
