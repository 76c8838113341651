"""Join and filter helpers written to produce efficient Spark query plans.

Adaptive query execution (AQE) splits a skewed join partition only if both sides are shuffled for
that join alone. A side just aggregated by the join key would reuse its partitioning and prevent the
split. These joins use null-safe equality, which hashes differently from any grouping, so both sides
get their own shuffle and AQE can handle a skewed key in `rows`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    zeroifnull,
)

# Maximum size, in 64-bit words, of the bitmap that `flag_candidates` broadcasts.
BITMAP_WORDS = 2**20


def look_up(rows: DataFrame, table: DataFrame, *key: str) -> DataFrame:
    """Left join `rows` to `table` using null-safe equality. Keys in `table` must be unique."""
    return _splittable_join(rows, table, key, "left")


def filter_by_matching_keys(rows: DataFrame, other: DataFrame, *key: str) -> DataFrame:
    """Return the `rows` whose join key also occurs in `other` (null-safe semi join)."""
    return _splittable_join(rows, other.select(*key).distinct(), key, "semi")


def flag_candidates(
    rows: DataFrame, flag_col: str, row_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Add a flag for rows whose 64-bit `row_hash` may be in the single column of `hashes`.

    The hashes are broadcast as a bitmap of bounded size, so `rows` is never shuffled. There are no
    false negatives, and the false positive rate grows by about 1.5% per million hashes.
    """

    def get_bit_position(hash_value: Column) -> dict[str, Column]:
        bit = shiftrightunsigned(hash_value, 58).cast("int")
        return {"_word": pmod(hash_value, lit(BITMAP_WORDS)), "_bit": bit}

    positions = hashes.toDF("hash").withColumns(get_bit_position(col("hash")))
    bitmap = positions.groupBy("_word").agg(
        expr("bit_or(shiftleft(1L, _bit))").alias("_bits")
    )
    joined = rows.withColumns(get_bit_position(row_hash)).join(
        broadcast(bitmap), "_word", "left"
    )
    return joined.select(
        *rows.columns, (bit_get(zeroifnull("_bits"), "_bit") == 1).alias(flag_col)
    )


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns, such as URL tags, without predicate pushdown.

    Spark pushes a plain filter below projections, inlining a column's full expression at every
    reference. A generator that yields zero or one row is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def _splittable_join(
    rows: DataFrame, table: DataFrame, key: tuple, how: str
) -> DataFrame:
    aliases = {column: f"_key_{column}" for column in key}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
