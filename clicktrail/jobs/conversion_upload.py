"""Conversion upload files that report to the search ad platform which clicks led to orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktrail.analysis.conversions import WITHHOLD
from clicktrail.runtime import materialize
from clicktrail.sources.tables import ALL_PARTITIONS, PartitionedTable


def write_conversion_upload(conversions: DataFrame, path: str) -> DataFrame:
    """Write the output of `build_click_conversions` to `path`, partitioned by action.

    The `action=upload` and `action=retract` partitions are overwritten in one commit, so an order
    whose action has changed is never in both. Empty partitions are omitted, and withheld orders
    are not written.

    Returns:
        The union of the written and withheld conversions.
    """
    conversions = materialize(conversions)
    is_withheld = col("action") == WITHHOLD
    table = PartitionedTable(
        conversions.sparkSession, path, conversions.schema, ["action"]
    )
    table.replace(conversions.filter(~is_withheld), clear=ALL_PARTITIONS)
    return table.read().unionByName(conversions.filter(is_withheld))
