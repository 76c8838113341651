"""The current state of every order, maintained from the back-office change feed."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.analysis.orders import current_orders
from clicktrail.sources.schemas import SCHEMAS
from clicktrail.sources.tables import KeyedTable, hash_bucket


class OrderTable(KeyedTable):
    """One row per order, hash-bucketed by transaction ID so that lookups avoid a full scan."""

    def __init__(self, spark: SparkSession, path: str):
        schema = SCHEMAS["order_updates"]
        super().__init__(
            spark, path, schema, ["transaction_id"], hash_bucket("transaction_id")
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert order updates. Stale or duplicate updates never overwrite newer ones."""
        self.merge(updates, current_orders)
