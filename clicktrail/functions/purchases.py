"""Expressions for identifying purchases and validating transactions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# LIKE patterns for the placeholders that tags send when there is no real transaction id.
PLACEHOLDER_TRANSACTIONS = ("%nao_aplicavel%", "%(not set)%")

# Monetary amounts within this tolerance are considered equal.
AMOUNT_TOLERANCE = 0.005


def is_purchase() -> Column:
    return col("event_name").eqNullSafe("purchase")


def clean_transaction_id(
    transaction_id: Column, placeholders: Sequence[str] = PLACEHOLDER_TRANSACTIONS
) -> Column:
    """Return the transaction id, or null if it is a placeholder."""
    is_valid = lit(True)
    for pattern in placeholders:
        is_valid &= ~transaction_id.like(pattern)
    return when(is_valid, transaction_id)


def is_tracked_purchase() -> Column:
    """Check whether a treated event is a purchase with a valid transaction id."""
    return is_purchase() & clean_transaction_id(col("ec_transaction_id")).isNotNull()


def amounts_differ(left: Column, right: Column) -> Column:
    """Check whether two amounts differ by more than half a cent, or exactly one is null."""
    return coalesce(
        F.abs(left - right) > AMOUNT_TOLERANCE, left.isNull() != right.isNull()
    )
