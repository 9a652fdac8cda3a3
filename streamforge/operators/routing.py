"""Routing of rows by status into named routes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
NOT_DELIVERED = "not_delivered"
UNMATCHED = "unmatched"


def delivery_route(status: str | Column = "order_status", delivered_value: str = "delivered") -> Column:
    """'delivered' for the exact value, 'not_delivered' for any other text, 'unmatched' for null.

    Every row gets a route, so a null status is never silently lost.
    """
    col = F.col(status) if isinstance(status, str) else status
    return (
        F.when(col == F.lit(delivered_value), F.lit(DELIVERED))
        .when(col.isNotNull(), F.lit(NOT_DELIVERED))
        .otherwise(F.lit(UNMATCHED))
    )
