"""Order and payment records as ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``.

    Repeated order rows are full copies, so any survivor is the same row.  The
    de-duplication is a partial aggregate: copies in one input split combine
    before the shuffle on ``order_id``.
    """
    return orders.dropDuplicates(["order_id"])
