"""Bulk lookup of stored rows by order id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from commerce_marts.functions.months import order_month_number
from commerce_marts.operators.skew import LookupTable, estimate_broadcast_size


class OrderLookup(LookupTable):
    """A lookup from ``order_id`` to ``columns``, with metrics collected while writing the orders.

    ``materialize`` writes the orders, which must have month keys, and reads them back as ``orders``.
    The same pass collects their ``months`` and min and max id. A lookup scans every month, but when
    ids increase over time, Parquet statistics let it skip files outside that id range.
    """

    def __init__(
        self,
        orders: DataFrame,
        materialize: Callable[[DataFrame], DataFrame],
        *columns: str,
    ):
        observation = Observation()
        metric_exprs = (
            estimate_broadcast_size(orders.select("order_id", *columns)).alias("size"),
            F.collect_set(order_month_number()).alias("months"),
            # An id that is not valid UTF-8 cannot be used as a literal, so its bound is null.
            F.try_validate_utf8(F.min("order_id")).alias("least"),
            F.try_validate_utf8(F.max("order_id")).alias("greatest"),
        )
        self.orders = materialize(orders.observe(observation, *metric_exprs))
        metrics = observation.get
        super().__init__(
            self.orders.select("order_id", *columns), "order_id", metrics["size"]
        )
        self.months = set(metrics["months"])
        self._bounds = metrics["least"], metrics["greatest"]

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to these orders. For semi joins, push the id range down to the scan."""
        if how == "left_semi" and None not in self._bounds:
            df = df.filter(F.col("order_id").between(*self._bounds))
        return super().join(df, how)
