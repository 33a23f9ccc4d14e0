"""Returned units matched with the sales that they undo.

Returns are booked on the day they come back, so they lower a later week than
the one that sold them. Of each product in each store, a returned unit is taken
to be the one sold last that has not come back yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import double_or_zero
from tillroll.operators.quality import sales_dedup

_SCHEMA = pa.schema(
    [
        ("storeId", pa.int64()), ("productId", pa.string()), ("returnDateId", pa.int64()),
        ("soldDateId", pa.int64()), ("units", pa.int64()), ("refund", pa.float64()),
    ]
)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the days of each store and product, which follow each other in order of their dates."""
    key, unreturned = None, []
    for batch in batches:
        found = []
        for store, product, day, sold, returned, refund in zip(*(c.to_pylist() for c in batch.columns)):
            if key != (store, product):
                key, unreturned = (store, product), []
            if sold:
                unreturned.append((day, sold))
            left = returned
            while left:
                sold_on, open_units = unreturned.pop() if unreturned else (None, left)
                units = min(left, open_units)
                if units < open_units:
                    unreturned.append((sold_on, open_units - units))
                found.append((store, product, day, sold_on, units, refund * units / returned))
                left -= units
        yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, row)) for row in found], _SCHEMA)


def return_matching(sales: DataFrame) -> DataFrame:
    """Units that came back, by the day they were returned and the day they had been sold.

    Exact repeats of sales count once; rows without a store, product, day or units
    are left out. Sales of a day come before its returns. Returned units without
    an earlier sale have a NULL ``soldDateId``. ``refund`` is the units' part of
    the day's refunds. A task holds one store's and product's open days, never
    its single sales.
    """
    known = sales_dedup(sales).dropna(subset=["storeId", "productId", "dateId", "salesUnits"])
    units, back = F.col("salesUnits").cast("bigint"), F.col("salesUnits") < 0
    days = known.groupBy("storeId", "productId", "dateId").agg(
        F.sum(F.when(back, 0).otherwise(units)).alias("sold"),
        F.sum(F.when(back, -units).otherwise(0)).alias("returned"),
        F.sum(F.when(back, -double_or_zero("netSales")).otherwise(0.0)).alias("refund"),
    )
    product = Window.partitionBy("storeId", "productId")
    with_returns = days.withColumn("most", F.max("returned").over(product)).where("most > 0").drop("most")
    in_order = with_returns.sortWithinPartitions("storeId", "productId", "dateId")
    return in_order.mapInArrow(
        _match, "storeId bigint, productId string, returnDateId bigint, soldDateId bigint, units bigint, refund double"
    )
