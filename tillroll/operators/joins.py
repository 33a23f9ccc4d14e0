"""Size-checked broadcast joins.

A dimension is broadcast only after a count proves it has at most
``max_rows`` rows. Several sides of one query are counted in a single job.
Beyond the bound the join is left to Spark: a shuffled sort-merge join, which
adaptive execution may still turn into a broadcast join at run time and whose
skewed partitions it splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension broadcast to every executor. A product or store row is
#: well under 100 bytes, so this keeps a broadcast below about 50 MB.
BROADCAST_MAX_ROWS = 500_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; every task sends one count."""
    return df.count() <= max_rows


def small_sides(dfs: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[bool]:
    """For each DataFrame, whether it has at most ``max_rows`` rows, in one Spark job.

    The sides are counted together by one aggregate (each task sends one
    partial count per side). Counting a dimension reads only its smallest
    column, and dimensions are small next to the fact table they are joined to.
    """
    if not dfs:
        return []
    parts = [df.select(F.lit(i).alias("_side")) for i, df in enumerate(dfs)]
    counts = dict(reduce(DataFrame.unionAll, parts).groupBy("_side").count().collect())
    return [counts.get(i, 0) <= max_rows for i in range(len(dfs))]


def broadcast_small(dfs: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[tuple[DataFrame, bool]]:
    """``maybe_broadcast`` for several sides at once, checked in a single job."""
    return [
        (F.broadcast(df) if small else df, small)
        for df, small in zip(dfs, small_sides(dfs, max_rows))
    ]


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``(df with a broadcast hint, True)`` if it is proven small, else ``(df, False)``."""
    if has_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False
