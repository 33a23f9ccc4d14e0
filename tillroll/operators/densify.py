"""Dense outputs: explicit zero rows for combinations that sold nothing.

The report has one row per combination of distinct attribute values, sold or
not. Instead of joining every product row, day and store (which grows with the
product of the three tables however few sales there are), the zero rows are
made at the report's own grain:

* the widest attribute set (for example the distinct product triples) stays a
  distributed DataFrame;
* each narrow attribute set (channels, weeks of the year) is gathered into one
  array by a scalar subquery and exploded next to every row of the wide set.
  These sets hold distinct values of a low-cardinality attribute, or the weeks
  or days of the reporting period, so their arrays stay small however many
  sales, stores or products there are;
* the sums of matched sales are grouped by the wide keys and completed by the
  weeks or days without sales, so a NULL attribute keeps its sales (an equi-join
  would lose them).

The day-level grid of the original job is also provided (``dense_grid``), for
inspection on small inputs; the report never builds it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.calendar import REPORTING_CALENDAR_COLUMNS, reporting_calendar
from tillroll.operators.joins import maybe_broadcast
from tillroll.operators.matching import TOTALS, product_dim, store_dim

#: Grid rows that one task makes, in a few seconds.
GRID_TASK_ROWS = 8_000_000
#: Most stores that are gathered in one array; it takes about ten megabytes.
EXPLODED_STORES = 100_000
#: Most sales that are sent to every part of the grid; a sale takes about 150 bytes there.
GRID_SALES_ROWS = 2_000_000

STORE_COLUMNS = ["storeId", "channel", "country"]
SALE_COLUMNS = ["saleId", "netSales", "salesUnits"]


def domain_array(domain: DataFrame, distinct: bool = True) -> Column:
    """The rows of ``domain`` as one array of structs (a scalar subquery).

    With ``distinct`` repeated rows appear once, otherwise as often as stored.
    Aggregates drop NULL values but not structs with NULL fields, so a NULL
    attribute is kept as a value of its own.
    """
    collect = F.collect_set if distinct else F.collect_list
    return domain.select(collect(F.struct(*domain.columns))).scalar()


def expand(base: DataFrame, domains: Sequence[DataFrame], distinct: bool = True) -> DataFrame:
    """Every row of ``base`` next to every value (or every row) of each small domain."""
    out = base
    for i, dom in enumerate(domains):
        tag = f"_dom{i}"
        kept = out.columns
        values = domain_array(dom, distinct)
        out = out.select(*kept, F.explode(values).alias(tag)).select(
            *kept, *[F.col(f"{tag}.{c}").alias(c) for c in dom.columns]
        )
    return out


def dense_totals(
    facts: DataFrame,
    base: DataFrame,
    domains: Sequence[DataFrame],
    keys: Sequence[str],
    measures: Sequence[str] = TOTALS,
) -> DataFrame:
    """Zero-filled totals: one row per ``base`` row × every value of ``domains``.

    ``facts`` holds one row of sums per combination that sold. A combination
    without sales gets 0 and every fact keeps its own row.

    The last domain (weeks or days) is filled in after the shuffle: the facts of
    one combination of the other keys meet in one array, and the values that it
    lacks are added next to it. So zero rows are neither moved nor grouped.
    """
    keys, measures = list(keys), list(measures)
    zeros = dict(zip(measures, [F.lit(0.0), F.lit(0).cast("bigint")]))
    if not domains:
        both = base.distinct().select(*keys, *[z.alias(m) for m, z in zeros.items()]).unionByName(facts.select(*keys, *measures))
        return both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])

    *outer, last = domains
    wide = [k for k in keys if k not in last.columns]
    # Sorted, so that every use numbers the values alike.
    values = last.select(F.sort_array(F.collect_set(F.struct(*last.columns))).alias("_values"))
    numbered = values.select(F.posexplode("_values").alias("_number", "_value"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_value.{c}")) for c in last.columns])
    sold = facts.join(F.broadcast(numbered), same, "left").select(
        *wide, F.struct("_number", *last.columns, *measures).alias("_fact"), F.lit(False).alias("_dense")
    )
    blank = expand(base.distinct(), outer).select(
        *wide, F.lit(None).cast(sold.schema["_fact"].dataType).alias("_fact"), F.lit(True).alias("_dense")
    )
    # A fixed number of partitions: these rows are few, what they expand to is not.
    parts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = sold.unionByName(blank).repartition(parts, *wide).groupBy(*wide).agg(
        F.collect_list("_fact").alias("_facts"), F.max("_dense").alias("_dense")
    )
    # Facts are numbered -1, -2, ... and the values without a fact 0, 1, ...
    numbers = values.select(F.transform("_values", lambda _, i: i)).scalar()
    missing = F.when(F.col("_dense"), F.array_except(numbers, F.col("_facts._number"))).otherwise(F.array().cast("array<int>"))
    places = F.concat(F.transform("_facts", lambda _, i: -i - 1), missing)
    cells = groups.select(*wide, "_facts", F.explode(places).alias("_at"))
    fact, value = F.get("_facts", -F.col("_at") - 1), F.get(values.scalar(), F.col("_at"))
    return cells.select(
        *wide,
        *[F.when(F.col("_at") < 0, fact[c]).otherwise(value[c]).alias(c) for c in last.columns],
        *[F.coalesce(fact[m], zero).alias(m) for m, zero in zeros.items()],
    ).select(*keys, *measures)


def _dealt(rows: DataFrame, count: int, stores: int) -> DataFrame:
    """``count`` product and day rows, dealt to as many tasks as they need once the stores stand next to them."""
    tasks = math.ceil(count * stores / GRID_TASK_ROWS)
    return rows.repartition(max(1, min(tasks, count)))


def dense_grid(
    calendar_days: DataFrame,
    products: DataFrame,
    stores: DataFrame | None,
    year: int,
    week: int | None = 1,
) -> DataFrame:
    """Every (product row, reporting day, store row) combination: the day-level grid.

    Its size is products × days × stores rows, so it is meant for one week. The
    tables are small and the grid is not: the product rows of each day are dealt
    to as many tasks as the grid needs, and the stores are exploded next to them
    (or crossed in, if there are very many).

    Without ``stores`` the rows are those of products and days; ``left_join_sales``
    can put the stores next to them.
    """
    days = reporting_calendar(calendar_days, year, week)
    products = product_dim(products)
    columns = ["productId", "division", "gender", "category", *REPORTING_CALENDAR_COLUMNS]
    with_days = expand(products, [days], distinct=False)
    if stores is None:
        return with_days.select(*columns)
    stores = store_dim(stores)
    product_rows, day_rows, store_rows = (df.count() for df in (products, days, stores))
    dealt = _dealt(with_days, product_rows * day_rows, store_rows)
    few = store_rows <= EXPLODED_STORES
    grid = expand(dealt, [stores], distinct=False) if few else dealt.crossJoin(stores)
    return grid.select(*columns, *STORE_COLUMNS)


def left_join_sales(grid: DataFrame, sales: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Attach sales to grid rows on day, store and product; unmatched rows keep NULLs.

    The grid has far more rows than sales, so the sales are sent to it: a grid
    that is shuffled would take its whole size on disk.

    With ``stores``, ``grid`` has one row per product row and day (``dense_grid``
    without stores) and every store row is put next to each. Sales then meet
    products and days before the stores multiply them, so the grid is neither
    shuffled nor looked up row by row, however many sales there are.
    """
    keys = ["dateId", "storeId", "productId"]
    known = sales.select(*keys, *SALE_COLUMNS).dropna(subset=keys)
    if stores is None:
        side, _ = maybe_broadcast(known, GRID_SALES_ROWS)
        return grid.join(side, keys, "left").select(*grid.columns, *SALE_COLUMNS)

    stores = store_dim(stores).select(*STORE_COLUMNS)
    rows, store_rows = grid.count(), stores.count()
    if store_rows > EXPLODED_STORES:
        return left_join_sales(_dealt(grid, rows, store_rows).crossJoin(stores), known)

    # Sorted, so that every use numbers the stores alike.
    values = stores.select(F.sort_array(F.collect_list(F.struct(*STORE_COLUMNS))).alias("_stores"))
    numbered = values.select(F.posexplode("_stores").alias("_number", "_store")).select("_number", "_store.*")
    sold = known.join(F.broadcast(numbered), "storeId")
    matched = grid.join(sold, ["dateId", "productId"]).select(*grid.columns, *STORE_COLUMNS, *SALE_COLUMNS)

    # The other stores are those before, between and after the ones that sold the product on that day.
    selling = sold.groupBy("dateId", "productId").agg(F.sort_array(F.collect_set("_number")).alias("_selling"))
    with_selling = _dealt(grid.join(selling, ["dateId", "productId"], "left"), rows, store_rows)
    numbers = F.coalesce("_selling", F.array().cast("array<int>"))
    starts = F.concat(F.array(F.lit(0)), F.transform(numbers, lambda i: i + 1))
    ends = F.concat(numbers, F.array(F.size(values.scalar())))
    gaps = with_selling.select(*grid.columns, F.explode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("_gap"))
    others = F.slice(values.scalar(), F.col("_gap.start") + 1, F.col("_gap.end") - F.col("_gap.start"))
    unmatched = gaps.select(*grid.columns, F.explode(others).alias("_store")).select(
        *grid.columns,
        *[F.col(f"_store.{c}").alias(c) for c in STORE_COLUMNS],
        *[F.lit(None).cast(known.schema[c].dataType).alias(c) for c in SALE_COLUMNS],
    )
    return matched.unionByName(unmatched)
