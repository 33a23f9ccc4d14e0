"""Store clustering by sales profile.

Each store is described by how its net sales of the reporting year split
over product categories (spelling variants folded together) and over the
weeks of the year, both as shares so that large and small stores compare.
K-means (``pyspark.ml``) groups the profiles; the store's channel is reported
next to its cluster so clusters can be read against channels.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import double_or_zero
from tillroll.operators.joins import maybe_broadcast
from tillroll.operators.matching import kept_days, matched_sales, store_dim
from tillroll.operators.quality import normalize_text
from tillroll.sources.tables import StarTables


def store_profiles(tables: StarTables, year: int) -> DataFrame:
    """One row per store id with sales: net sales and its profile array.

    The profile holds the store's share of net sales per category (spelling
    variants folded), then per week, in a fixed feature order; a feature with
    more returns than sales has share 0. Shares are computed in long form, one
    row per (store, feature), and gathered into one array per store, so no wide
    row or pivot is built. The sales are read once, for these rows.
    """
    m = matched_sales(
        tables, kept_days(tables.calendar, year), sale_cols=["netSales"], store_cols=[],
        product_cols=["category"],
    ).select(
        "storeId",
        F.coalesce(normalize_text(F.col("category")), F.lit("<null>")).alias("category"),
        F.col("weekNumber"),
        double_or_zero("netSales").alias("net"),
    )
    names = F.array(
        F.concat(F.lit("c:"), F.col("category")),
        F.concat(F.lit("w:"), F.lpad(F.col("weekNumber").cast("string"), 2, "0")),
    )
    features = m.select("storeId", F.explode(names).alias("feature"), "net")
    per = features.groupBy("storeId", "feature").agg(F.sum("net").alias("_v")).checkpoint()
    sold = F.greatest("_v", F.lit(0.0))
    family_total = F.sum(sold).over(Window.partitionBy("storeId", F.substring("feature", 1, 1)))
    shares = per.select(
        "storeId",
        "feature",
        F.when(family_total > 0, sold / family_total).otherwise(0.0).alias("_share"),
        F.when(F.col("feature").startswith("c:"), F.col("_v")).otherwise(0.0).alias("_net"),
    )
    # The feature set is the categories and the weeks of one year: a small, fixed order.
    names = per.select("feature").distinct()
    index = names.select("feature", (F.dense_rank().over(Window.orderBy("feature")) - 1).alias("_i"))
    width = max(names.count(), 1)
    index_side, _ = maybe_broadcast(index)
    entries = shares.join(index_side, "feature").groupBy("storeId").agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "_share"))).alias("_m"),
        F.sum("_net").alias("netSales"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)),
    )
    return entries.select("storeId", "netSales", profile.alias("profile"))


def fit_store_clusters(
    tables: StarTables, year: int, k: int = 4, seed: int = 11
) -> tuple[DataFrame, list[list[float]]]:
    """Cluster of every store with sales in ``year``, and the cluster centers.

    Rows: storeId, its channel(s), cluster, net sales and the profile vector
    the clustering used.
    """
    # One row per store: materialized once so the k-means passes do not redo the joins.
    profiles = store_profiles(tables, year).checkpoint()
    if profiles.isEmpty():
        empty = profiles.select(
            "storeId", F.lit(None).cast("string").alias("channel"),
            F.lit(None).cast("int").alias("cluster"), "netSales", "profile",
        )
        return empty, []
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors).select("storeId", "netSales", "cluster", "profile")
    channels = store_dim(tables.stores).groupBy("storeId").agg(
        F.array_sort(F.collect_set("channel")).alias("channels")
    )
    return clustered.join(channels, "storeId", "left").select(
        "storeId",
        F.array_join("channels", "|").alias("channel"),
        F.col("cluster").cast("int").alias("cluster"),
        "netSales",
        "profile",
    ), [list(c) for c in model.clusterCenters()]


def store_clusters(tables: StarTables, year: int, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster of every store with sales in ``year``, with its channel and net sales."""
    clustered, _ = fit_store_clusters(tables, year, k, seed)
    return clustered
