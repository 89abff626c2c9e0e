"""K-means clustering of accounts by hour-of-day spending pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    when,
)

from weirline.folders import materialize

_HOURS = range(24)


def build_hourly_profiles(transactions: DataFrame, min_transactions: int) -> DataFrame:
    """Build each account's ``profile``: the fraction of its transactions in each hour of the day.

    Accounts with fewer than ``min_transactions`` transactions are excluded.
    """
    counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    return (
        transactions.dropna(subset=["account_id", "transaction_time"])
        .select("account_id", F.hour("transaction_time").alias("hour"))
        .groupBy("account_id")
        .agg(count("*").alias("transactions"), expr(f"array({counts_sql}) AS counts"))
        .filter(col("transactions") >= min_transactions)
        .selectExpr(
            "account_id",
            "transactions",
            "transform(counts, n -> n / transactions) AS profile",
        )
    )


def _with_distance(clustered: DataFrame) -> DataFrame:
    """Add the Euclidean distance from each profile to its cluster centroid."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = clustered.groupBy("cluster").agg(expr(f"array({means_sql}) AS centre"))
    distance = expr(
        "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (sum, x) -> sum + x))"
    )
    # Broadcast the centroids, since there is only one row per cluster.
    return clustered.join(broadcast(centroids), "cluster").withColumn(
        "distance", distance
    )


def _fill_empty_clusters(clustered: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty cluster by reassigning the profile farthest from its centroid.

    Profiles are taken only from clusters that have more than one distinct profile.
    """
    used_ids = clustered.agg(collect_set("cluster")).first()[0]
    for empty_id in sorted(set(range(num_clusters)) - set(used_ids)):
        donors = (
            clustered.groupBy("cluster")
            .agg(expr("min(profile) != max(profile) AS mixed"))
            .filter("mixed")
        )
        farthest = (
            _with_distance(clustered)
            .join(donors, "cluster")
            .agg(max_by("profile", "distance"))
            .first()[0]
        )
        if farthest is None:
            break
        new_cluster = when(col("profile") == lit(farthest), empty_id).otherwise(
            col("cluster")
        )
        clustered = clustered.withColumn("cluster", new_cluster)
    return clustered


def cluster_accounts(
    transactions: DataFrame,
    num_clusters: int = 4,
    min_transactions: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on the hourly profiles and return each account's cluster and distance to its centroid."""
    profiles = materialize(build_hourly_profiles(transactions, min_transactions))
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, solver="row", predictionCol="cluster"
        ).fit(features)
        clustered = _fill_empty_clusters(
            model.transform(features).drop("features"), num_clusters
        )
    return _with_distance(clustered).select(
        "account_id", "transactions", "cluster", "distance"
    )
