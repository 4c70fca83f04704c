"""Customer segmentation based on account activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.arithmetic import sum_where
from tallybook.operators.ranks import with_quantile_scores
from tallybook.plans.ledger.entries import filter_complete_transactions, is_credit
from tallybook.sources.scratch import stage

# Clusters are fitted on a grid with this many cells per standard deviation.
_GRID_CELLS_PER_STDDEV = 10
# The number of non-empty cells plateaus as customers are added, so a few partitions are enough.
_GRID_PARTITIONS = 4


def customer_scores(transactions: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Return RFM (recency, frequency, deposit value) quantile scores per customer, starting at 1."""
    customers = (
        filter_complete_transactions(transactions)
        .groupBy("customer_id")
        .agg(
            F.max("txn_date").alias("last_txn_date"),
            F.count("*").alias("transaction_count"),
            sum_where(is_credit(), F.col("txn_amount")).alias("deposits"),
        )
    )
    score_inputs = {
        "recency_score": F.unix_date("last_txn_date"),
        "frequency_score": F.col("transaction_count"),
        "deposit_score": F.col("deposits"),
    }
    return with_quantile_scores(stage(customers), score_inputs, num_quantiles)


def customer_clusters(
    transactions: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on transaction count, deposit share and mean amount.

    Counts and amounts are log-transformed, and all three features are standardised. K-means is
    fitted on the cells of a fine grid, weighted by customer count, so iteration cost does not grow
    with the number of customers. Each customer is then assigned to the nearest centroid.
    """
    customers = stage(
        filter_complete_transactions(transactions)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            (F.count_if(is_credit()) / F.count("*")).alias("deposit_share"),
            (F.sum(F.abs("txn_amount")) / F.count("*")).alias("mean_amount"),
        )
    )
    features = _standardise_features(
        customers,
        [F.log1p("transaction_count"), F.col("deposit_share"), F.log1p("mean_amount")],
    )
    if not features:
        return customers.withColumn("cluster_id", F.lit(0))
    squared_distances = F.array(
        *[
            sum(
                (x - coord) * (x - coord)
                for x, coord in zip(features, centroid, strict=True)
            )
            for centroid in _fit_centroids(customers, features, num_clusters, seed)
        ]
    )
    nearest_cluster = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return customers.withColumn("cluster_id", nearest_cluster.cast("int"))


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``, dropping constant features."""
    stats = df.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    )
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            features, stats.first(), strict=True
        )
        if has_variance
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], num_clusters: int, seed: int
) -> list[list[float]]:
    cell = F.array(
        *[F.rint(x * _GRID_CELLS_PER_STDDEV) / _GRID_CELLS_PER_STDDEV for x in features]
    )
    grid = (
        df.groupBy(cell.alias("cell"))
        .agg(F.count("*").alias("weight"))
        # Fixed partitioning and ordering make seeded initialisation the same on any Spark cluster.
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(F.col("cell")).alias("features"), "weight")
    )
    tolerance = 0.1 / _GRID_CELLS_PER_STDDEV
    kmeans = KMeans(
        k=num_clusters, seed=seed, weightCol="weight", tol=tolerance, maxIter=50
    )
    return sorted(centroid.tolist() for centroid in kmeans.fit(grid).clusterCenters())
