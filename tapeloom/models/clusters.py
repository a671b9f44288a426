"""K-means clustering of symbols by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numbers import zscore
from tapeloom.operators.bars import with_traded_return
from tapeloom.workspace import materialize

CLUSTER_FEATURES = ["mean_return", "std_return", "log_volume"]


def compute_cluster_features(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute mean return, volatility and mean log volume for symbols with enough returns and some traded volume."""
    return (
        with_traded_return(bars)
        .groupBy("symbol")
        .agg(
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("std_return"),
            F.avg(F.log("volume")).alias("log_volume"),
            F.count("daily_return").alias("return_count"),
        )
        .filter(
            (F.col("return_count") >= min_returns) & F.col("log_volume").isNotNull()
        )
        .drop("return_count")
    )


def with_clusters(
    features: DataFrame, num_clusters: int = 5, seed: int = 1, num_partitions: int = 16
) -> DataFrame:
    """Add a `cluster_id` column by fitting k-means on the standardised features in `num_partitions` partitions."""
    features = materialize(features, "traits")
    row_count, *feature_stats = features.agg(
        F.count("*"),
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in CLUSTER_FEATURES]
    ).first()
    if row_count < 2:
        return features.withColumn("cluster_id", F.lit(0))
    z_scores = [
        F.coalesce(zscore(F.col(name) - mean, F.lit(stddev)), F.lit(0.0))
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats)
    ]
    # Initial centroids are sampled per partition, so partition and sort by symbol to make them reproducible.
    partitioned = features.repartition(num_partitions, "symbol").sortWithinPartitions(
        "symbol"
    )
    points = partitioned.withColumn("features", array_to_vector(F.array(*z_scores)))
    return (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id")
        .fit(points)
        .transform(points)
        .drop("features")
    )
