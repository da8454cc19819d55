"""Cluster manufacturers by their distribution of error classes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, get, lit, sqrt

from lotledger.plans.errors.classification import classify
from lotledger.rules.errors import DEFAULT_QUALITY_CLASS, QUALITY_CLASSES
from lotledger.workspace import materialize_with_metrics

PROFILE_CLASSES = (*QUALITY_CLASSES.values(), DEFAULT_QUALITY_CLASS)


def build_error_profiles(log: DataFrame, min_rows: int) -> DataFrame:
    """Build a `profile` of data-quality class shares per manufacturer with `min_rows`+ errors."""
    quality_class = col("data_quality_type")
    class_shares = (
        avg((quality_class == name).cast("double")) for name in PROFILE_CLASSES
    )
    return (
        classify(log.filter("manufacturer IS NOT NULL AND error_message IS NOT NULL"))
        .groupBy("manufacturer")
        .agg(count("*").alias("error_rows"), array(*class_shares).alias("profile"))
        .filter(col("error_rows") >= min_rows)
    )


def segment_manufacturers(
    log: DataFrame, num_segments: int = 4, min_rows: int = 20, seed: int = 1
) -> DataFrame:
    """Return each manufacturer's k-means `segment` and its `distance` from the segment centroid."""
    profiles_df, metrics = materialize_with_metrics(
        build_error_profiles(log, min_rows), differ=F.min("profile") != F.max("profile")
    )
    if metrics["differ"]:
        features_df = profiles_df.withColumn(
            "features", array_to_vector(col("profile"))
        )
        kmeans = KMeans(predictionCol="segment", k=num_segments, seed=seed, maxIter=100)
        clustered_df = kmeans.fit(features_df).transform(features_df)
    else:
        clustered_df = profiles_df.withColumn("segment", lit(0))
    class_shares = [get("profile", index) for index in range(len(PROFILE_CLASSES))]
    # One row per segment, so this is small enough to broadcast.
    centroids_df = clustered_df.groupBy("segment").agg(
        array(*map(avg, class_shares)).alias("mean")
    )
    squared_diffs = (
        (share - get("mean", index)) ** 2 for index, share in enumerate(class_shares)
    )
    return clustered_df.join(broadcast(centroids_df), "segment").select(
        "manufacturer",
        "error_rows",
        "segment",
        sqrt(sum(squared_diffs)).alias("distance"),
    )
