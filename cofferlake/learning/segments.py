"""Customer segmentation by holdings and transaction activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit

from cofferlake.storage import materialize

MEASURES = ("open_accounts", "deposits_npr", "loans_npr", "txn_count")


def standardise_features(positions: DataFrame) -> DataFrame:
    """Log-transform the measures, which span many orders of magnitude, then scale to zero mean and unit variance."""
    log_features = materialize(
        positions.selectExpr(
            "cust_id", *[f"log1p(abs({name})) AS {name}" for name in MEASURES]
        )
    )
    moments = log_features.selectExpr(
        *[f"array(avg({name}), stddev_pop({name}))" for name in MEASURES]
    ).first()
    return log_features.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(MEASURES, moments, strict=True)
        }
    )


def segment_customers(positions: DataFrame, num_segments: int) -> DataFrame:
    """Return each customer's k-means `segment` and `distance` from its centroid. Larger distances are less typical."""
    features_df = standardise_features(positions).withColumn(
        "features", array_to_vector(array(*MEASURES))
    )
    # Spark's k-means fails unless it finds k distinct initial centroids.
    num_clusters = min(num_segments, features_df.select(*MEASURES).distinct().count())
    if num_clusters < 2:
        return features_df.selectExpr("cust_id", "0 AS segment", "0D AS distance")
    estimator = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        tol=1e-3,
        seed=0,
        predictionCol="segment",
    )
    clustered_df = estimator.fit(features_df).transform(features_df)
    centroids = clustered_df.groupBy("segment").agg(
        *[avg(name).alias(f"mean_{name}") for name in MEASURES]
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in MEASURES)
    # Safe to broadcast: there is one centroid per segment, regardless of the number of customers.
    return clustered_df.join(broadcast(centroids), "segment").selectExpr(
        "cust_id", "segment", f"sqrt({squared_distance}) AS distance"
    )
