"""Customer segments derived from purchase behaviour rather than taken from the customer feed."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import materialize

MAX_RECENCY_DAYS = 1095
# Bin width of the training grid and centroid convergence tolerance, both in standard deviations.
GRID_STEP = 0.05
CONVERGENCE_TOLERANCE = 0.005


def cluster_customers(
    rfm: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` using k-means on standardized recency, log orders and log revenue.

    Centroids are fitted on a fine grid weighted by customer count, whose size is independent of
    the number of customers. Customers are assigned to the nearest centroid by unbinned features.
    """
    rfm = materialize(rfm)
    features = [
        F.least("recency_days", F.lit(MAX_RECENCY_DAYS)).cast("double"),
        F.log1p("orders"),
        F.log1p(F.greatest("net_revenue", F.lit(0))),
    ]
    stats = rfm.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    cell = F.array(*[F.round(value / GRID_STEP) * GRID_STEP for value in scaled]).alias(
        "cell"
    )
    grid = materialize(rfm.groupBy(cell).count().sortWithinPartitions("cell"))
    if grid.count() < 2:
        return rfm.withColumn("cluster_id", F.lit(0))

    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=100,
        weightCol="count",
    )
    model = kmeans.fit(grid.withColumn("features", array_to_vector(F.col("cell"))))
    predictions = model.transform(
        rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    )
    return predictions.select(*rfm.columns, F.col("prediction").alias("cluster_id"))
