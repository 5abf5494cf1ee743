"""Company segmentation by monthly shipment distribution."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyhaul.functions.dates import Period, month_starts, ship_date
from tallyhaul.operators.periods import filter_period
from tallyhaul.workspace import checkpoint

MONTHS = range(12)


def segment_companies(
    shipments: DataFrame, run_date: date, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster companies by their monthly share of bills over the 12 months before the run month.

    Returns each company's `shipment_count`, `segment` and Euclidean `distance` from the segment
    centroid. Profiles are normalized, so total volume does not affect the clustering.
    """
    starts = month_starts(run_date, len(MONTHS) + 1)
    trailing_year = Period(starts[0], starts[-1] - timedelta(1))
    shares_sql = ", ".join(
        f"count_if(month = {month + 1}) / count(*)" for month in MONTHS
    )
    profiles = checkpoint(
        filter_period(shipments, trailing_year)
        .dropna(subset=["company", "bill_of_lading"])
        .withColumn("month", F.month(ship_date()))
        .groupBy("company")
        .agg(
            count("*").alias("shipment_count"), expr(f"array({shares_sql}) AS profile")
        )
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            "company", "shipment_count", "0 AS segment", "0D AS distance"
        )

    features = profiles.withColumn("features", array_to_vector(col("profile")))
    clustered = (
        KMeans(predictionCol="segment", k=num_segments, seed=seed)
        .fit(features)
        .transform(features)
    )

    # Recompute the centroids, since the model's are one iteration behind its final assignments.
    means_sql = ", ".join(f"avg(profile[{month}])" for month in MONTHS)
    centroids = dict(
        clustered.groupBy("segment").agg(expr(f"array({means_sql})")).collect()
    )
    centroid = lit([centroids.get(segment) for segment in range(num_segments)])[
        col("segment")
    ]
    squared_distance = " + ".join(
        f"pow(profile[{month}] - center[{month}], 2)" for month in MONTHS
    )
    return clustered.withColumn("center", centroid).selectExpr(
        "company", "shipment_count", "segment", f"sqrt({squared_distance}) AS distance"
    )
