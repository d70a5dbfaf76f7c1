"""RFM (recency, frequency, monetary value) segmentation of loyalty customers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import total
from tillroll.functions.logic import has_multiple_values
from tillroll.operators.star.privacy import pseudonymize
from tillroll.sources.scratch import materialize

Point = list[float]


def _nearest_centroid(features: list[Column], centroids: list[Point]) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its index as ``segment``."""
    candidates = [
        F.struct(
            sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(features, centroid, strict=True)
            ).alias("distance"),
            F.lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _fit_centroids(
    customers: DataFrame,
    features: list[Column],
    num_segments: int,
    max_attempts: int,
    target_cost: float,
) -> list[Point]:
    """Return the best k-means run's centroids, reseeding only if cost exceeds ``target_cost``."""
    features_df = customers.select(
        array_to_vector(F.array(*features)).alias("features")
    )
    results = []
    for seed in range(max_attempts):
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(
            features_df
        )
        cost = model.summary.trainingCost
        results.append(
            (cost, sorted(centroid.tolist() for centroid in model.clusterCenters()))
        )
        if cost <= target_cost:
            break
    centroids = min(results)[1]
    # With very few distinct points, random initialisation may yield fewer centroids than possible.
    while len(centroids) < num_segments:
        distance_and_point = F.struct(
            _nearest_centroid(features, centroids)["distance"], F.array(*features)
        )
        distance, farthest_point = customers.agg(F.max(distance_and_point)).first()[0]
        if distance < 1e-24:
            break
        centroids = sorted([*centroids, farthest_point])
    return centroids


def customer_segments(
    purchases: DataFrame,
    num_segments: int = 5,
    max_attempts: int = 5,
    target_residual: float = 0.3,
    salt: str = "",
) -> DataFrame:
    """Return each customer's recency, receipts, spend and k-means segment (0 is the most recent).

    Receipts and spend are log-transformed, and all three features are standardised so that none
    dominates. K-means runs up to ``max_attempts`` times, stopping once the fraction of unexplained
    variance is at most ``target_residual``.
    """
    totals = purchases.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count("*").alias("receipts"),
        total("total_amount").alias("spend"),
    )
    customers = materialize(pseudonymize(totals, salt), "customer_totals")
    features = [-F.unix_date("last_purchase"), F.log("receipts"), F.log("spend")]
    customer_count, latest_purchase_date, *feature_stats = customers.agg(
        F.count("*"),
        F.max("last_purchase"),
        *(
            F.struct(
                F.avg(feature),
                F.when(has_multiple_values(feature), F.stddev_pop(feature)),
            )
            for feature in features
        ),
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev
    ]
    segment = F.lit(0)
    if scaled_features:
        centroids = _fit_centroids(
            customers,
            scaled_features,
            num_segments,
            max_attempts,
            target_residual * customer_count * len(scaled_features),
        )
        segment = _nearest_centroid(scaled_features, centroids)["segment"]
    return customers.select(
        "customer_hash",
        F.datediff(F.lit(latest_purchase_date), "last_purchase").alias("recency_days"),
        "receipts",
        "spend",
        segment.alias("segment"),
    )
