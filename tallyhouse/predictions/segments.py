"""Behavioural customer segments."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.customers import activity_count_aggregates, get_customer_events
from tallyhouse.session import materialize, run_concurrently

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100
BEHAVIOUR_FEATURES = (
    "invoice_events",
    "failure_events",
    "sessions",
    "feature_actions",
    "cancel_intents",
)
SEEDS = (1, 2, 3, 4)
POINTS_PER_TASK = 10_000


def customer_behavior_clusters(
    billing: DataFrame,
    payments: DataFrame,
    product: DataFrame,
    customers: DataFrame,
    num_clusters: int = 5,
) -> DataFrame:
    """Return each customer's lifetime event counts and a ``cluster_id`` from k-means on the standardised log counts.

    Customers with identical counts are collapsed into one weighted point, so the iterations run on far fewer rows
    than there are customers. One model is fitted per seed, and the one with the lowest training cost is used.
    """
    activity = (
        get_customer_events(billing, payments, product)
        .groupBy("customer_id")
        .agg(*activity_count_aggregates())
    )
    customer_activity = customers.select("customer_id").join(
        activity, "customer_id", "left"
    )
    counts = materialize(
        customer_activity.select("customer_id", *BEHAVIOUR_FEATURES).fillna(0)
    )
    profiles = materialize(
        counts.groupBy(*BEHAVIOUR_FEATURES).agg(F.count("*").alias("customers"))
    )
    num_profiles = profiles.count()
    if num_profiles < 2:
        return counts.withColumn("cluster_id", F.lit(0))

    feature_vector = _standardised_feature_vector(counts)
    # Random initialisation depends on row order, so partition and sort by the feature values to make it deterministic.
    ordered = profiles.repartition(
        num_profiles // POINTS_PER_TASK + 1, *BEHAVIOUR_FEATURES
    ).sortWithinPartitions(*BEHAVIOUR_FEATURES)
    points = ordered.withColumn("features", feature_vector)

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="customers",
            predictionCol="cluster_id",
            tol=1e-2,
        )
        # Use the row solver: the block solver crashes if initialisation finds fewer than k distinct centroids.
        return kmeans.setMaxIter(MAX_ITERATIONS).setSolver("row").fit(points)

    best_model = min(
        run_concurrently(counts.sparkSession, fit, SEEDS),
        key=lambda model: round(model.summary.trainingCost, 6),
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "The clusters had not settled after %d iterations", MAX_ITERATIONS
        )
    return best_model.transform(counts.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardised_feature_vector(counts: DataFrame) -> Column:
    log_counts = [F.log1p(name) for name in BEHAVIOUR_FEATURES]
    stats = counts.agg(
        *[
            F.struct(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
            for col in log_counts
        ]
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_counts, stats)
    ]
    return array_to_vector(F.array(*scaled))
