"""The logistic regression classifier shared by all risk scores."""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialize

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 200
# String features are hashed, so the feature vector has this size regardless of their cardinality.
MODEL_SIZE = 2**14
# L2 regularisation: the weight of a zero-centred prior on each coefficient, measured in training examples.
# It stabilises fits on small datasets and has little effect on large ones.
SMOOTHING_STRENGTH = 5.0


def fit_and_score(
    df: DataFrame,
    features: Mapping[str, Column],
    training_label: Column,
    should_score: Column,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression where ``training_label`` is 0 or 1, and return the scored rows with their probability.

    String features may be null or unseen. Numeric features must be non-null and of roughly unit scale, since they are
    not standardised. If the training set lacks either class, every row gets the Laplace-smoothed positive rate.
    """
    feature_cols = {f"_feature_{name}": value for name, value in features.items()}
    prepared = df.withColumns(
        {**feature_cols, "_label": training_label, "_scored": should_score}
    )
    examples = materialize(prepared.filter("_label IS NOT NULL OR _scored"))
    training = examples.filter("_label IS NOT NULL")
    scoring = examples.filter("_scored")

    training_count, positive_count = training.agg(
        F.count("*"), F.count_if(F.col("_label") == 1)
    ).first()
    if positive_count in (0, training_count):
        return scoring.select(
            *df.columns,
            F.lit((positive_count + 1) / (training_count + 2)).alias(output_col),
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="_features", numFeatures=MODEL_SIZE
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_chances",
        rawPredictionCol="",
        predictionCol="",
        regParam=SMOOTHING_STRENGTH / training_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    # Persist because fitting reads its input twice and hashing is the most expensive step.
    encoded = hasher.transform(training).select("_features", "_label").persist()
    try:
        model = regression.fit(encoded)
    finally:
        encoded.unpersist()
    if model.summary.totalIterations >= MAX_ITERATIONS:
        logger.warning(
            "The model of %s had not settled after %d iterations",
            output_col,
            MAX_ITERATIONS,
        )
    scored = model.transform(hasher.transform(scoring))
    return scored.select(
        *df.columns, vector_to_array(F.col("_chances"))[1].alias(output_col)
    )
