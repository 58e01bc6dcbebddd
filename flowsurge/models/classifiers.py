"""ML alternatives to the rule-based detector, trained on analyst verdicts."""

from datetime import datetime

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.vectors import dot, squared_distance
from flowsurge.functions.volumes import null_to_zero
from flowsurge.models.features import (
    build_labelled_examples,
    shape_features,
    surge_features,
    training_set,
)
from flowsurge.operators.match_traffic import LISTING_KEY
from flowsurge.periods import as_utc
from flowsurge.session import materialise

SEED = 7
# Minimum score classified as a re-stream. Also the fallback score when no model can be trained.
DECISION_THRESHOLD = 0.5


def boosted_restream_scores(
    traffic: DataFrame,
    verdicts: DataFrame,
    cutoff: datetime,
    model_path: str,
    num_trees: int = 12,
    max_depth: int = 2,
) -> DataFrame:
    """Train gradient-boosted trees on verdicts for kick-offs before ``cutoff`` and score the rest.

    Labels are scarce and noisy, so the trees are shallow and use feature subsampling.
    The model is saved to ``model_path``, which must not exist yet, and reloaded for scoring.
    """
    examples = build_labelled_examples(
        materialise(shape_features(verdicts, traffic)), verdicts
    )
    is_before_cutoff = F.col("ko_timestamp") < as_utc(cutoff)
    holdout = examples.filter(~is_before_cutoff)
    training = training_set(examples.filter(is_before_cutoff))
    if training is None:
        scored = holdout.withColumn("score", F.lit(DECISION_THRESHOLD))
    else:
        classifier = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=10,
            featureSubsetStrategy="sqrt",
            seed=SEED,
        )
        classifier.fit(_with_feature_vectors(training)).save(model_path)
        scored = score_with_boosted_model(holdout, model_path)
    return _with_prediction(scored.select("verdict_id", *LISTING_KEY, "score"))


def score_with_boosted_model(examples: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and add its ``score`` to rows with features from ``shape_features``."""
    scored = GBTClassificationModel.load(model_path).transform(
        _with_feature_vectors(examples)
    )
    return scored.select(*examples.columns, _restream_probability().alias("score"))


def logistic_surge_probabilities(
    candidates: DataFrame, verdicts: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Return the re-stream ``probability`` and number of ``reviews`` per kick-off and address.

    The model minimises the mean log loss plus ``l2_penalty`` times the sum of squared weights.
    The result is empty unless the training data contains both classes.
    """
    features = materialise(surge_features(candidates))
    training = training_set(build_labelled_examples(features, verdicts))
    if training is None:
        scored = features.limit(0).withColumn("probability", F.lit(DECISION_THRESHOLD))
    else:
        regression = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, maxIter=500, tol=1e-12
        )
        model = regression.fit(_with_feature_vectors(training))
        # Send only the coefficients to the executors. The model references its session, which Spark
        # cannot serialise once a query has been observed in it.
        margin = (
            dot(F.col("features"), F.lit(model.coefficients.toArray()))
            + model.intercept
        )
        scored = features.withColumn("probability", 1 / (1 + F.exp(-margin)))
    review_counts = verdicts.groupBy(*LISTING_KEY).agg(
        F.count("is_restream").alias("reviews")
    )
    return scored.join(review_counts, LISTING_KEY, "left").select(
        *LISTING_KEY, null_to_zero("reviews").alias("reviews"), "probability"
    )


def minimal_learning_scores(
    candidates: DataFrame,
    verdicts: DataFrame,
    num_anchors: int = 48,
    l2_penalty: float = 0.01,
) -> DataFrame:
    """Return a Minimal Learning Machine (MLM) ``score`` per kick-off and address.

    The method (de Souza Júnior et al., 2015) samples examples as anchors and learns a linear map
    from distances to the anchors in feature space to those in label space. With binary labels, all
    label distances follow from the distance to the negative class, so one ridge regression predicts
    that as the score. Unlike logistic regression, it can learn non-linear decision boundaries, and
    it trains in a single pass.
    """
    features = materialise(surge_features(candidates))
    training = training_set(build_labelled_examples(features, verdicts))
    if training is None:
        return _with_prediction(
            features.select(*LISTING_KEY, F.lit(DECISION_THRESHOLD).alias("score"))
        )
    anchor_rows = training.orderBy(F.xxhash64(F.lit(SEED), "verdict_id")).take(
        num_anchors
    )
    anchors = F.lit([row.features for row in anchor_rows])
    features_col = F.col("features")
    distances = F.transform(
        anchors, lambda anchor: F.sqrt(squared_distance(features_col, anchor))
    )

    def with_distance_features(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(distances))

    model = LinearRegression(regParam=l2_penalty, solver="normal").fit(
        with_distance_features(training)
    )
    score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    scored = model.transform(with_distance_features(features)).select(
        *LISTING_KEY, score.alias("score")
    )
    return _with_prediction(scored)


def _with_feature_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _restream_probability() -> Column:
    return vector_to_array("probability")[1]


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", F.col("score") >= DECISION_THRESHOLD)
