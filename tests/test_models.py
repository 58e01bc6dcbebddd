import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.models import classifiers, match_effects, shapes
from flowsurge.operators.detection import evaluate_top_talkers
from flowsurge.operators.series import day_vectors
from flowsurge.queries import models as queries
from flowsurge.queries.common_sql import SEASON_KICKOFFS, VERDICTS
from flowsurge.queries.detection_sql import IP_DAY_VECTORS, RISES
from flowsurge.queries.models import TRAINING_CUTOFF
from flowsurge.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    KICKOFF,
    A,
    B,
    C,
    at,
    day,
    make_df,
    kickoffs,
    rates,
    collect_sorted_rows,
    traffic,
)
from tests.comparing import run_sql

MATCH_SLOTS = range(216, 238)
CUTOFF = TRAINING_CUTOFF.replace(tzinfo=None)

SURGE_FEATURES = f"""
SELECT ko_timestamp, ip,
       count(*) FILTER (rise > 0.1 AND slot BETWEEN k - 6 AND k + 20) / 27 AS rising,
       coalesce(sum(normalised) FILTER (slot BETWEEN k AND k + 21), 0) / 22 AS in_match,
       coalesce(sum(normalised) FILTER (slot BETWEEN k - 18 AND k - 7), 0) / 12 AS in_baseline,
       avg(normalised) AS all_day, 1.0::DOUBLE AS intercept
FROM ({RISES}) JOIN ({SEASON_KICKOFFS}) USING (bf_date)
GROUP BY ko_timestamp, ip
"""


def to_pandas(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    if "ko_timestamp" in pdf:
        pdf["ko_timestamp"] = pdf.ko_timestamp.dt.tz_convert(None)
    return pdf


def area_under_curve(predictions: pd.DataFrame) -> float:
    predictions = predictions.dropna(subset="is_restream")
    labels = predictions.is_restream.astype(bool)
    mean_rank = predictions.score.rank()[labels].mean()
    return (mean_rank - (labels.sum() + 1) / 2) / (~labels).sum()


def with_profiles(result_df, data_dir) -> tuple[pd.DataFrame, np.ndarray]:
    vectors = run_sql(data_dir, IP_DAY_VECTORS).to_pandas()
    actual = to_pandas(result_df)
    merged = vectors.merge(actual)
    assert len(merged) == len(vectors) == len(actual)
    return merged, np.stack(merged.normalised).reshape(-1, 24, 12).mean(axis=2)


def test_boosted_trees_predict_held_out_verdicts_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = to_pandas(queries.boosted_restream_classifier(spark, data_dir))
    verdicts = run_sql(data_dir, VERDICTS).to_pandas()
    holdout = verdicts[verdicts.ko_timestamp >= CUTOFF]
    assert len(holdout.merge(scores)) == len(holdout) == len(scores)
    assert area_under_curve(holdout.merge(scores)) > 0.85
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )

    tables = Warehouse(spark, data_dir)
    label = F.col("is_restream")
    flipped_label = F.when(F.col("ko_timestamp") >= TRAINING_CUTOFF, ~label).otherwise(
        label
    )
    flipped_verdicts = tables.ip_verdicts.withColumn(
        "is_restream", flipped_label
    ).repartition(5)
    rescored = classifiers.boosted_restream_scores(
        tables.traffic_export,
        flipped_verdicts,
        TRAINING_CUTOFF,
        str(tmp_path / "model"),
    )
    assert len(to_pandas(rescored).merge(scores)) == len(scores)
    assert (tmp_path / "model" / "metadata").exists()


def test_logistic_model_matches_newtons_method(spark, data_dir):
    features = run_sql(data_dir, SURGE_FEATURES).to_pandas()
    feature_cols = list(features.columns[2:])
    examples = features.merge(run_sql(data_dir, VERDICTS).to_pandas().dropna())
    x = examples[feature_cols].to_numpy()
    y = examples.is_restream.to_numpy(float)
    weights = np.zeros(5)
    ridge = np.diag([0.001] * 4 + [0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)

    actual = features.merge(
        to_pandas(queries.logistic_surge_model(spark, data_dir)), how="outer"
    )

    expected = 1 / (1 + np.exp(-actual[feature_cols].to_numpy() @ weights))
    assert actual.probability.to_numpy() == pytest.approx(expected, rel=1e-7)
    assert actual.reviews.sum() == len(examples)


def test_minimal_learning_machine_predicts_held_out_verdicts(spark, data_dir):
    scores = to_pandas(queries.mlm_restream_model(spark, data_dir))
    predictions = scores.merge(run_sql(data_dir, VERDICTS).to_pandas())
    assert scores.score.between(0, 1).all()
    assert area_under_curve(predictions[predictions.ko_timestamp >= CUTOFF]) > 0.85


def test_classifiers_handle_single_class_training_data(tmp_path):
    next_kickoff = at("18:00", 1)
    traffic_df = traffic(rates(A, MATCH_SLOTS) + rates(A, MATCH_SLOTS, offset=1))
    labels = [(1, KICKOFF, A, True), (2, KICKOFF, A, None), (3, next_kickoff, B, False)]
    verdicts = make_df(labels, schemas.IP_VERDICTS)
    evaluated = evaluate_top_talkers(traffic_df, kickoffs(KICKOFF))

    boosted = classifiers.boosted_restream_scores(
        traffic_df, verdicts, next_kickoff, str(tmp_path / "model")
    )
    assert collect_sorted_rows(boosted) == [(3, next_kickoff, B, 0.5, True)]
    assert classifiers.logistic_surge_probabilities(evaluated, verdicts).isEmpty()
    mlm_scores = classifiers.minimal_learning_scores(evaluated, verdicts)
    assert collect_sorted_rows(mlm_scores) == [(KICKOFF, A, 0.5, True)]


def test_classifiers_handle_conflicting_labels(tmp_path):
    next_kickoff = at("18:00", 1)
    traffic_df = traffic(rates(A, MATCH_SLOTS))
    labels = [(1, KICKOFF, A, True), (2, KICKOFF, A, False), (3, next_kickoff, A, None)]
    verdicts = make_df(labels, schemas.IP_VERDICTS)
    evaluated = evaluate_top_talkers(traffic_df, kickoffs(KICKOFF))

    boosted = classifiers.boosted_restream_scores(
        traffic_df, verdicts, next_kickoff, str(tmp_path / "model")
    )
    logistic = classifiers.logistic_surge_probabilities(evaluated, verdicts)
    mlm_scores = classifiers.minimal_learning_scores(evaluated, verdicts)
    assert (
        collect_sorted_rows(boosted, "score")
        == collect_sorted_rows(mlm_scores, "score")
        == [(0.5,)]
    )
    assert collect_sorted_rows(logistic, "reviews", "probability") == [(2, 0.5)]


def test_logistic_model_scores_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    verdicts = make_df(
        [(1, KICKOFF, A, True), (2, KICKOFF, A, False)], schemas.IP_VERDICTS
    )
    evaluated = evaluate_top_talkers(traffic(rates(A, MATCH_SLOTS)), kickoffs(KICKOFF))
    scored = classifiers.logistic_surge_probabilities(evaluated, verdicts)
    assert collect_sorted_rows(scored, "reviews", "probability") == [(2, 0.5)]


def test_clusters_are_compact_and_report_distance_to_centroid(spark, data_dir):
    actual, profiles = with_profiles(
        queries.day_shape_clusters(spark, data_dir), data_dir
    )
    cluster_ids, assignments = np.unique(actual.cluster, return_inverse=True)
    centroids = np.stack(
        [profiles[assignments == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert set(cluster_ids) <= set(range(8))
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments], abs=1e-9
    )
    assert np.mean(actual.distance <= distances.min(axis=1) + 1e-6) > 0.98
    assert (actual.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_unusual_day_scores_match_numpy_svd(spark, data_dir):
    actual, profiles = with_profiles(
        queries.unusual_day_scores(spark, data_dir), data_dir
    )
    centred = profiles - profiles.mean(axis=0)
    minor_components = np.linalg.svd(centred, full_matrices=False).Vh[3:]
    assert actual.deviation.to_numpy() == pytest.approx(
        (centred**2).sum(axis=1), abs=1e-9
    )
    residuals = ((centred @ minor_components.T) ** 2).sum(axis=1)
    assert actual.residual.to_numpy() == pytest.approx(residuals, abs=1e-9)


@pytest.mark.parametrize("count", [0, 1, 6])
def test_shape_models_handle_few_or_identical_vectors(count):
    vectors = day_vectors(
        traffic([row for n in range(count) for row in rates(f"1.{n}", MATCH_SLOTS)])
    )
    clusters = collect_sorted_rows(
        shapes.day_shape_clusters(vectors), "cluster", "distance"
    )
    assert clusters == [(0, 0.0)] * count
    assert (
        collect_sorted_rows(shapes.unusual_day_scores(vectors), "deviation", "residual")
        == [(0, 0)] * count
    )


def test_uplift_matches_least_squares_across_midnight():
    daily_rates = [{5: 0.5, 280: 2.0, 287: None}, {0: 3.0, 9: 1.0, 10: 0.25}]
    rows = [*rates(A, daily_rates[0]), *rates(A, daily_rates[1], offset=1)]
    rows += [
        *rates(B, dict.fromkeys(range(288), 0.1)),
        *rates(C, MATCH_SLOTS, offset=2),
    ]
    y = np.array(
        [by_slot.get(slot) or 0 for by_slot in daily_rates for slot in range(288)]
    )
    in_match = np.array([276 <= slot < 298 for slot in range(576)], float)
    uplift, intercept = np.polyfit(in_match, y, 1)
    expected_fit = np.round([intercept, uplift, np.corrcoef(in_match, y)[0, 1] ** 2], 9)

    fits = match_effects.match_uplift_fit(traffic(rows), kickoffs(at("23:00")))

    assert collect_sorted_rows(fits) == [(A, 2, *expected_fit), (B, 1, 0.1, 0.0, 0.0)]


def test_forecast_outperforms_mean_baseline_on_held_out_days(spark, large_data_dir):
    forecast = to_pandas(queries.match_traffic_forecast(spark, large_data_dir))
    training_mean = run_sql(
        large_data_dir,
        f"""SELECT sum(gbps) / 288 / count(DISTINCT bf_date) FROM traffic_export
            WHERE bf_date < '{CUTOFF.date()}'""",
    )[0][0].as_py()
    assert (
        set(forecast.groupby("bf_date").size()) == {288}
        and forecast.forecast_gbps.min() >= 0
    )
    squared_error = ((forecast.forecast_gbps - forecast.actual_gbps) ** 2).sum()
    assert squared_error < 0.5 * ((training_mean - forecast.actual_gbps) ** 2).sum()


def test_forecast_has_no_target_leakage_and_is_zero_without_history():
    matches = kickoffs(KICKOFF, at("12:00", 1))

    def run_forecast(rows, first_day):
        result = match_effects.match_traffic_forecast(traffic(rows), matches, first_day)
        return dict(collect_sorted_rows(result, "bf_time", "forecast_gbps"))

    idle_day_forecast = run_forecast(
        rates(A, MATCH_SLOTS) + rates(A, {0: None}, offset=1), day(1)
    )
    assert idle_day_forecast == run_forecast(
        rates(A, MATCH_SLOTS) + rates(A, range(288), offset=1), day(1)
    )
    assert (
        idle_day_forecast["12:30:00"],
        idle_day_forecast["18:30:00"],
    ) == pytest.approx((1, 0), abs=0.02)
    assert set(run_forecast(rates(A, MATCH_SLOTS), DAY).values()) == {0.0}
