"""Tests for model and sampling accuracy on a forum with more than 10,000 labeled examples."""

import math

import pytest

from tests.compare import connect
from threadmood.queries import inputs, scoring, training
from threadmood.queries.shared_sql import (
    COUNT_AND_RATES,
    SCORED_CTES,
    UTC_MONTH,
    scorable_comments_sql,
)


def auc(labels, scores):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_classifiers_meet_minimum_held_out_auc(spark, large_forum):
    predictions = (
        training.train_classifiers(spark, large_forum)
        .where("NOT in_training")
        .toPandas()
    )
    auc_scores = [
        auc(group.label == 1, group.probability)
        for _, group in predictions.groupby("polarity")
    ]
    assert len(auc_scores) == 2 and min(auc_scores) >= 0.7


def test_classifiers_meet_minimum_forward_validation_auc(spark, large_forum):
    predictions = training.forward_validation(spark, large_forum).toPandas()
    auc_scores = [
        auc(group.label == 1, group.probability)
        for _, group in predictions.groupby("polarity")
    ]
    assert len(auc_scores) == 2 and min(auc_scores) >= 0.7


def test_three_way_classifier_meets_minimum_held_out_auc(spark, large_forum):
    predictions = (
        training.three_way_classifier(spark, large_forum)
        .where("NOT in_training")
        .toPandas()
    )
    assert (
        min(
            auc(predictions.label == name, predictions[f"p_{name}"])
            for name in ("pos", "neg")
        )
        >= 0.7
    )


def test_auc_is_in_plausible_range_for_every_feature_set(spark, large_forum):
    auc_scores = training.compare_feature_sets(spark, large_forum).toPandas().auc
    assert len(auc_scores) == 8 and auc_scores.between(0.7, 0.95).all()


def test_auc_is_in_plausible_range_for_every_penalty(spark, large_forum):
    grid = training.cross_validate_grid(spark, large_forum).toPandas()
    assert grid.mean_auc.between(0.7, 0.95).all()
    assert grid.test_auc[grid.chosen].between(0.7, 0.95).all()


def test_full_training_set_outperforms_ten_percent_subset(spark, large_forum):
    curve = training.learning_curve(spark, large_forum).toPandas()
    auc_scores = curve.pivot(index="polarity", columns="train_pct", values="auc")
    assert (auc_scores[100] > auc_scores[10]).all() and auc_scores[100].between(
        0.7, 0.95
    ).all()


def test_sample_is_proportional_for_each_month_and_largest_thread(spark, large_forum):
    sampled_ids = (
        inputs.sample_comments(spark, large_forum)
        .select("comment_id")
        .toPandas()
        .comment_id
    )
    sql = f"SELECT DISTINCT comment_id, submission_id, {UTC_MONTH} AS month FROM {scorable_comments_sql()}"
    comments = connect(large_forum).sql(sql).df()
    largest_thread = comments[
        comments.submission_id == comments.submission_id.mode()[0]
    ]
    for group in (
        comments,
        largest_thread,
        *(month_group for _, month_group in comments.groupby("month")),
    ):
        ids = group.comment_id.drop_duplicates()
        tolerance = 0.7 * math.sqrt(len(ids)) + 3
        assert ids.isin(sampled_ids).sum() == pytest.approx(
            0.02 * len(ids), abs=tolerance
        )


def test_sampled_rates_approximate_population_rates(spark, large_forum):
    sql = f"""WITH {SCORED_CTES} SELECT {UTC_MONTH}, {COUNT_AND_RATES} FROM scored GROUP BY 1
        UNION ALL SELECT 'all', {COUNT_AND_RATES} FROM scored"""
    expected = {
        month: stats for month, *stats in connect(large_forum).sql(sql).fetchall()
    }
    estimates = scoring.sampled_rates(spark, large_forum).collect()
    assert len(estimates) == len(expected)
    for month, n_comments, n, *rates in estimates:
        assert n_comments == expected[month][0]
        assert n == pytest.approx(0.02 * n_comments, abs=math.sqrt(n_comments) + 5)
        for rate, true_rate in zip(rates if n else (), expected[month][1:]):
            assert rate == pytest.approx(
                true_rate, abs=6 * math.sqrt(true_rate * (1 - true_rate) / n) + 5 / n
            )
