"""Tests for classifier training and validation, using NumPy reference results and held-out AUC."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tests.forums import make_comment, make_submission, table, write_forum_tables
from threadmood.learning import experiments
from threadmood.learning.classifier import fit_classifier
from threadmood.learning.effects import compute_odds_ratios
from threadmood.learning.three_way import ThreeWayModel, classify_examples
from threadmood.learning.training import TrainedClassifier, TrainingSettings, with_split
from threadmood.learning.training_sets import TrainingSets
from threadmood.learning.vocabulary import MAX_TERMS, Vocabulary, rank_terms
from threadmood.operators.labels import build_labelled_examples
from threadmood.queries import analysis, training
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.forum import Forum


def pairwise_auc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2


def build_examples(spark, *labelled_bodies):
    comments = [
        make_comment(str(n), body, created_utc=n)
        for n, (body, _) in enumerate(labelled_bodies)
    ]
    labels = [(str(n), label) for n, (_, label) in enumerate(labelled_bodies)]
    tables = table(spark, "comments", comments), table(spark, "hand_labels", labels)
    return build_labelled_examples(*tables)


@pytest.fixture(scope="module")
def examples(spark, odd_forum):
    forum = Forum(spark, odd_forum)
    return build_labelled_examples(forum.comments, forum.labels)


@pytest.fixture(scope="module")
def sets(examples, tmp_path_factory):
    return TrainingSets.build(examples, str(tmp_path_factory.mktemp("sets")))


def test_vocabulary_keeps_top_terms_by_frequency_then_term(spark):
    bags = [["z", "z", "z", "😂"], ["ｚ", "b", "", ""], ["b"], None]
    ranked_df = rank_terms(
        create_small_dataframe(spark, zip(bags), "ngrams array<string>"), size=4
    )
    expected = [("z", 0, 3, 1), ("", 1, 2, 1), ("b", 2, 2, 2), ("ｚ", 3, 1, 1)]
    assert_same_rows(ranked_df.collect(), expected)


def test_vocabulary_can_exceed_default_size(spark):
    bags_df = spark.range(MAX_TERMS + 9).selectExpr("array(string(id)) AS ngrams")
    assert (
        len(Vocabulary.from_table(rank_terms(bags_df, MAX_TERMS + 5))) == MAX_TERMS + 5
    )


def test_splits_are_balanced_independent_and_deterministic(spark):
    n = 10_000
    ids_df = spark.range(n).select(col("id").cast("string"))
    pos_folds, neg_folds = (
        {row.id: row.fold for row in with_split(ids_df, p).collect()}
        for p in ("pos", "neg")
    )

    tolerance = 2.5 * math.sqrt(n)
    for fold in range(1, 6):
        assert abs(list(pos_folds.values()).count(fold) - n / 10) < tolerance
    assert (
        abs(sum(bool(pos_folds[id] and neg_folds[id]) for id in pos_folds) - n / 4)
        < tolerance
    )
    assert {
        row.id: row.fold for row in with_split(ids_df.repartition(7), "pos").collect()
    } == pos_folds


def test_converged_weights_match_newtons_method(sets):
    terms = [*sets.vocabulary.terms, None]
    odds_ratios = {
        (p, term): ratio for p, term, ratio in compute_odds_ratios(sets).collect()
    }
    assert len(odds_ratios) == 2 * len(terms)

    for polarity in ("pos", "neg"):
        rows = sets.examples(polarity).collect()
        x = np.array([[*row.features.toArray(), 1.0] for row in rows])
        y = np.array([row.label for row in rows])
        variance = x.var(axis=0, ddof=1)
        weights = np.zeros(len(terms))
        for _ in range(12):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(variance)
            weights -= np.linalg.solve(
                hessian, x.T @ (p - y) / len(y) + variance * weights
            )
        actual = [odds_ratios[polarity, term] for term in terms]
        assert actual == pytest.approx(np.exp(weights), rel=1e-8)


@pytest.mark.parametrize(
    "kept, probability", [("label = 1", 1), ("label = 0", 0), ("false", 0.5)]
)
def test_single_class_or_empty_training_set_predicts_constant_probability(
    sets, kept, probability
):
    classifier = fit_classifier(sets.examples("pos").where(kept), sets.n_terms)
    probabilities_df = (
        classifier.predict(sets.examples("pos")).select("probability").distinct()
    )
    assert probabilities_df.collect() == [(probability,)]


def test_single_class_polarity_has_no_odds_ratios(spark, tmp_path):
    sets = TrainingSets.build(
        build_examples(spark, ("a b", "-1"), ("a", "0")), str(tmp_path)
    )
    odds_ratios = {
        (p, term): ratio for p, term, ratio in compute_odds_ratios(sets).collect()
    }
    assert {polarity for polarity, _ in odds_ratios} == {"neg"}
    assert odds_ratios["neg", "a"] == 1.0 < odds_ratios["neg", "b"]


def test_held_out_labels_do_not_leak_into_training(examples, sets, tmp_path):
    flipped_df = with_split(examples, "pos").withColumn(
        "positive",
        when(col("in_training"), col("positive")).otherwise(1 - col("positive")),
    )
    settings = TrainingSettings(folds=2)
    original_model, flipped_model = (
        TrainedClassifier.train(
            training_sets, "pos", str(tmp_path / name), settings
        ).classifier()
        for name, training_sets in [
            ("a", sets),
            ("b", TrainingSets.build(flipped_df, str(tmp_path / "sets"))),
        ]
    )
    assert original_model.weights.any() and original_model.weights == pytest.approx(
        flipped_model.weights
    )


def test_trained_classifiers_rank_held_out_examples(spark, sample_forum):
    predictions = training.train_classifiers(spark, sample_forum).toPandas()
    assert predictions.probability.between(0, 1).all()
    for polarity in ("pos", "neg"):
        held_out = predictions[
            (predictions.polarity == polarity) & ~predictions.in_training
        ]
        assert pairwise_auc(held_out.label, held_out.probability) > 0.6


def test_trained_classifier_scores_agree_with_labels(spark, sample_forum):
    scored = training.train_and_score(spark, sample_forum).toPandas()
    assert (scored.pos == (scored.p_pos > 0.2)).all()
    assert (scored.neg == (scored.p_neg > 0.25)).all()
    assert (scored.groupby("body")[["p_pos", "p_neg"]].nunique() == 1).all(axis=None)

    labels = Forum(spark, sample_forum).labels.toPandas()
    labelled = scored.merge(labels, left_on="comment_id", right_on="input_id")
    assert pairwise_auc(labelled.label_text == "1", labelled.p_pos) > 0.75
    assert pairwise_auc(labelled.label_text == "-1", labelled.p_neg) > 0.75


def test_cross_validation_selects_penalty_with_best_mean_auc(spark, sample_forum):
    grid = training.cross_validate_grid(spark, sample_forum).toPandas()
    assert len(grid) == 2 * 3 * 5
    for _, group in grid.groupby("polarity"):
        mean_aucs = group.groupby("penalty").auc.mean()
        assert list(group.mean_auc) == pytest.approx(list(group.penalty.map(mean_aucs)))
        assert (group.chosen == (group.penalty == mean_aucs.idxmax())).all()
        assert (group.test_auc.notna() == group.chosen).all()
        assert (group.groupby("fold").n_examples.nunique() == 1).all()
        assert min(group.mean_auc.min(), group.test_auc.min()) > 0.6


def test_retrained_model_outperforms_saved_model_missing_predictive_terms(
    spark, tmp_path
):
    comments = [
        make_comment(str(n), ["splendid", "dreadful"][n % 2]) for n in range(60)
    ]
    labels = [(str(n), ["1", "-1"][n % 2]) for n in range(60)]
    forum_dir = write_forum_tables(tmp_path, comments=comments, hand_labels=labels)
    rows = training.retrained_versus_saved(spark, forum_dir).collect()

    comments_df = table(spark, "comments", comments)
    held_out_counts = {
        p: with_split(comments_df, p).where("NOT in_training").count()
        for p in ("pos", "neg")
    }
    assert {(row.polarity, row.model, row.n_examples, row.auc) for row in rows} == {
        (polarity, model, n, auc)
        for polarity, n in held_out_counts.items()
        for model, auc in [("retrained", 1.0), ("saved", 0.5)]
    }


def test_learning_curve_uses_nested_subsets_of_training_split(spark, sample_forum):
    curve = (
        training.learning_curve(spark, sample_forum).toPandas().sort_values("train_pct")
    )
    assert len(curve) == 2 * 4
    for _, group in curve.groupby("polarity"):
        full_fit = group.iloc[-1]
        assert (
            full_fit.n_train + full_fit.n_test == full_fit.n_examples
            and group.n_test.nunique() == 1
        )
        assert list(100 * group.n_train / full_fit.n_train) == pytest.approx(
            [10, 25, 50, 100], abs=6
        )
        assert full_fit.auc > 0.6


def test_vote_scores_improve_auc_when_text_is_not_predictive(spark):
    bodies = ["a b c", "a b", "d"]
    comments = [
        make_comment(str(n), bodies[n % 3], score=[None, 50][n % 2]) for n in range(120)
    ]
    labels_df = table(
        spark, "hand_labels", [(str(n), ["-1", "1"][n % 2]) for n in range(120)]
    )
    examples = build_labelled_examples(table(spark, "comments", comments), labels_df)
    results = experiments.compare_feature_sets(
        examples, table(spark, "submissions", [])
    ).collect()

    expected_term_counts = {
        "unigrams": 4,
        "bigrams": 6,
        "trigrams": 7,
        "with_scores": 7,
    }
    assert (
        len(results) == 8 and len({(row.polarity, row.n_test) for row in results}) == 2
    )
    for row in results:
        assert row.n_terms == expected_term_counts[row.feature_set]
        assert row.auc == 1.0 if row.feature_set == "with_scores" else row.auc < 0.7


def test_forward_validation_does_not_leak_future_examples(spark):
    earlier = [("fine", "1"), ("poor", "-1"), ("fine", "1")]
    later = [("fine", "-1"), ("novel", "1"), ("unseen", "-1")]
    rows = experiments.forward_validation(
        build_examples(spark, *earlier, *later)
    ).collect()

    p_pos_by_time = {
        row.created_utc: row.probability for row in rows if row.polarity == "pos"
    }
    assert len(rows) == 6 and sorted(p_pos_by_time) == [3, 4, 5]
    assert p_pos_by_time[3] > p_pos_by_time[4] == p_pos_by_time[5]


def test_three_way_probabilities_sum_to_one_and_rank_held_out_examples(
    spark, sample_forum
):
    predictions = training.three_way_classifier(spark, sample_forum).toPandas()
    probabilities = predictions[["p_pos", "p_neg", "p_neither"]]
    assert list(probabilities.sum(axis=1)) == pytest.approx([1.0] * len(predictions))
    assert (probabilities.idxmax(axis=1) == "p_" + predictions.predicted).all()
    held_out = predictions[~predictions.in_training]
    for label in ("pos", "neg"):
        assert pairwise_auc(held_out.label == label, held_out[f"p_{label}"]) > 0.6


def test_reloaded_three_way_model_assigns_zero_probability_to_unseen_class(
    spark, tmp_path
):
    settings = TrainingSettings(training_share=1.0)
    classify_examples(
        build_examples(spark, ("fine", "1"), ("meh", "0")), str(tmp_path), settings
    )
    bags_df = create_small_dataframe(spark, [(["fine"],)], "ngrams array<string>")
    row = ThreeWayModel.load(spark, str(tmp_path)).predict(bags_df).first()
    assert (row.predicted, row.p_neg) == ("pos", 0.0)


def test_topic_model_separates_synthetic_topics(spark, tmp_path):
    rng = random.Random(3)
    words_by_sentiment = {
        "good": ["goal", "coach", "cup"],
        "bad": ["tax", "fee", "debt"],
        "": ["sun", "rain"],
    }
    comments = [make_comment("quiet", "the", link_id="t3_quiet")]
    for submission_id in range(60):
        sentiment, words = list(words_by_sentiment.items())[submission_id % 3]
        bodies = (
            f"the {sentiment} {' '.join(rng.choices(words, k=2))}" for _ in range(12)
        )
        comments += [
            make_comment("c", body, link_id=f"t3_{submission_id}") for body in bodies
        ]
    submissions = [
        make_submission(str(submission_id)) for submission_id in [*range(60), "quiet"]
    ]
    forum_dir = write_forum_tables(tmp_path, comments=comments, submissions=submissions)
    topics = analysis.topic_sentiment(spark, forum_dir).collect()

    assert sum(row.n_comments for row in topics) == len(comments)
    assert [row.n_submissions for row in topics if row.topic is None] == [1]
    for row in (row for row in topics if row.topic is not None):
        sentiment = {(1.0, 0.0): "good", (0.0, 1.0): "bad", (0.0, 0.0): ""}[
            row.positive, row.negative
        ]
        assert set(row.top_terms.split()) <= {sentiment, *words_by_sentiment[sentiment]}


def test_large_vocabulary_topics_are_recovered_regardless_of_partitioning(
    spark, tmp_path, configure
):
    rng, comments = random.Random(4), []
    for submission_id in range(120):
        words = [f"theme{submission_id % 6}word{n}" for n in range(150)]
        bodies = (". ".join(rng.choices(words, k=25)) for _ in range(15))
        comments += [
            make_comment("c", body, link_id=f"t3_{submission_id}") for body in bodies
        ]
    submissions = [make_submission(str(submission_id)) for submission_id in range(120)]
    forum_dir = write_forum_tables(tmp_path, comments=comments, submissions=submissions)
    topics = analysis.topic_sentiment(spark, forum_dir).collect()

    assert [row.n_submissions for row in topics] == [20] * 6
    assert (
        len({frozenset(word[:6] for word in row.top_terms.split()) for row in topics})
        == 6
    )
    configure("spark.sql.shuffle.partitions", 11)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(analysis.topic_sentiment(spark, forum_dir).collect(), topics)
