"""Queries that train and evaluate models on the hand-labelled comments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from threadmood.functions.ngrams import term_bag
from threadmood.functions.polarity import POLARITIES
from threadmood.learning import experiments
from threadmood.learning.effects import compute_odds_ratios
from threadmood.learning.evaluation import area_under_roc
from threadmood.learning.model import load_model
from threadmood.learning.three_way import classify_examples
from threadmood.learning.training import TrainedClassifier, TrainingSettings, with_split
from threadmood.learning.training_sets import TrainingSets
from threadmood.learning.vocabulary import rank_terms
from threadmood.operators.labels import build_labelled_examples
from threadmood.plans.sentiment_job import (
    JobSettings,
    SentimentJob,
    run_training,
    trained_model,
)
from threadmood.plans.stages import Run
from threadmood.sources.files import read_parquet, write_and_read
from threadmood.sources.forum import Forum
from threadmood.sources.scratch import new_scratch_path


def _load_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    forum = Forum(spark, sf_dir)
    return build_labelled_examples(forum.table("comments"), forum.labels)


def _build_training_sets(spark: SparkSession, sf_dir: str) -> TrainingSets:
    return TrainingSets.build(
        _load_examples(spark, sf_dir), new_scratch_path(spark, "training-sets")
    )


def _run_training_job(
    spark: SparkSession, sf_dir: str, training: TrainingSettings
) -> Run:
    forum = Forum(spark, sf_dir)
    input_paths = forum.path("comments"), forum.path("hand_labels")
    return run_training(
        spark,
        *input_paths,
        new_scratch_path(spark, "job"),
        JobSettings(training=training),
    )


def _predict_examples(run: Run, training: TrainingSettings) -> DataFrame:
    """Split both training sets and add the `probability` predicted by the reloaded classifiers."""
    training_sets = TrainingSets(run.spark, run.paths["vocabulary"])
    prediction_dfs = []
    for polarity in POLARITIES:
        classifier = TrainedClassifier(
            run.spark, run.paths[f"{polarity}_model"]
        ).classifier()
        prediction_dfs.append(
            classifier.predict(
                with_split(training_sets.examples(polarity), polarity, training)
            )
        )
    return reduce(DataFrame.union, prediction_dfs)


def fit_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build, save and reload the labelled comments' vocabulary, ranked by descending frequency."""
    ngrams_df = _load_examples(spark, sf_dir).select(term_bag("body").alias("ngrams"))
    return write_and_read(rank_terms(ngrams_df), new_scratch_path(spark, "vocabulary"))


def build_training_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored term-presence vectors and labels for both polarities."""
    return _build_training_sets(spark, sf_dir).describe()


def train_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate classifiers on half the examples and predict probabilities for all of them."""
    training = TrainingSettings()
    predictions_df = _predict_examples(
        _run_training_job(spark, sf_dir, training), training
    )
    return predictions_df.select(
        "id", "polarity", "label", "in_training", "probability"
    )


def export_trained_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model, save it in the format used for scoring and return its `model_terms` table."""
    run = _run_training_job(spark, sf_dir, TrainingSettings())
    model_path = new_scratch_path(spark, "model")
    trained_model(spark, run.folder).save(spark, model_path, "trained")
    return Forum(spark, model_path).table("model_terms")


def train_and_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train classifiers and return the probabilities and flags for every scorable comment."""
    forum = Forum(spark, sf_dir)
    with Run(spark, new_scratch_path(spark, "job")) as run:
        job = SentimentJob(run, JobSettings(with_probabilities=True))
        table_names = "comments", "submissions", "hand_labels"
        comments, submissions, labels = (
            run.source(name, forum.path(name)) for name in table_names
        )
        scored = job.score(comments, submissions, job.train(comments, labels))
    return read_parquet(spark, scored.path).select(
        "comment_id", "submission_id", "body", "p_pos", "p_neg", "pos", "neg"
    )


def cross_validate_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each classifier's fold scores for three penalties, and the best model's test AUC."""
    training = TrainingSettings(penalties=(0.1, 1.0, 10.0))
    run = _run_training_job(spark, sf_dir, training)
    fold_score_dfs = (
        TrainedClassifier(spark, run.paths[f"{polarity}_model"])
        .validation()
        .select(lit(polarity).alias("polarity"), "*")
        for polarity in POLARITIES
    )
    test_df = _predict_examples(run, training).filter(~col("in_training"))
    auc_df = area_under_roc(test_df, ["polarity"])
    test_auc_df = auc_df.select("polarity", col("auc").alias("test_auc"))
    joined_df = reduce(DataFrame.union, fold_score_dfs).join(
        test_auc_df, "polarity", "left"
    )
    return joined_df.withColumn("test_auc", when(col("chosen"), col("test_auc")))


def retrained_versus_saved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare retrained and saved classifiers on the same test set, to decide whether to switch."""
    training = TrainingSettings()
    models = {
        "retrained": trained_model(
            spark, _run_training_job(spark, sf_dir, training).folder
        ),
        "saved": load_model(Forum(spark, sf_dir)),
    }
    return experiments.compare_models(_load_examples(spark, sf_dir), models, training)


def fit_converged_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's odds ratio from models fitted to convergence on all examples."""
    return compute_odds_ratios(_build_training_sets(spark, sf_dir))


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure test performance by training set size, to decide whether to label more data."""
    return experiments.learning_curve(_build_training_sets(spark, sf_dir))


def compare_feature_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate whether bigram, trigram and vote score features improve the classifiers."""
    submissions_df = Forum(spark, sf_dir).submissions
    return experiments.compare_feature_sets(
        _load_examples(spark, sf_dir), submissions_df
    )


def forward_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier examples and predict later ones, to measure performance over time."""
    return experiments.forward_validation(_load_examples(spark, sf_dir))


def three_way_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each example's positive, negative and neutral probabilities with a single model."""
    return classify_examples(
        _load_examples(spark, sf_dir), new_scratch_path(spark, "three-way")
    )
