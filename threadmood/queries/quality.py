"""Queries that evaluate the saved model and individual terms against the hand labels."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.learning import evaluation
from threadmood.learning.model import load_model
from threadmood.operators.labels import build_labelled_examples
from threadmood.operators.scoring import tally_comments
from threadmood.operators.terms import compute_label_association
from threadmood.sources.forum import Forum


def _load_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    forum = Forum(spark, sf_dir)
    examples_df = build_labelled_examples(forum.table("comments"), forum.labels)
    return evaluation.score_examples(examples_df, load_model(forum))


def saved_model_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved classifier on the labelled examples."""
    auc_df = evaluation.area_under_roc(_load_predictions(spark, sf_dir), ["polarity"])
    return evaluation.fill_missing_polarities(auc_df, ["n_ones", "n_zeros"])


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every point on each saved classifier's ROC curve."""
    return evaluation.roc_curve(_load_predictions(spark, sf_dir))


def cutoff_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each threshold from 1% to 99% and mark the best one per classifier."""
    return evaluation.cutoff_sweep(_load_predictions(spark, sf_dir))


def calibration_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the saved classifiers' predicted probabilities with observed label rates per bin."""
    return evaluation.calibration_bins(_load_predictions(spark, sf_dir))


def model_quality_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly precision, recall and ROC AUC to detect model drift."""
    return evaluation.classification_metrics_by(
        _load_predictions(spark, sf_dir), "month"
    )


def corrected_monthly_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly flag rates, corrected for each classifier's true and false positive rates."""
    forum = Forum(spark, sf_dir)
    examples_df = build_labelled_examples(forum.table("comments"), forum.labels)
    model = load_model(forum)
    return evaluation.corrected_rates(
        tally_comments(forum.comments, forum.submissions, model, "month"),
        evaluation.score_examples(examples_df, model),
    )


def term_label_association(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each term's association with both labels, for feature inspection or pruning."""
    forum = Forum(spark, sf_dir)
    return compute_label_association(
        build_labelled_examples(forum.table("comments"), forum.labels)
    )
