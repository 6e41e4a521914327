"""Train/test splitting, holdout evaluation and cross-validated training."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, floor, lit, when

from threadmood.functions.draws import uniform
from threadmood.learning.classifier import Classifier, fit_classifier
from threadmood.learning.evaluation import area_under_roc
from threadmood.learning.folds import FitSpec, Folds
from threadmood.learning.training_sets import TrainingSets
from threadmood.session import map_concurrently
from threadmood.sources.files import read_parquet, create_small_dataframe
from threadmood.sources.scratch import new_scratch_path
from threadmood.sources.sizes import is_small

# Each running fit caches its own copy of the examples, so limit concurrency on large datasets.
_CONCURRENT_SMALL_FITS = 8
_CONCURRENT_LARGE_FITS = 2


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for data splitting and the candidate `penalties` for cross-validation."""

    penalties: tuple[float, ...] = (1.0,)
    max_iterations: int = 10
    folds: int = 5
    training_share: float = 0.5
    seed: int = 0

    @property
    def penalty(self) -> float:
        """The regularization penalty used when fitting without cross-validation."""
        return self.penalties[0]


def in_training(polarity: str, settings: TrainingSettings) -> Column:
    """Return whether an example's `id` is in the training split for the given polarity."""
    return uniform("id", f"split-{polarity}", settings.seed) < settings.training_share


def with_split(
    examples: DataFrame, polarity: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Add `in_training` and, for training rows, a 1-based `fold`.

    Both are assigned per `id`, so ratings of the same comment never leak across a split.
    Assignments are independent for each polarity.
    """
    fold = floor(uniform("id", f"fold-{polarity}", settings.seed) * settings.folds) + 1
    split = examples.withColumn("in_training", in_training(polarity, settings))
    return split.withColumn("fold", when(col("in_training"), fold.cast("int")))


def train_test_split(
    examples: DataFrame, polarity: str, settings: TrainingSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the training and held-out rows assigned by `with_split`."""
    split = with_split(examples, polarity, settings)
    return split.filter(col("in_training")), split.filter(~col("in_training"))


@dataclass(frozen=True)
class Trial:
    """A single fit on `training`, evaluated on `held_out` and reported with `tags`."""

    tags: tuple
    training: DataFrame
    held_out: DataFrame
    n_features: int
    penalty: float
    counts: tuple[int, int] | None = None


def run_trials(
    trials: Sequence[Trial], tag_schema: str, max_iterations: int
) -> DataFrame:
    """Return each trial's tags, `n_train`, `saw_both_labels`, `n_test` and held-out `auc`.

    The fits run concurrently, then a single query evaluates all their predictions.
    """
    spark = trials[0].training.sparkSession
    scratch_dir = new_scratch_path(spark, "trials")

    def run_trial(trial_id: int) -> tuple:
        trial = trials[trial_id]
        model = fit_classifier(
            trial.training,
            trial.n_features,
            trial.penalty,
            max_iterations,
            counts=trial.counts,
        )
        predictions = model.predict(trial.held_out).select("label", "probability")
        predictions.write.parquet(posixpath.join(scratch_dir, f"trial={trial_id}"))
        return trial_id, *trial.tags, model.n_examples, model.saw_both_labels

    n_workers = (
        _CONCURRENT_SMALL_FITS
        if is_small(trials[-1].training)
        else _CONCURRENT_LARGE_FITS
    )
    trials_df = create_small_dataframe(
        spark,
        map_concurrently(spark, run_trial, range(len(trials)), n_workers),
        f"trial int, {tag_schema}, n_train bigint, saw_both_labels boolean",
    )
    predictions_df = read_parquet(
        spark, scratch_dir, "label int, probability double, trial int"
    )
    return _add_auc(trials_df, predictions_df)


def _add_auc(trials_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    n_test = coalesce(col("n_ones") + col("n_zeros"), lit(0)).alias("n_test")
    results = trials_df.join(area_under_roc(predictions_df, ["trial"]), "trial", "left")
    return results.select(*trials_df.columns[1:], n_test, "auc")


def cross_validate(
    train_df: DataFrame, n_features: int, settings: TrainingSettings
) -> tuple[float, DataFrame]:
    """Return the penalty with the highest mean ROC AUC across folds, and the validation results.

    Ties go to the largest penalty. The results have one row per `penalty` and `fold`, with
    `n_examples`, `auc`, `mean_auc` and `chosen`.
    """
    specs = _validation_fits(settings)
    with Folds(train_df, n_features) as folds:
        return _choose_penalty(folds, specs, folds.fit(specs, settings.max_iterations))


def _validation_fits(settings: TrainingSettings) -> list[FitSpec]:
    fold_ids = range(1, settings.folds + 1)
    return [
        FitSpec(penalty, fold) for penalty in settings.penalties for fold in fold_ids
    ]


def _choose_penalty(
    folds: Folds, specs: Sequence[FitSpec], classifiers: Sequence[Classifier]
) -> tuple[float, DataFrame]:
    tags = [
        (trial_id, spec.penalty, spec.held_out) for trial_id, spec in enumerate(specs)
    ]
    trials_df = create_small_dataframe(
        folds.spark, tags, "trial int, penalty double, fold int"
    )
    scores = _add_auc(trials_df, folds.predict_held_out(specs, classifiers)).select(
        "penalty",
        "fold",
        col("n_test").alias("n_examples"),
        "auc",
        avg("auc").over(Window.partitionBy("penalty")).alias("mean_auc"),
    )
    rows = scores.collect()
    best = max(
        rows,
        key=lambda row: (-1.0 if row.mean_auc is None else row.mean_auc, row.penalty),
    )
    results = create_small_dataframe(folds.spark, rows, scores.schema)
    return best.penalty, results.withColumn("chosen", col("penalty") == best.penalty)


class TrainedClassifier:
    """A directory storing one polarity's `classifier` and its penalty `validation` results."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.spark = spark
        self._classifier_path = posixpath.join(model_dir, "classifier")
        self._validation_path = posixpath.join(model_dir, "validation")

    @classmethod
    def train(
        cls,
        datasets: TrainingSets,
        polarity: str,
        model_dir: str,
        settings: TrainingSettings,
    ) -> "TrainedClassifier":
        """Cross-validate on the training split, refit on the full split, and save the result."""
        trained = cls(datasets.spark, model_dir)
        train_df, _ = train_test_split(datasets.examples(polarity), polarity, settings)
        specs = _validation_fits(settings)
        # With a single candidate penalty, the final fit can share data passes with the fold fits.
        final_specs = (
            [FitSpec(settings.penalty)] if len(settings.penalties) == 1 else []
        )
        with Folds(train_df, datasets.n_terms) as folds:
            classifiers = folds.fit(specs + final_specs, settings.max_iterations)
            best_penalty, validation = _choose_penalty(folds, specs, classifiers)
            if not final_specs:
                classifiers = folds.fit(
                    [FitSpec(best_penalty)], settings.max_iterations
                )
        validation.write.parquet(trained._validation_path)
        classifiers[-1].save(datasets.spark, trained._classifier_path)
        return trained

    def classifier(self) -> Classifier:
        return Classifier.load(self.spark, self._classifier_path)

    def validation(self) -> DataFrame:
        return read_parquet(self.spark, self._validation_path)
