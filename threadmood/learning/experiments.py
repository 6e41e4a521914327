"""Model experiments: learning curves, feature and model comparison, and out-of-time validation."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, flatten, lit, log1p, signum, when

from threadmood.functions.draws import uniform
from threadmood.functions.ngrams import NGRAM_NAMES, ngram_lists, term_bag
from threadmood.functions.polarity import POLARITIES, unpivot_polarities
from threadmood.functions.text import tokenize
from threadmood.learning.classifier import Classifier, fit_classifier
from threadmood.learning.evaluation import score_examples, classification_metrics_by
from threadmood.learning.model import BroadcastModel, SentimentModel
from threadmood.learning.training import (
    TrainingSettings,
    Trial,
    train_test_split,
    in_training,
    run_trials,
)
from threadmood.learning.training_sets import TrainingSets
from threadmood.learning.vocabulary import Vocabulary, strip_vector_metadata, rank_terms
from threadmood.operators.comments import (
    get_latest_records,
    strip_id_prefix,
    prepare_submissions,
)
from threadmood.operators.labels import TARGET_COLUMNS
from threadmood.operators.ranking import lower_median
from threadmood.operators.skew import join_skewed
from threadmood.session import map_concurrently
from threadmood.sources.scratch import materialize

_VOTE_COLUMNS = {"comment_votes": "score", "submission_votes": "submission_score"}


def learning_curve(
    training_sets: TrainingSets,
    percentages: Sequence[int] = (10, 25, 50, 100),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Return the test `auc` after fitting on nested samples of each polarity's training split."""
    trials = []
    for polarity in POLARITIES:
        train_df, test_df = train_test_split(
            training_sets.examples(polarity), polarity, settings
        )
        random_pct = 100 * uniform("id", f"curve-{polarity}", settings.seed)
        for pct in percentages:
            sample_df = train_df.filter(random_pct < pct)
            trials.append(
                Trial(
                    (polarity, pct),
                    sample_df,
                    test_df,
                    training_sets.n_terms,
                    settings.penalty,
                )
            )
    return run_trials(
        trials, "polarity string, train_pct int", settings.max_iterations
    ).select(
        "polarity",
        "train_pct",
        lit(training_sets.examples("pos").count()).cast("long").alias("n_examples"),
        "n_train",
        "n_test",
        when(col("saw_both_labels"), col("auc")).alias("auc"),
    )


@dataclass(frozen=True)
class _FeatureSet:
    vectors: DataFrame
    n_terms: int
    n_features: int


def compare_feature_sets(
    examples: DataFrame,
    submissions: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Return the test `auc` for n-grams of up to 1, 2 and 3 words, and with vote scores added.

    All feature sets use the same train/test split. Each has its own vocabulary of `n_terms` terms,
    excluding the empty term.
    """
    keyed_df = examples.withColumn("submission_id", strip_id_prefix("link_id"))
    submissions_df = prepare_submissions(get_latest_records(submissions)).drop("title")
    ngrams_df = join_skewed(keyed_df, submissions_df, "submission_id", "left").select(
        "id",
        *TARGET_COLUMNS.values(),
        *(
            _signed_log(score_col).alias(name)
            for name, score_col in _VOTE_COLUMNS.items()
        ),
        ngram_lists(tokenize("body")).alias("lists"),
    )
    ngrams_df = materialize(ngrams_df, "term-lists")
    ngram_features = map_concurrently(
        ngrams_df.sparkSession,
        lambda n: _build_ngram_features(ngrams_df, n),
        NGRAM_NAMES,
    )
    feature_sets = dict(
        zip(NGRAM_NAMES.values(), ngram_features),
        with_scores=_add_vote_features(ngram_features[-1]),
    )

    trials = []
    for name, features in feature_sets.items():
        for polarity, target in TARGET_COLUMNS.items():
            splits = train_test_split(
                features.vectors.withColumnRenamed(target, "label"), polarity, settings
            )
            tags = polarity, name, features.n_terms
            trials.append(Trial(tags, *splits, features.n_features, settings.penalty))
    schema = "polarity string, feature_set string, n_terms int"
    return run_trials(trials, schema, settings.max_iterations).drop(
        "n_train", "saw_both_labels"
    )


def _signed_log(score_col: str) -> Column:
    """Apply a signed log1p, as vote scores are heavy-tailed and may be negative. Nulls become 0."""
    votes = coalesce(col(score_col).cast("double"), lit(0.0))
    return signum(votes) * log1p(F.abs(votes))


def _build_ngram_features(ngrams_df: DataFrame, max_n: int) -> _FeatureSet:
    bags = ngrams_df.withColumn("ngrams", flatten(F.slice("lists", 1, max_n)))
    vocabulary = Vocabulary.from_table(rank_terms(bags))
    vectors = materialize(vocabulary.vectorize(bags).drop("lists", "ngrams"), "vectors")
    return _FeatureSet(vectors, len(vocabulary), len(vocabulary))


def _add_vote_features(feature_set: _FeatureSet) -> _FeatureSet:
    input_cols = (
        ["features", *_VOTE_COLUMNS] if feature_set.n_features else [*_VOTE_COLUMNS]
    )
    assembled = VectorAssembler(inputCols=input_cols, outputCol="_all").transform(
        feature_set.vectors
    )
    n_features = feature_set.n_features + len(_VOTE_COLUMNS)
    vectors = assembled.select(
        "id", *TARGET_COLUMNS.values(), strip_vector_metadata("_all", n_features)
    )
    return _FeatureSet(materialize(vectors, "vectors"), feature_set.n_terms, n_features)


def forward_validation(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit the vocabulary and classifiers on the earlier half of the examples and score the rest."""
    dated_df = examples.filter(col("created_utc").isNotNull()).withColumn(
        "ngrams", term_bag("body")
    )
    bags = materialize(
        dated_df.select("id", "created_utc", *TARGET_COLUMNS.values(), "ngrams"), "bags"
    )
    is_earlier = col("created_utc") <= lit(lower_median(bags, "created_utc"))
    vocabulary = Vocabulary.from_table(rank_terms(bags.filter(is_earlier)))
    train_df = materialize(
        vocabulary.vectorize(bags.filter(is_earlier)).drop("ngrams"), "vectors"
    )

    def fit(polarity: str) -> Classifier:
        labelled_df = train_df.withColumnRenamed(TARGET_COLUMNS[polarity], "label")
        return fit_classifier(
            labelled_df, len(vocabulary), settings.penalty, settings.max_iterations
        )

    classifiers = map_concurrently(examples.sparkSession, fit, POLARITIES)
    model = BroadcastModel(vocabulary, dict(zip(POLARITIES, classifiers)))
    unpivoted = unpivot_polarities(
        label=("positive", "negative"), probability=("p_pos", "p_neg")
    )
    predictions = model.probabilities(bags.filter(~is_earlier)).select(
        "id", "created_utc", unpivoted
    )
    return predictions.select("id", "polarity", "created_utc", "label", "probability")


def compare_models(
    examples: DataFrame,
    models: Mapping[str, SentimentModel],
    settings: TrainingSettings,
) -> DataFrame:
    """Return classification metrics per polarity and `model` on the test split of `settings`."""
    columns = ["id", "body", "created_utc", *TARGET_COLUMNS.values()]
    materialized_df = materialize(examples.select(*columns), "examples")
    scored_dfs = (
        score_examples(materialized_df, model).withColumn("model", lit(name))
        for name, model in models.items()
    )
    predictions = reduce(DataFrame.union, scored_dfs)
    train_filters = (
        (col("polarity") == p) & in_training(p, settings) for p in POLARITIES
    )
    return classification_metrics_by(
        predictions.filter(~reduce(operator.or_, train_filters)), "model"
    )
