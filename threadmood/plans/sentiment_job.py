"""Sentiment job: ingest the inputs, train two classifiers, score comments and write reports."""

import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.polarity import POLARITIES, Cutoffs
from threadmood.learning.model import (
    MODEL_TABLES,
    BroadcastModel,
    SentimentModel,
    load_model,
)
from threadmood.learning.training import TrainedClassifier, TrainingSettings
from threadmood.learning.training_sets import TrainingSets
from threadmood.learning.vocabulary import MAX_TERMS
from threadmood.operators import intake
from threadmood.operators.comments import sample_by_id
from threadmood.operators.labels import build_labelled_examples
from threadmood.operators.reports import (
    REPORTS,
    Report,
    get_required_groupings,
    get_report_tallies,
)
from threadmood.operators.scoring import SCORED_SCHEMA, score_comments
from threadmood.operators.tallies import tally_groupings
from threadmood.plans.deliveries import write_parsed_lines
from threadmood.plans.stages import Run, VersionedInput, get_current_path, get_stage_log
from threadmood.session import map_concurrently, once, preferring
from threadmood.sources import schemas
from threadmood.sources.files import ARCHIVE_CODEC, read_labels_csv, read_parquet
from threadmood.sources.filesystem import FileSystem
from threadmood.sources.forum import TABLE_SCHEMAS, Forum
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import repartition_if_small
from threadmood.sources.states import us_states

# One open writer per status partition lets tasks skip sorting by status before the write.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class Dumps:
    """Paths (file, directory or glob) to the two JSON Lines dumps and the manual labels CSV.

    Labels are only required for training. `label_columns` gives the header names of the comment ID
    and label columns. If no value contains a line break, disable `multiline_labels` so that a large
    file can be split across tasks.
    """

    comments: str
    submissions: str
    labels: str | None = None
    label_columns: Sequence[str] = ("input_id", "label_text")
    multiline_labels: bool = True


@dataclass(frozen=True)
class JobSettings:
    """Job parameters. Changing one rebuilds only the stages that depend on it.

    `share` is the fraction of comments to score, sampled with `seed`. `states` is the path to a
    Parquet table of `state_name` values that overrides the built-in list. Up to `concurrent_stages`
    independent stages are built concurrently.
    """

    cutoffs: Cutoffs = Cutoffs()
    share: float = 1.0
    seed: int = 0
    with_probabilities: bool = False
    max_terms: int = MAX_TERMS
    training: TrainingSettings = TrainingSettings()
    states: str | None = None
    reports: Sequence[Report] = REPORTS
    concurrent_stages: int = len(REPORTS)


@dataclass(frozen=True)
class StoredModel:
    """A model's persisted artifacts (`parts`), loaded lazily when scoring is required."""

    parts: Sequence[VersionedInput]
    load: Callable[[Cutoffs], SentimentModel]


def run_sentiment_job(
    spark: SparkSession,
    raw_inputs: Dumps,
    folder: str,
    settings: JobSettings = JobSettings(),
) -> Run:
    """Run the full pipeline on raw dumps, writing models, scores and reports under `folder`."""
    with Run(spark, folder) as run:
        SentimentJob(run, settings).from_dumps(raw_inputs)
    return run


def run_with_saved_model(
    spark: SparkSession,
    comments_path: str,
    submissions_path: str,
    model_folder: str,
    folder: str,
    settings: JobSettings = JobSettings(),
) -> Run:
    """Score Parquet tables with the model in `model_folder` and write reports, without training."""
    with Run(spark, folder) as run:
        job = SentimentJob(run, settings)
        tables = run.source("comments", comments_path), run.source(
            "submissions", submissions_path
        )
        job.report(job.score(*tables, job.saved_model(model_folder)))
    return run


def score_dumps(
    spark: SparkSession,
    raw_inputs: Dumps,
    model_folder: str,
    folder: str,
    settings: JobSettings = JobSettings(),
) -> Run:
    """Ingest raw dumps, score them with the model saved in `model_folder` and write reports.

    Labels are ignored and training is skipped.
    """
    with Run(spark, folder) as run:
        job = SentimentJob(run, settings)
        tables = job.ingest(replace(raw_inputs, labels=None))
        job.report(job.score(*tables, job.saved_model(model_folder)))
    return run


def get_ingested_path(stage_path: str, status: str = intake.OK) -> str:
    """Return the Parquet path of a dump's valid records, or its quarantine if `intake.REJECTED`."""
    return posixpath.join(stage_path, f"status={status}")


def read_quarantined_lines(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Read each rejected `line` and its `reason` for `comments` or `submissions`."""
    path = get_ingested_path(
        get_current_path(spark, folder, table_name), intake.REJECTED
    )
    return read_parquet(spark, path, "line string, reason string")


def run_training(
    spark: SparkSession,
    comments_path: str,
    labels_path: str,
    folder: str,
    settings: JobSettings = JobSettings(),
) -> Run:
    """Train and save the vocabulary and both classifiers from Parquet tables, without scoring."""
    with Run(spark, folder) as run:
        tables = run.source("comments", comments_path), run.source(
            "labels", labels_path
        )
        SentimentJob(run, settings).train(*tables)
    return run


def trained_model(
    spark: SparkSession, folder: str, cutoffs: Cutoffs = Cutoffs()
) -> BroadcastModel:
    """Load the latest vocabulary and both classifiers saved under `folder`."""
    vocabulary_path = get_current_path(spark, folder, "vocabulary")
    classifiers = {}
    for polarity in POLARITIES:
        path = get_current_path(spark, folder, f"{polarity}_model")
        vocabulary_version = get_stage_log(spark, folder, f"{polarity}_model").record()[
            "inputs"
        ]["vocabulary"]
        if not vocabulary_path.endswith(vocabulary_version):
            raise ValueError(
                f"{path} belongs to an earlier vocabulary; run the job to its end"
            )
        classifiers[polarity] = TrainedClassifier(spark, path).classifier()
    return BroadcastModel(
        TrainingSets(spark, vocabulary_path).vocabulary, classifiers, cutoffs
    )


class SentimentJob:
    """Pipeline stages. Each reads only persisted upstream output, so a run can resume at any."""

    def __init__(self, run: Run, settings: JobSettings = JobSettings()):
        self.run = run
        self.spark = run.spark
        self.settings = settings

    def from_dumps(self, raw_inputs: Dumps) -> None:
        """Run all stages in order."""
        if raw_inputs.labels is None:
            raise ValueError("training needs hand labels")
        comments, submissions, labels = self.ingest(raw_inputs)
        self.report(self.score(comments, submissions, self.train(comments, labels)))

    def ingest(self, raw_inputs: Dumps) -> list[VersionedInput]:
        """Ingest the inputs to Parquet as the `comments`, `submissions` and optional `labels` stages.

        Malformed dump lines are quarantined with a reason instead of failing the job. See
        `read_quarantined_lines`.
        """

        def ingest_dump(name: str) -> VersionedInput:
            source = self.run.source(name, getattr(raw_inputs, name))

            def write(path: str) -> None:
                lines_df = self.spark.read.text(source.path).toDF("line")
                write_parsed_lines(
                    intake.parse_json_lines(lines_df, TABLE_SCHEMAS[name]), path
                )
                for status in (intake.OK, intake.REJECTED):
                    FileSystem(self.spark, path).make_folder(
                        get_ingested_path(path, status)
                    )

            output = self.run.stage(name, write, [source], {"quarantine": True})
            return replace(output, path=get_ingested_path(output.path))

        def ingest_labels() -> VersionedInput:
            source = self.run.source("labels", raw_inputs.labels)
            options = {
                "columns": raw_inputs.label_columns,
                "multiline": raw_inputs.multiline_labels,
            }

            def write(path: str) -> None:
                read_labels_csv(self.spark, source.path, **options).write.parquet(path)

            return self.run.stage("labels", write, [source], options)

        stages = [partial(ingest_dump, "comments"), partial(ingest_dump, "submissions")]
        with preferring(self.spark, _CONCURRENT_WRITERS_CONF):
            return self._each(
                lambda stage: stage(),
                stages + [ingest_labels] * bool(raw_inputs.labels),
            )

    def train(self, comments: VersionedInput, labels: VersionedInput) -> StoredModel:
        """Build the `vocabulary` (including training sets), `pos_model` and `neg_model` stages."""
        max_terms = self.settings.max_terms
        training_settings = self.settings.training

        def write_training_sets(path: str) -> None:
            labels_df = read_parquet(self.spark, labels.path, schemas.LABELS)
            examples_df = build_labelled_examples(self._comments(comments), labels_df)
            TrainingSets.build(examples_df, path, max_terms)

        parameters = {"max_terms": max_terms}
        vocabulary = self.run.stage(
            "vocabulary", write_training_sets, [comments, labels], parameters
        )
        training_sets = TrainingSets(self.spark, vocabulary.path)

        def train_classifier(polarity: str) -> VersionedInput:
            return self.run.stage(
                f"{polarity}_model",
                lambda path: TrainedClassifier.train(
                    training_sets, polarity, path, training_settings
                ),
                [vocabulary],
                asdict(training_settings),
            )

        artifacts = [vocabulary, *self._each(train_classifier, POLARITIES)]
        return StoredModel(
            artifacts, partial(trained_model, self.spark, self.run.folder)
        )

    def saved_model(self, folder: str) -> StoredModel:
        """Return the model stored in the `model_terms` and `model_intercepts` tables in `folder`."""
        model_store = Forum(self.spark, folder)
        artifacts = [
            self.run.source(name, model_store.path(name)) for name in MODEL_TABLES
        ]
        return StoredModel(artifacts, partial(load_model, model_store))

    def score(
        self, comments: VersionedInput, submissions: VersionedInput, model: StoredModel
    ) -> VersionedInput:
        """Build the `scored` stage from the output of `score_comments`."""
        settings = self.settings

        def write(path: str) -> None:
            score_comments(
                sample_by_id(
                    repartition_if_small(self._comments(comments)),
                    settings.share,
                    settings.seed,
                ),
                read_parquet(self.spark, submissions.path, schemas.SUBMISSIONS),
                model.load(settings.cutoffs),
                settings.with_probabilities,
            ).write.parquet(path, compression=ARCHIVE_CODEC)

        parameters = {
            "cutoffs": asdict(settings.cutoffs),
            "share": settings.share,
            "seed": settings.seed,
            "with_probabilities": settings.with_probabilities,
        }
        return self.run.stage(
            "scored", write, [comments, submissions, *model.parts], parameters
        )

    def report(self, scored: VersionedInput) -> list[VersionedInput]:
        """Build one stage per report, each a directory with one CSV file, from a single scan."""
        states_df = self._states()

        @once
        def get_shared_tallies() -> DataFrame:
            scored_df = read_parquet(self.spark, scored.path, SCORED_SCHEMA)
            groupings = get_required_groupings(self.settings.reports)
            return materialize(tally_groupings(scored_df, groupings), "tallies")

        def build_report(report: Report) -> VersionedInput:
            inputs = [scored]
            if "state" in report.by and self.settings.states:
                inputs.append(self.run.source("states", self.settings.states))
            return self.run.stage(
                report.name,
                lambda path: report.write(
                    get_report_tallies(report, get_shared_tallies(), states_df), path
                ),
                inputs,
                asdict(report),
            )

        return self._each(build_report, self.settings.reports)

    def _each(
        self, build_fn: Callable[..., VersionedInput], items: Iterable
    ) -> list[VersionedInput]:
        return map_concurrently(
            self.spark, build_fn, items, self.settings.concurrent_stages
        )

    def _comments(self, comments: VersionedInput) -> DataFrame:
        return read_parquet(self.spark, comments.path, schemas.COMMENTS)

    def _states(self) -> DataFrame:
        if self.settings.states is None:
            return us_states(self.spark)
        return read_parquet(self.spark, self.settings.states, schemas.STATES)
