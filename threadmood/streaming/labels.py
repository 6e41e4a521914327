"""Streaming jobs that use incoming hand labels for model monitoring and online learning."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from threadmood.functions.ngrams import term_bag
from threadmood.functions.polarity import unpivot_polarities
from threadmood.learning.evaluation import (
    CONFUSION_MATRIX_COLUMNS,
    fill_missing_polarities,
)
from threadmood.learning.model import SentimentModel
from threadmood.learning.online import OnlineModel, count_examples, log_losses
from threadmood.operators.labels import (
    TARGET_COLUMNS,
    build_labelled_examples,
    with_targets,
)
from threadmood.sources.commits import CommitLog
from threadmood.sources.scratch import materialize
from threadmood.streaming.live import (
    StreamingTable,
    create_foreach_batch_writer,
    build_static_lookup,
    open_keyed_table,
)

_ID_COUNT_COLUMNS = ("n_fetches", "pos", "neg", "n_ratings", "positive", "negative")
_PROGRESS_SCHEMA = (
    "version int, polarity string, n_terms bigint, n_examples bigint, "
    "log_loss_initial double, log_loss_before double, log_loss_after double"
)


def build_confusion_matrix_stream(
    comments_df: DataFrame, labels_df: DataFrame, model: SentimentModel, folder: str
) -> StreamingTable:
    """Maintain `tp`, `fp`, `fn` and `tn` per polarity over all matching (comment, rating) pairs.

    Either side may arrive first, with unbounded delay. Both streams are counted per comment id, and
    pair counts are products of those counts. Each batch adds the difference between the current and
    previous pair counts of its ids.
    """
    fetches_df = comments_df.filter(col("body").isNotNull()).select("id", "body")
    ratings_df = with_targets(labels_df).select(
        col("input_id").alias("id"), lit(1).alias("n_ratings"), *TARGET_COLUMNS.values()
    )
    events_df = fetches_df.unionByName(ratings_df, allowMissingColumns=True).dropna(
        subset="id"
    )
    id_counts_table = open_keyed_table(
        events_df,
        folder,
        "details",
        ["id"],
        _build_counts_schema("id", _ID_COUNT_COLUMNS),
    )
    totals_table = open_keyed_table(
        events_df,
        folder,
        "table",
        [],
        _build_counts_schema("polarity", CONFUSION_MATRIX_COLUMNS),
    )

    def update_counts(batch_df: DataFrame, tag: str) -> None:
        flagged_df = model.flag(batch_df).withColumn(
            "n_fetches", isnotnull("body").cast("int")
        )
        count_exprs = (
            count_if(col(name) == 1).alias(name) for name in _ID_COUNT_COLUMNS
        )
        batch_counts_df = materialize(
            flagged_df.groupBy("id").agg(*count_exprs), "arrived-counts"
        )
        id_counts_table.add(batch_counts_df, tag)
        current_df = id_counts_table.changes(tag).filter(
            (col("n_fetches") > 0) & (col("n_ratings") > 0)
        )
        deltas_df = _compute_confusion_counts(current_df, 1).union(
            _compute_confusion_counts(_subtract_counts(current_df, batch_counts_df), -1)
        )
        sum_exprs = (F.sum(name).alias(name) for name in CONFUSION_MATRIX_COLUMNS)
        totals_table.replace(
            deltas_df.unionByName(totals_table.read())
            .groupBy("polarity")
            .agg(*sum_exprs),
            tag,
        )

    writer = create_foreach_batch_writer(events_df, folder, update_counts)
    return StreamingTable(
        writer,
        lambda: fill_missing_polarities(totals_table.read(), CONFUSION_MATRIX_COLUMNS),
    )


def _build_counts_schema(key_column: str, count_columns: tuple[str, ...]) -> str:
    return ", ".join(
        [f"{key_column} string", *(f"{name} bigint" for name in count_columns)]
    )


def _subtract_counts(current_df: DataFrame, batch_counts_df: DataFrame) -> DataFrame:
    """Derive each id's previous counts by subtracting the batch counts, avoiding a second lookup."""
    joined_df = current_df.join(batch_counts_df.hint("merge"), "id")
    return joined_df.select(
        *(
            (current_df[name] - batch_counts_df[name]).alias(name)
            for name in _ID_COUNT_COLUMNS
        )
    )


def _compute_confusion_counts(id_counts_df: DataFrame, sign: int) -> DataFrame:
    unpivoted_df = id_counts_df.select(
        "*", unpivot_polarities(flagged=("pos", "neg"), ones=("positive", "negative"))
    )
    predicted_true = col("flagged")
    actual_true = col("ones")
    predicted_false = col("n_fetches") - predicted_true
    actual_false = col("n_ratings") - actual_true
    return unpivoted_df.select(
        "polarity",
        (sign * predicted_true * actual_true).alias("tp"),
        (sign * predicted_true * actual_false).alias("fp"),
        (sign * predicted_false * actual_true).alias("fn"),
        (sign * predicted_false * actual_false).alias("tn"),
    )


def list_model_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the model paths saved by `build_model_update_stream`, oldest first, for `load_model`."""
    return CommitLog(spark, posixpath.join(folder, "versions")).data_paths()


def build_model_update_stream(
    labels_df: DataFrame,
    comments_df: DataFrame,
    initial_model: SentimentModel,
    folder: str,
) -> StreamingTable:
    """Update both classifiers on each batch of labels, saving every model version.

    The output has one row per `version` and `polarity`, with the log loss on that version's batch
    for the initial, previous and updated models. The first two were not trained on the batch, so
    their difference is an out-of-sample measure of the improvement from online learning.
    """
    spark = labels_df.sparkSession
    version_log = CommitLog(spark, posixpath.join(folder, "versions"))
    term_counts_table = open_keyed_table(
        labels_df, folder, "term-counts", ["term"], "term string, n_examples bigint"
    )
    lookup_comments = build_static_lookup(comments_df.select("id", "body"), "id")

    def update_model(batch_df: DataFrame, tag: str) -> None:
        if tag in version_log.tags:
            return
        if version_log.tags:
            previous_model = OnlineModel.load(
                spark, version_log.path(version_log.record()["data"])
            )
        else:
            previous_model = OnlineModel.starting_from(spark, initial_model)
        examples_df = build_labelled_examples(
            lookup_comments(batch_df.withColumnRenamed("input_id", "id")), batch_df
        )
        ngrams_df = examples_df.select(
            *TARGET_COLUMNS.values(), term_bag("body").alias("ngrams")
        )
        ngrams_df = materialize(ngrams_df, "bags")
        term_counts_table.add(count_examples(ngrams_df), tag)

        version = len(version_log.tags) + 1
        data_dir = version_log.new_data_name()
        previous_model.learn(ngrams_df, term_counts_table.changes(tag)).save(
            version_log.path(data_dir), f"version {version}"
        )
        updated_model = OnlineModel.load(spark, version_log.path(data_dir))
        models = {
            "log_loss_initial": initial_model,
            "log_loss_before": previous_model.for_scoring(),
            "log_loss_after": updated_model.for_scoring(),
        }
        log_losses(ngrams_df, models).withColumns(
            {
                "version": lit(version),
                "n_terms": lit(updated_model.terms.count()).cast("long"),
            }
        ).write.parquet(posixpath.join(version_log.path(data_dir), "progress"))
        version_log.commit(tag, {"data": data_dir})

    def read_progress() -> DataFrame:
        paths = [
            posixpath.join(path, "progress")
            for path in list_model_versions(spark, folder)
        ]
        return spark.read.schema(_PROGRESS_SCHEMA).parquet(*paths)

    return StreamingTable(
        create_foreach_batch_writer(labels_df, folder, update_model), read_progress
    )
