"""Measure how edits change the sentiment of comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, max_by, min_by, xxhash64

from threadmood.functions.polarity import sentiment_category
from threadmood.learning.model import SentimentModel
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import can_broadcast


def find_edited_ids(comments_df: DataFrame) -> DataFrame:
    """Return ids whose body differs between the first and latest fetch, shuffling only hashes."""
    hashed_df = comments_df.select(
        "id", "retrieved_on", xxhash64("body").alias("digest")
    )
    is_changed = min_by("digest", "retrieved_on") != max_by("digest", "retrieved_on")
    return (
        hashed_df.groupBy("id")
        .agg(is_changed.alias("changed"))
        .filter("changed")
        .select("id")
    )


def count_edit_mood_changes(comments_df: DataFrame, model: SentimentModel) -> DataFrame:
    """Count edited comments by sentiment transition, from `first_mood` to `last_mood`.

    Compares the first and latest fetch. A null body has a null sentiment. Texts are scored before
    any shuffle, and only edited comments are scored if their ids are small enough to broadcast.
    """
    edited_ids_df = materialize(find_edited_ids(comments_df), "edited-ids")
    if can_broadcast(edited_ids_df):
        comments_df = comments_df.join(broadcast(edited_ids_df), "id", "left_semi")
    sentiments_df = (
        model.flag(comments_df)
        .groupBy("id")
        .agg(
            min_by(sentiment_category(), "retrieved_on").alias("first_mood"),
            max_by(sentiment_category(), "retrieved_on").alias("last_mood"),
        )
    )
    by_transition = sentiments_df.join(edited_ids_df, "id", "left_semi").groupBy(
        "first_mood", "last_mood"
    )
    return by_transition.agg(count("*").alias("n_comments"))
