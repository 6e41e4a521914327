"""Shared helpers for cleaning input documents and filtering them by operator results.

A document is an integer `doc_id` with a `text`. These rules apply to every operator:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Rows with a null id cannot be referenced in a result and are dropped.
- Rows are deduplicated by id, keeping the row with the smallest non-null text.
- Extra columns are ignored unless an operator asks for them, so they may have any name.
- An empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
)

from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import can_broadcast, repartition_if_small


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, keeping all columns.

    Duplicate ids are identified first. If they are few enough to broadcast, only the rows with
    those ids are shuffled.
    """
    valid_df = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_df.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return repartition_if_small(valid_df)
    ids = materialize(duplicate_ids, "repeated-ids")
    if not can_broadcast(ids):
        return repartition_if_small(_first_row_per_id(valid_df))
    unique_df, duplicates_df = (
        valid_df.join(broadcast(ids), valid_df["doc_id"] == ids["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return repartition_if_small(unique_df.union(_first_row_per_id(duplicates_df)))


def _first_row_per_id(df: DataFrame) -> DataFrame:
    sort_key = struct(col("text").isNull(), "text", to_json(struct("*")))
    return (
        df.groupBy("doc_id")
        .agg(min_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def valid_utf8_text() -> Column:
    """Return the `text` column as non-null, valid UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document with `doc_id`, `text` and any `extra_columns`."""
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text"), *extra_columns
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_df`, with their columns unchanged."""
    # Materialized ids have a known size, so Spark can broadcast a small set and not shuffle text.
    ids = materialize(excluded_df.select("doc_id"), "dropped-ids")
    deduped_df = deduplicate_by_id(docs)
    return deduped_df.join(ids, deduped_df["doc_id"] == ids["doc_id"], "left_anti")
