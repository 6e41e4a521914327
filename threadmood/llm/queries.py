"""Queries with the signature `(spark, folder)` that run the operators with default settings.

The folder contains `documents.parquet` and, for queries that need them, `labels.parquet` and
`benchmark.parquet`. Large outputs such as texts and token ids are reported as hashes.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from threadmood.llm.credentials import HIGH_CONFIDENCE_KINDS, find_credentials
from threadmood.llm.decontamination import find_contamination
from threadmood.llm.exact_dedup import find_exact_duplicates
from threadmood.llm.language import identify_languages, train_language_model
from threadmood.llm.licenses import find_licenses
from threadmood.llm.mentions import SEED_KINDS
from threadmood.llm.packing import pack_pieces
from threadmood.llm.pii import find_personal_data
from threadmood.llm.quality import score_quality, train_quality_model
from threadmood.llm.simhash import find_near_duplicates
from threadmood.llm.substring_dedup import remove_repeated_spans
from threadmood.llm.tokens import tokenize_into_pieces
from threadmood.sources.files import read_parquet

QUALITY_CUTOFF = 0.3


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the file or directory `<name>.parquet` from `folder`."""
    return read_parquet(spark, posixpath.join(folder, f"{name}.parquet"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence assignment, with a checksum in place of its token ids."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return build_packing_manifest(read_table(spark, folder))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = find_near_duplicates(read_table(spark, folder))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, their category and the matching sentences."""
    return find_licenses(read_table(spark, folder)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "category",
        size("matches").cast("long").alias("n_matches"),
        array_join(flatten("matches.sentences"), ",").alias("sentences"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans. Kinds inferred from context are prefixed with `likely_`."""
    docs = read_table(spark, folder)
    kind = concat(when(col("by_rule"), "").otherwise("likely_"), "kind")
    return _build_span_report(
        docs, find_personal_data(docs).withColumn("kind", kind), SEED_KINDS
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fold (1 of 4) from training."""
    docs = read_table(spark, folder)
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words and hash each remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, folder))
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding the `held_out` fold (1 of 5) from training."""
    docs = read_table(spark, folder)
    held_out = _assign_fold(5) == 0
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each document and benchmark item that it contains."""
    return find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets and the other parts of the credentials they belong to."""
    docs = read_table(spark, folder)
    return _build_span_report(docs, find_credentials(docs), HIGH_CONFIDENCE_KINDS)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, folder))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _build_span_report(
    docs: DataFrame, spans: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return per-document counts and a hash of the rule-based spans, plus a list of all spans."""
    rank = coalesce(
        *(when(col("kind") == kind, i) for i, kind in enumerate(kinds)), lit(len(kinds))
    )
    span = struct("start", rank.alias("rank"), "kind", "end", "by_rule")
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("found")
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    all_spans = coalesce("found", array())
    rule_spans = F.filter(all_spans, lambda s: s["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda s: s["kind"] == kind)).cast("long")

    def format_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(entries, ",")

    return doc_ids.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )
