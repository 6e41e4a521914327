"""Detect PII with rules, then bootstrap more matches from the contexts of the rule matches.

Rules match well-formed email addresses, IP addresses, card numbers and phone numbers. These seeds
induce lexical patterns such as `call me on _`. Patterns and identifiers form a corpus-wide
bipartite graph that is scored iteratively: a pattern's confidence comes from the identifiers it
co-occurs with, and a reliable pattern propagates its confidence to its other identifiers, such as a
phone number without a country code. Those then support further patterns in the next iteration.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, md5, struct, unhex

from threadmood.llm.documents import select_texts
from threadmood.llm.mentions import (
    PREFILTER_PATTERN,
    extract_context_patterns,
    find_mentions,
)
from threadmood.llm.tasks import map_texts
from threadmood.operators.skew import join_skewed
from threadmood.sources.scratch import materialize

MIN_CONFIDENCE = 0.7
MIN_SUPPORT = 5
ITERATIONS = 3
_MENTIONS_SCHEMA = "doc_id long, start long, end long, kind string, value string, patterns array<string>"


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return one row per PII span: `doc_id`, `kind`, `start`, `end`, `by_rule` and `confidence`.

    Offsets are in code points, with `end` exclusive. Rule matches have confidence 1 and are always
    reported. A pattern is reliable for a kind if it co-occurs with at least `min_support` distinct
    identifiers of that kind, and they account for at least `min_confidence` of all its identifiers,
    weighted by their own confidence. Duplicate texts therefore add no evidence. Ties between kinds
    go to the last in alphabetical order. `iterations` caps the number of hops from the seeds to
    limit semantic drift.

    Null and empty texts produce no spans. See the `documents` module for how null and duplicate
    ids, extra columns and empty input are handled.
    """
    raw_mentions = map_texts(
        select_texts(docs).filter(col("text").rlike(PREFILTER_PATTERN)),
        _extract_mentions,
        _MENTIONS_SCHEMA,
    )
    # Hash the identifiers so that the scratch tables do not contain them in plain text.
    mentions = materialize(
        raw_mentions.withColumn("value", unhex(md5("value"))), "mentions"
    )
    is_rule_match = col("kind").isNotNull()
    graph = mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    graph = materialize(graph, "pattern-graph")
    seeds = mentions.filter(is_rule_match).withColumn("confidence", lit(1.0))

    known_identifiers = materialize(
        _most_confident_per_key(seeds, "value"), "identifiers"
    )
    for _ in range(iterations):
        patterns = _find_reliable_patterns(
            graph, known_identifiers, min_confidence, min_support
        )
        candidates = join_skewed(graph, materialize(patterns, "patterns"), "pattern")
        unseen = _most_confident_per_key(candidates, "value").join(
            known_identifiers, "value", "left_anti"
        )
        new_identifiers = materialize(unseen, "identifiers")
        if new_identifiers.count() == 0:
            break
        known_identifiers = known_identifiers.unionByName(new_identifiers)

    context_matches = join_skewed(
        mentions.filter(~is_rule_match).drop("kind"), known_identifiers, "value"
    )
    spans = seeds.withColumn("by_rule", lit(True)).unionByName(
        context_matches.withColumn("by_rule", lit(False))
    )
    return spans.select("doc_id", "kind", "start", "end", "by_rule", "confidence")


def _extract_mentions(batch: pa.RecordBatch) -> Iterator[Sequence]:
    rows = [
        (
            doc_id,
            *mention,
            text[mention.start : mention.end].lower(),
            extract_context_patterns(text, mention),
        )
        for doc_id, text in zip(*batch.to_pydict().values())
        for mention in find_mentions(text)
    ]
    if rows:
        yield tuple(zip(*rows))


def _most_confident_per_key(df: DataFrame, key: str) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return df.groupBy(key).agg(best).select(key, "best.*")


def _find_reliable_patterns(
    graph: DataFrame,
    known_identifiers: DataFrame,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Return each reliable `pattern` with the `kind` it predicts and its `confidence`."""
    stats_by_kind = (
        join_skewed(graph, known_identifiers, "value", "left").groupBy(
            "pattern", "kind"
        )
        # Decimal sums are order-independent, so the result does not depend on partitioning.
        .agg(
            count("*").alias("n"),
            F.sum(col("confidence").cast("decimal(7,6)")).alias("sure"),
        )
    )
    # Smooth with one negative pseudo-count so that a rare pattern cannot get a perfect score.
    smoothed_total = F.sum("n").over(Window.partitionBy("pattern")) + 1
    scored = stats_by_kind.withColumn(
        "confidence", col("sure").cast("double") / smoothed_total
    )
    reliable = scored.filter(
        (col("n") >= min_support) & (col("confidence") >= min_confidence)
    )
    return reliable.select("pattern", "kind", "confidence")
