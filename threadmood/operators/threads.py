"""Sentiment analysis along reply chains.

Each function expects one row per comment `id` with `parent_id`, `pos` and `neg`. The input is
scanned more than once, so it should be materialized.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from threadmood.functions.polarity import sentiment_category
from threadmood.operators.comments import strip_id_prefix
from threadmood.operators.skew import join_skewed
from threadmood.sources.scratch import materialize

COMMENT_PREFIX = "t1_"
SUBMISSION_PREFIX = "t3_"
_POINTER_COLUMNS = ("id", "ancestor", "steps", "arrived")


def _parent_comment_id() -> Column:
    return when(
        col("parent_id").startswith(COMMENT_PREFIX), strip_id_prefix("parent_id")
    )


def count_reply_mood_pairs(comments: DataFrame) -> DataFrame:
    """Count replies per parent and reply sentiment, with their `share` per parent sentiment."""
    scored = comments.filter(col("pos").isNotNull())
    reply_counts = scored.groupBy(
        _parent_comment_id().alias("id"), sentiment_category().alias("reply_mood")
    ).count()
    pair_counts = (
        reply_counts.join(
            scored.select("id", sentiment_category().alias("parent_mood")), "id"
        )
        .groupBy("parent_mood", "reply_mood")
        .agg(F.sum("count").alias("n_pairs"))
    )
    total_replies = F.sum("n_pairs").over(Window.partitionBy("parent_mood"))
    return pair_counts.withColumn("share", col("n_pairs") / total_replies)


def resolve_thread_positions(comments: DataFrame) -> DataFrame:
    """Return `id`, `root_id`, `depth` and both flags of comments that resolve to a top-level one.

    Uses pointer jumping: each iteration replaces a comment's ancestor pointer with that ancestor's
    own pointer. The jump distance doubles, so chains of depth d take log2(d) iterations. Comments
    with a missing ancestor are dropped when their pointer reaches it, and comments in or below a
    cycle never resolve.
    """
    is_root = coalesce(col("parent_id").startswith(SUBMISSION_PREFIX), lit(False))
    pointers = comments.select(
        "id",
        when(is_root, col("id")).otherwise(_parent_comment_id()).alias("ancestor"),
        (~is_root).cast("long").alias("steps"),
        is_root.alias("arrived"),
        "pos",
        "neg",
    )
    output_cols = [
        "id",
        col("ancestor").alias("root_id"),
        col("steps").cast("int"),
        "pos",
        "neg",
    ]
    targets = pointers.select(*_POINTER_COLUMNS)
    iteration_dfs = [pointers]
    stride = 1
    while True:
        pointers, max_depth = _advance_pointers(
            pointers.filter(~col("arrived")), targets
        )
        iteration_dfs.append(pointers)
        # Depths are contiguous, so if the maximum reachable depth is absent, nothing is deeper.
        if max_depth != 2 * stride - 1:
            break
        # For the same reason, a comment not referenced in this iteration is never referenced again.
        resolved_targets = pointers.filter("arrived").withColumn(
            "steps", col("steps") - stride
        )
        referenced_targets = resolved_targets.select(
            "via", *_POINTER_COLUMNS[1:]
        ).distinct()
        targets = pointers.select(*_POINTER_COLUMNS).union(referenced_targets)
        stride = 2 * stride
    resolved_dfs = (df.filter("arrived").select(*output_cols) for df in iteration_dfs)
    return reduce(DataFrame.union, resolved_dfs).withColumnRenamed("steps", "depth")


def _advance_pointers(
    unresolved: DataFrame, targets: DataFrame
) -> tuple[DataFrame, int | None]:
    """Advance the pointers one jump and return them, materialized, with the max resolved depth."""
    next_pointers = targets.toDF(
        "ancestor", "next_ancestor", "next_steps", "next_arrived"
    )
    advanced = join_skewed(unresolved, next_pointers, "ancestor").select(
        "id",
        col("next_ancestor").alias("ancestor"),
        (col("steps") + col("next_steps")).alias("steps"),
        col("next_arrived").alias("arrived"),
        "pos",
        "neg",
        col("ancestor").alias("via"),
    )
    observation = Observation()
    max_depth = F.max(when(col("arrived"), col("steps"))).alias("deepest")
    return (
        materialize(advanced.observe(observation, max_depth), "reply-pointers"),
        observation.get["deepest"],
    )


def rates_by_depth(comments: DataFrame) -> DataFrame:
    """Compute comment counts and rates per `depth`, which is null for comments with no root."""
    # Avoid a join by computing the null-depth group as all comments minus the resolved ones.
    null_depth = lit(None).cast("int").alias("depth")
    signed_counts = struct("depth", lit(1).alias("n")), struct(
        null_depth, lit(-1).alias("n")
    )
    resolved = resolve_thread_positions(comments).select(
        "pos", "neg", inline(array(*signed_counts))
    )
    n = col("n")
    n_scored = F.sum(when(col("pos").isNotNull(), col("n")))
    return (
        resolved.union(comments.select("pos", "neg", null_depth, lit(1)))
        .groupBy("depth")
        .agg(
            F.sum(n).alias("n_comments"),
            try_divide(F.sum(n * col("pos")), n_scored).alias("positive"),
            try_divide(F.sum(n * col("neg")), n_scored).alias("negative"),
        )
        .filter(col("n_comments") > 0)
    )


def compute_branch_rates(comments: DataFrame) -> DataFrame:
    """Return the flags of each top-level comment with replies, plus its branch's size and rates."""
    is_root = col("depth") == 0
    return (
        resolve_thread_positions(comments)
        .groupBy("root_id")
        .agg(
            F.max(when(is_root, col("pos"))).alias("root_pos"),
            F.max(when(is_root, col("neg"))).alias("root_neg"),
            count_if(~is_root).alias("n_replies"),
            F.max("depth").alias("max_depth"),
            avg(when(~is_root, col("pos"))).alias("positive"),
            avg(when(~is_root, col("neg"))).alias("negative"),
        )
        .filter(col("n_replies") > 0)
    )
