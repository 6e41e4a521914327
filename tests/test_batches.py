"""Tests comparing batch scoring with row-by-row scoring."""

import random

import pytest

from tests.forums import make_comment, make_submission, table
from tests.test_model import build_model
from tests.test_query_plans import get_executed_plan
from tests.test_text import TERM_BAG_CASES, FRAGMENTS, PARSE_CASES
from threadmood.learning.vocabulary import batched_term_bag
from threadmood.operators.scoring import score_comments

TERMS = [
    ("", 0.3, -0.1),
    ("a", 1.1, -0.7),
    ("go_go", 0.2, 0.9),
    ("go_go_go", -2.0, 0.1),
]
TERMS += [("'ol", 0.4, 0.6), ("aéb", 0.7, 0.2), ("_", -0.6, 0.5), ("7", 0.1, 0.3)]


@pytest.mark.parametrize(
    "terms, rows_per_batch", [(TERMS, 1), (TERMS, 1_000), ([], 1_000)]
)
def test_batched_terms_and_flags_match_row_by_row(
    spark, configure, monkeypatch, terms, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    monkeypatch.setattr("threadmood.learning.batches._SLICE_BYTES", 500)
    rng = random.Random(2)
    # Synthetic garbled texts for fuzz testing.
    random_texts = ("".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(300))
    bodies = [*PARSE_CASES, *TERM_BAG_CASES, *random_texts, "go " * 5_000]
    comments_df = table(
        spark, "comments", [make_comment(str(n), body) for n, body in enumerate(bodies)]
    )
    model = build_model(spark, terms)

    batched_df = model.flag_in_batches(comments_df)
    rowwise_df = model.flag(comments_df)
    bags_df = rowwise_df.select("ngrams", batched_term_bag("body"))
    assert batched_df.dtypes == rowwise_df.dtypes
    assert batched_df.sort("id").collect() == rowwise_df.sort("id").collect()
    assert all(
        rowwise_bag == batched_bag for rowwise_bag, batched_bag in bags_df.collect()
    )


def test_score_comments_scores_each_text_once_with_arrow_udf(spark):
    comments_df = table(spark, "comments", [make_comment("c")]).repartition(2)
    submissions_df = table(spark, "submissions", [make_submission("s1")])
    plan = get_executed_plan(
        score_comments(comments_df, submissions_df, build_model(spark, TERMS))
    )
    assert plan.count("ArrowEvalPython") == 1 and "lambdafunction" not in plan
