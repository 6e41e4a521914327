"""Check that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, floor, sqrt, when

from tests.compare import connect
from threadmood.operators import corpus
from threadmood.operators.votes import PERCENTILES
from threadmood.queries import analysis, text
from threadmood.queries.streams_sql import SCORED_ROWS
from threadmood.queries.text_sql import TERM_OCCURRENCES


def test_distinct_terms_are_within_five_percent(spark, sample_forum):
    exact = connect(sample_forum).sql(f"""
        SELECT if(grouping(month) = 1, 'all', month), gram_size, count(*), count(DISTINCT term)
        FROM ({TERM_OCCURRENCES}) GROUP BY gram_size, ROLLUP (month)
        """)
    exact = {tuple(key): distinct for *key, distinct in exact.fetchall()}
    rows = text.approx_distinct_terms(spark, sample_forum).collect()
    estimates = {row[:3]: row.distinct_terms for row in rows}

    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[key] - n) <= max(3, 0.05 * n) for key, n in exact.items())


def assert_frequent_terms_bounded(rows, exact, inverse_support):
    total = sum(exact.values())
    assert {row.total for row in rows} == {total}
    assert {term for term, n in exact.items() if n * inverse_support >= total} <= {
        row.term for row in rows
    }
    for row in rows:
        assert exact[row.term] >= total / (2 * inverse_support)
        assert 0 <= row.occurrences - exact[row.term] <= total / (2 * inverse_support)


def test_frequent_terms_are_within_error_bounds(spark, sample_forum):
    estimates = text.approx_frequent_terms(spark, sample_forum).collect()
    sql = f"SELECT gram_size, term, count(*) FROM ({TERM_OCCURRENCES}) GROUP BY ALL"
    counts = connect(sample_forum).sql(sql).fetchall()
    for size in (1, 2, 3):
        exact = {term: n for gram_size, term, n in counts if gram_size == size}
        assert_frequent_terms_bounded(
            [r for r in estimates if r.gram_size == size], exact, 5_000
        )


def test_frequent_terms_stay_bounded_when_rare_terms_overflow_sketch(spark):
    row_id = col("id")
    word = when(row_id % 2 == 0, floor(sqrt(row_id % 2_000))).otherwise(row_id + 100)
    comments = spark.range(60_000, numPartitions=6).select(
        word.cast("string").alias("body")
    )
    exact = dict(comments.groupBy("body").count().collect())
    assert_frequent_terms_bounded(
        corpus.approx_frequent_terms(comments, 100).collect(), exact, 100
    )


def test_score_percentiles_are_within_rank_error(spark, sample_forum):
    sql = f"""
        SELECT pos, neg, list(comment_score ORDER BY comment_score)
        FROM ({SCORED_ROWS}) WHERE comment_score IS NOT NULL GROUP BY ALL"""
    exact = {
        (pos, neg): scores
        for pos, neg, scores in connect(sample_forum).sql(sql).fetchall()
    }
    rows = analysis.approx_score_quantiles(spark, sample_forum).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (*k, p) for k in exact for p in PERCENTILES
    )
    for pos, neg, pct, n_comments, score in rows:
        scores = exact[pos, neg]
        min_rank = bisect_left(scores, score) + 1
        max_rank = bisect_right(scores, score)
        tolerance = 0.001 * len(scores) + 1
        assert n_comments == len(scores) and min_rank <= max_rank
        assert min_rank - tolerance <= len(scores) * pct / 100 <= max_rank + tolerance
