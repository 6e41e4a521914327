"""Query tests on small forum datasets with hand-computed expected results.

With the tiny model, the log-odds (pos, neg) are (1, -3) for `good`, (-3, 1) for `bad`, (0, 0) for
both words together and (-2, -2) for neither.
"""

import math
from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.forums import (
    SECONDS_PER_DAY,
    INVALID_DAY_EPOCH,
    NEW_YEAR_EPOCH,
    make_comment,
    make_submission,
    write_forum_tables,
)
from threadmood.queries import analysis, inputs, quality, scoring, text

HIGH, LOW, LOWEST = (
    round(1 / (1 + math.exp(-log_odds)), 9) for log_odds in (1, -2, -3)
)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, comments=(), submissions=(make_submission("s1"),), **tables):
        tables_dir = write_forum_tables(
            tmp_path, comments=comments, submissions=submissions, **tables
        )
        return query(spark, tables_dir).collect()

    return run_query


@pytest.fixture
def rated(result):
    """Return a query runner over five labeled examples, with scores tied across classes.

    No example is labeled negative, so the `neg` metrics exercise division by zero.
    """
    comments = [
        make_comment("g"),
        make_comment("b", "bad"),
        make_comment("n", "meh", created_utc=None),
    ]
    labels = [("g", "1"), ("g", "1"), ("g", "0"), ("b", "0"), ("n", "1")]
    return lambda query: result(query, comments, hand_labels=labels)


def make_comments_on_day(day, *bodies, **fields):
    return [
        make_comment(
            "c", body, created_utc=NEW_YEAR_EPOCH + day * SECONDS_PER_DAY, **fields
        )
        for body in bodies
    ]


def test_auc_gives_half_credit_for_ties(rated):
    assert_same_rows(
        rated(quality.saved_model_auc), [("pos", 3, 2, 4 / 6), ("neg", 0, 5, None)]
    )


def test_roc_curve_groups_tied_scores(rated):
    assert_same_rows(
        rated(quality.roc_curve),
        [
            ("pos", 1, HIGH, 2, 1, 2 / 3, 0.5),
            ("pos", 2, LOW, 3, 1, 1.0, 0.5),
            ("pos", 3, LOWEST, 3, 2, 1.0, 1.0),
            ("neg", 1, HIGH, 0, 1, None, 0.2),
            ("neg", 2, LOW, 0, 2, None, 0.4),
            ("neg", 3, LOWEST, 0, 5, None, 1.0),
        ],
    )


def test_cutoff_sweep_breaks_ties_by_lowest_cutoff(rated):
    rows = rated(quality.cutoff_sweep)
    assert len(rows) == 2 * 99
    assert_same_rows(
        (row for row in rows if row.is_best or row.cutoff_pct == 74),
        [
            ("pos", 5, 3, 1, 0, 1, 0.75, 1.0, 6 / 7, True),
            ("pos", 74, 0, 0, 3, 2, None, 0.0, 0.0, False),
            ("neg", 1, 0, 5, 0, 0, 0.0, None, 0.0, True),
            ("neg", 74, 0, 0, 0, 5, None, None, None, False),
        ],
    )


def test_calibration_bins(rated):
    assert_same_rows(
        (row[1:] for row in rated(quality.calibration_bins) if row.polarity == "pos"),
        [
            (14, 3, HIGH, 2 / 3, (2 * (1 - HIGH) ** 2 + HIGH**2) / 3),
            (2, 1, LOW, 1.0, (1 - LOW) ** 2),
            (0, 1, LOWEST, 0.0, LOWEST**2),
        ],
    )


def test_quality_by_month(rated):
    assert_same_rows(
        rated(quality.model_quality_by_month),
        [
            ("pos", "2018-01", 4, 2 / 3, 1.0, 0.75),
            ("pos", None, 1, None, 0.0, None),
            ("neg", "2018-01", 4, 0.0, None, None),
            ("neg", None, 1, None, None, None),
        ],
    )


def test_corrected_rates_are_clamped_between_0_and_1(result):
    comments = [
        make_comment("g"),
        make_comment("b", "bad"),
        make_comment("x", "meh", created_utc=None),
    ]
    labels = [("g", "1")] * 4 + [("b", "1"), ("g", "0")] + [("b", "0")] * 3
    assert_same_rows(
        result(quality.corrected_monthly_rates, comments, hand_labels=labels),
        [
            ("pos", "2018-01", 2, 0.5, 0.8, 0.25, 5 / 11),
            ("pos", None, 1, 0.0, 0.8, 0.25, 0.0),
            ("neg", "2018-01", 2, 0.5, None, 4 / 9, None),
            ("neg", None, 1, 0.0, None, 4 / 9, None),
        ],
    )


def test_chi_squared_is_null_for_term_in_every_example(result):
    labels = [("g", "1")] * 4 + [("g", "0"), ("b", "0"), ("b", "0")]
    comments = [make_comment("g"), make_comment("b", "bad")]
    assert_same_rows(
        result(quality.term_label_association, comments, hand_labels=labels),
        [
            ("good", "pos", 5, 4, 7 * 8**2 / (5 * 2 * 4 * 3), 15.0),
            ("good", "neg", 5, 0, None, 2.5 / 5.5),
            ("", "pos", 7, 4, None, 4.5 / 3.5),
            ("", "neg", 7, 0, None, 0.5 / 7.5),
        ],
    )


def test_input_audit_counts_failures_per_check(result):
    comments = [
        make_comment("a", None, author_flair_text="ohio"),
        make_comment(
            "a",
            created_utc=None,
            link_id=None,
            author_flair_text="Ohio",
            retrieved_on=2,
        ),
        make_comment("b", link_id="t3_gone", retrieved_on=NEW_YEAR_EPOCH),
    ]
    submissions = [
        make_submission("s1"),
        make_submission("s2", None),
        make_submission("s2", None),
    ]
    labels = [("a", "1"), ("a", "+1"), (None, None), (None, "0"), ("A", "-1")]
    rows = result(inputs.input_audit, comments, submissions, hand_labels=labels)
    checks_failing_once = [
        "null_body",
        "null_time",
        "future_time",
        "repeated_id",
        "unknown_flair",
    ]
    single_failures = dict.fromkeys(checks_failing_once, 1)
    failures = {
        ("comments", 3): {**single_failures, "no_submission": 2},
        ("submissions", 3): {"null_title": 2, "repeated_id": 1, "no_comments": 2},
        ("hand_labels", 5): {"no_comment": 3, "repeated_id": 1, "odd_label": 2},
    }
    expected = [
        (table, check, n_rows, n_failed)
        for (table, n_rows), checks in failures.items()
        for check, n_failed in checks.items()
    ]
    assert_same_rows(rows, expected)


def test_majority_label_is_null_on_tie(result):
    labels = [("a", "1"), ("a", "1"), ("a", "-1"), ("b", "1"), ("b", None), ("c", "1")]
    rows = result(inputs.label_agreement, hand_labels=labels + [(None, "1")] * 2)
    assert_same_rows(rows, [("a", 2, 1, 0, "pos", 1 / 3), ("b", 1, 0, 1, None, 0.0)])


def test_scoring_funnel_uses_first_matching_exclusion_reason(result):
    comments = make_comments_on_day(
        0, None, "&gt; good /s", "&gt; bad", "good", "meh /S"
    )
    comments += make_comments_on_day(0, None, link_id=None)
    assert_same_rows(
        result(scoring.scoring_funnel, comments, [make_submission("s1")] * 2),
        [
            ("no_submission", 1, None, None),
            ("null_body", 1, None, None),
            ("sarcasm", 1, 1.0, 0.0),
            ("quote", 1, 0.0, 1.0),
            ("scored", 2, 0.5, 0.0),
        ],
    )


def test_flag_explanations_use_latest_comment_version(result):
    terms = [("d", 2.0, 0.1), *((term, 1.0, 0.0) for term in "cba"), ("old", 9.0, 9.0)]
    comments = [
        make_comment("x", "old"),
        make_comment("x", "c b a d d", retrieved_on=2),
    ]
    assert_same_rows(
        result(scoring.flag_explanations, comments, model_terms=terms),
        [
            ("x", "pos", 1, "d", 2.0),
            ("x", "pos", 2, "a", 1.0),
            ("x", "pos", 3, "b", 1.0),
        ],
    )


def test_vocabulary_coverage(result):
    assert_same_rows(
        result(
            text.vocabulary_coverage,
            make_comments_on_day(0, "good good, meh", "", None),
        ),
        [("2018-01", 1, 3, 2, 2, 1, 2 / 3), ("2018-01", 2, 1, 0, 1, 0, 0.0)],
    )


def test_rolling_weekly_rates_pool_rows_and_keep_empty_windows(result):
    comments = (
        make_comments_on_day(0, "good", "good")
        + make_comments_on_day(1, "bad")
        + make_comments_on_day(9, "meh")
    )
    assert_same_rows(
        result(
            analysis.rolling_weekly_rates,
            [*comments, make_comment("x", created_utc=INVALID_DAY_EPOCH)],
        ),
        [
            (date(2018, 1, 1), 2, 2, 1.0, 0.0),
            *(
                (date(2018, 1, day), int(day == 2), 3, 2 / 3, 1 / 3)
                for day in range(2, 8)
            ),
            (date(2018, 1, 8), 0, 1, 0.0, 1.0),
            (date(2018, 1, 9), 0, 0, None, None),
            (date(2018, 1, 10), 1, 1, 0.0, 0.0),
        ],
    )


def test_sentiment_shift_requires_more_than_three_standard_errors(result):
    comments = make_comments_on_day(0, *["meh"] * 6) + make_comments_on_day(
        28, *["good"] * 3
    )
    rows = result(analysis.sentiment_shift_days, comments)
    assert_same_rows(
        rows,
        [
            *(
                (date(2018, 1, 1), polarity, 6, 0.0, 0, None, None, False)
                for polarity in ("pos", "neg")
            ),
            (date(2018, 1, 29), "pos", 3, 1.0, 6, 0.0, 3.0, False),
            (date(2018, 1, 29), "neg", 3, 0.0, 6, 0.0, None, False),
        ],
    )


def test_stories_are_ranked_by_contribution_in_shift_direction(result):
    comments = make_comments_on_day(
        0, *["good"] * 30, *["meh"] * 10
    ) + make_comments_on_day(1, "good", "good")
    comments += [
        comment
        for story_id in "ba"
        for comment in make_comments_on_day(1, *["meh"] * 9, link_id=f"t3_{story_id}")
    ]
    submissions = [
        make_submission("s1"),
        make_submission("a", None),
        make_submission("b", "B"),
    ]
    assert_same_rows(
        (row[2:] for row in result(analysis.shift_day_stories, comments, submissions)),
        [
            ("a", None, 9, 0, -0.65, -0.3375, 1),
            ("b", "B", 9, 0, -0.65, -0.3375, 2),
            ("s1", "Title", 2, 2, -0.65, 0.025, 3),
        ],
    )


def test_state_month_totals_aggregate_underlying_rows(result):
    ohio_comments = make_comments_on_day(
        0, "good", "good", "good", author_flair_text="Ohio"
    )
    utah_comment = make_comment("u", "meh", author_flair_text="Utah", created_utc=None)
    ohio_metrics = (3, 1.0, 0.0, 0.0, 0.0)
    utah_metrics = (1, 0.0, 0.0, 0.0, 0.0)
    assert_same_rows(
        result(
            analysis.state_month_totals,
            [*ohio_comments, utah_comment, make_comment("x", author_flair_text="ohio")],
        ),
        [
            *((state, "2018-01", *ohio_metrics) for state in ("Ohio", "all")),
            ("Ohio", "all", *ohio_metrics),
            *(
                (*key, *utah_metrics)
                for key in [("Utah", None), ("Utah", "all"), ("all", None)]
            ),
            ("all", "all", 4, 0.75, 0.0, math.sqrt(3) / 8, 0.0),
        ],
    )


def test_state_rates_weight_authors_equally(result):
    posts = [("ann", "good")] * 3 + [
        ("Ann", "bad"),
        ("[deleted]", "bad"),
        (None, "bad"),
    ]
    comments = [
        make_comment("c", body, author=author, author_flair_text="Ohio")
        for author, body in posts
    ]
    rows = result(analysis.state_rates_by_author, comments)
    assert_same_rows(rows, [("Ohio", 4, 2, 0.5, 0.5, 0.75)])


def test_correlations_average_tied_ranks_and_are_null_for_zero_variance(result):
    posts = [("meh", 0), ("meh", 1), ("good", 1), ("good", 6), ("good", None)]
    assert_same_rows(
        result(
            analysis.score_sentiment_correlation,
            [make_comment("c", body, score=score) for body, score in posts],
        ),
        [
            ("comment_score", "pos", 4, 3 / math.sqrt(22), math.sqrt(0.5)),
            ("comment_score", "neg", 4, None, None),
            *(
                ("submission_score", polarity, 5, None, None)
                for polarity in ("pos", "neg")
            ),
        ],
    )


def test_top_stories_break_ties_by_comment_count_then_id(result):
    comment_counts = {"b": 5, "a": 5, "c": 6, "d": 4}
    comments = [
        make_comment(f"{story_id}{i}", link_id=f"t3_{story_id}")
        for story_id in comment_counts
        for i in range(comment_counts[story_id])
    ]
    assert_same_rows(
        result(
            analysis.top_stories_by_month,
            comments * 2,
            [make_submission(story_id) for story_id in comment_counts],
        ),
        [
            (
                "2018-01",
                polarity,
                rank,
                story_id,
                "Title",
                comment_counts[story_id],
                rate,
            )
            for polarity, rate in [("pos", 1.0), ("neg", 0.0)]
            for rank, story_id in enumerate("cab", 1)
        ],
    )


def test_submission_is_counted_under_each_title_version(result):
    submissions = [make_submission("s1", "Bad /s")] * 2 + [
        make_submission("s1", None, retrieved_on=2)
    ]
    assert_same_rows(
        result(
            analysis.title_versus_comments,
            make_comments_on_day(0, "good", "meh"),
            submissions,
        ),
        [(0, 1, 1, 4, 0.5, 0.0), (None, None, 1, 2, 0.5, 0.0)],
    )


def test_term_sentiment_rates_deduplicate_terms_per_row(result):
    rows = result(
        analysis.term_sentiment_rates,
        make_comments_on_day(0, *["tax, tax, good"] * 9, "tax, bad"),
    )
    assert_same_rows(rows, [("tax", 10, 19, 0.9, 0.1)])


def test_trending_terms_use_week_over_week_growth(result):
    comments = (
        make_comments_on_day(6, "good")
        + make_comments_on_day(7, *["good, b, a"] * 5)
        + make_comments_on_day(21, *["late"] * 5)
    )
    ranking = [("a", 0, 6.0), ("b", 0, 6.0), ("good", 1, 3.0)]
    assert_same_rows(
        result(analysis.trending_terms, comments),
        [
            (date(2018, 1, 8), rank, term, 5, previous_count, growth, 1.0, 0.0)
            for rank, (term, previous_count, growth) in enumerate(ranking, 1)
        ],
    )


def test_replies_join_to_latest_parent_version(result):
    parents = [make_comment("p", "meh"), make_comment("p", "good bad", retrieved_on=2)]
    replies = [
        make_comment(str(i), body, parent_id="t1_p")
        for i, body in enumerate(["bad", "bad", "", None])
    ]
    replies.append(make_comment("top-level", parent_id="t3_p"))
    assert_same_rows(
        result(analysis.reply_sentiment_pairs, parents + replies),
        [("both", "neg", 2, 2 / 3), ("both", "neither", 1, 1 / 3)],
    )


def test_wilson_bound_ranks_nine_of_ten_above_one_of_one(result):
    comments = make_comments_on_day(0, "good") + make_comments_on_day(
        0, *["good"] * 9, "meh", link_id="t3_s2"
    )
    rows = result(
        analysis.surest_titles,
        comments,
        [make_submission("s1", "A"), make_submission("s2", "B")],
    )
    assert sorted(
        (*row[1:5], round(row.lower_bound, 3)) for row in rows if row[0] == "pos"
    ) == [
        (1, "B", 10, 0.9, 0.596),
        (2, "A", 1, 1.0, 0.207),
    ]


def test_thread_age_buckets_are_powers_of_two(result):
    ages = [-1, 0, 3_599, 3_600, 4 * 3_600 - 1, 4 * 3_600]
    comments = [make_comment("c", created_utc=NEW_YEAR_EPOCH + age) for age in ages]
    rows = result(
        analysis.rate_by_thread_age,
        comments,
        [make_submission("s1", created_utc=NEW_YEAR_EPOCH)],
    )
    assert_same_rows(
        (row[:2] for row in rows), [(None, 1), (0, 2), (1, 1), (2, 1), (4, 1)]
    )


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_edit_mood_changes_exclude_reverted_edits(result, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    versions = {
        "edited": ["good", "meh", "bad"],
        "reworded": ["good", "so good"],
        "reverted": ["good", "bad", "good"],
        "emptied": ["bad", None],
        "filled": [None, ""],
        "never there": [None, None],
    }
    comments = [
        make_comment(comment_id, body, retrieved_on=i)
        for comment_id in versions
        for i, body in enumerate(versions[comment_id])
    ]
    assert_same_rows(
        result(analysis.edit_mood_changes, comments),
        [("pos", "neg", 1), ("pos", "pos", 1), ("neg", None, 1), (None, "neither", 1)],
    )
