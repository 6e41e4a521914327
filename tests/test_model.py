"""Tests for scoring comments with a saved model."""

import math

import pytest

from tests.compare import assert_same_rows
from tests.forums import make_comment, table
from threadmood.functions.polarity import Cutoffs, above_cutoff
from threadmood.learning.model import (
    BroadcastModel,
    JoinedModel,
    load_model,
    model_from_tables,
)
from threadmood.sources.files import create_small_dataframe
from threadmood.sources.forum import Forum

RESULT_COLUMNS = ("id", "known_terms", "p_pos", "p_neg", "pos", "neg")


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def build_model(spark, terms, intercepts=(("m", -1.0, 0.0),), **options):
    tables = table(spark, "model_terms", terms), table(
        spark, "model_intercepts", intercepts
    )
    return model_from_tables(*tables, **options)


@pytest.mark.parametrize("limit, kind", [(100, BroadcastModel), (2, JoinedModel)])
def test_each_known_term_counts_once(spark, limit, kind):
    terms = [("a", 1.0, -1.0), ("a_b", 0.5, -2.0), ("", -2.0, 0.25), ("a b", 9.0, 9.0)]
    model = build_model(spark, terms, max_broadcast_terms=limit)
    bodies = ["A a a", "a b a_b", "x y z", "", None]
    comments = table(
        spark, "comments", [make_comment(str(n), body) for n, body in enumerate(bodies)]
    )

    assert isinstance(model, kind)
    assert_same_rows(
        model.flag(comments).select(*RESULT_COLUMNS).collect(),
        [
            ("0", 1, sigmoid(0.0), sigmoid(-1.0), 1, 1),
            ("1", 2, sigmoid(0.5), sigmoid(-3.0), 1, 0),
            ("2", 0, sigmoid(-1.0), sigmoid(0.0), 1, 1),
            ("3", 1, sigmoid(-3.0), sigmoid(0.25), 0, 1),
            ("4", None, None, None, None, None),
        ],
    )


def test_joined_model_matches_broadcast_model(spark, odd_forum, no_broadcast):
    forum = Forum(spark, odd_forum)
    tables = forum.table("model_terms"), forum.table("model_intercepts")
    joined = model_from_tables(*tables, max_broadcast_terms=0)
    broadcast = load_model(forum)
    flagged_dfs = (
        model.flag(forum.comments).select(*RESULT_COLUMNS)
        for model in (joined, broadcast)
    )
    assert_same_rows(*(df.collect() for df in flagged_dfs))


def test_model_without_terms_predicts_from_intercepts(spark):
    model = build_model(spark, [], cutoffs=Cutoffs(pos=0.25, neg=0.5))
    flagged_df = model.flag(table(spark, "comments", [make_comment("a")])).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(flagged_df.collect(), [("a", 0, sigmoid(-1.0), 0.5, 1, 0)])


def test_model_requires_exactly_one_intercept_row(spark):
    for intercepts in ([], [("a", 0.0, 0.0), ("b", 0.0, 0.0)]):
        with pytest.raises(ValueError, match="exactly one"):
            build_model(spark, [], intercepts)


def test_model_save_load_round_trip(spark, odd_forum, tmp_path):
    forum = Forum(spark, odd_forum)
    load_model(forum).save(spark, str(tmp_path), "tiny")
    for name in ("model_terms", "model_intercepts"):
        saved_df = Forum(spark, str(tmp_path)).table(name)
        assert_same_rows(saved_df.collect(), forum.table(name).collect())


def test_flag_requires_probability_strictly_above_cutoff(spark):
    values = [0.2, math.nextafter(0.2, 1), math.nan, None]
    flags_df = create_small_dataframe(spark, zip(values), "p double").select(
        above_cutoff("p", 0.2)
    )
    assert [flag for (flag,) in flags_df.collect()] == [0, 1, 0, None]
