"""Tests for the corpus pipeline, per stage and end to end."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import BENCHMARK, EDGE_CASE_TEXTS, prose, write_corpus
from threadmood.llm.queries import read_table

DROPPED_IDS_BY_STAGE = {
    "language_id": {-5, 0, 1, 2, 4},
    "exact_dedup": {0, 2, 7, 2**62},
    "near_dedup": {0, 1, 2, 7, 8, 2**62},
    "decontamination": {9},
}
# These documents resemble none of the training languages, so their classification is unpredictable.
UNDETERMINED_LANGUAGE_IDS = {5, 10, 13, 14}


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_drops_only_expected_rows_and_preserves_columns(spark, odd_corpus, name):
    docs_df = read_table(spark, odd_corpus)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    rows = filtered_df.collect()
    ignored_ids = UNDETERMINED_LANGUAGE_IDS if name == "language_id" else set()

    assert filtered_df.dtypes == docs_df.dtypes and set(rows) <= set(docs_df.collect())
    assert_same_rows(
        ((row.doc_id, row.text) for row in rows if row.doc_id not in ignored_ids),
        (
            row
            for row in EDGE_CASE_TEXTS.items()
            if row[0] not in DROPPED_IDS_BY_STAGE[name] | ignored_ids
        ),
    )


def test_language_id_without_labels_drops_only_texts_without_letters(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(0, "some words"), (1, "42"), (2, None)])
    filtered_df = corpus_pipeline.language_id(
        spark, read_table(spark, corpus_dir), corpus_dir
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 40 * doc_id) for doc_id in range(1, 30)}
    near_duplicate = clean_texts[29].replace(" ", " extra ", 1)
    assert (
        0
        < (plain.simhash(near_duplicate) ^ plain.simhash(clean_texts[29])).bit_count()
        <= 4
    )
    dirty_texts = [
        "1 2 3",
        clean_texts[3].replace(" ", "\t"),
        near_duplicate,
        f"{prose(0, 99)} {BENCHMARK[0][1]}",
    ]
    rows = [
        (*row, "en") for row in (*clean_texts.items(), *enumerate(dirty_texts, 100))
    ]

    packed_rows = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    assert_same_rows((row[:5] for row in packed_rows), plain.pieces(clean_texts))


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
