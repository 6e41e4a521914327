"""Language identification using unigram models that marginalise over all segmentations of a text.

All languages share one public subword vocabulary, and each has its own piece probabilities. Rather
than choosing a single tokenisation, the forward algorithm sums over every segmentation, and
training runs expectation-maximisation (EM) over the same sums.

Pieces never cross word boundaries, so a text's likelihood is the product over its words, and each
distinct word is scored once. Words are lower-cased and also split on ASCII digits and punctuation.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import StructType

from threadmood.llm.documents import deduplicate_by_id, valid_utf8_text, select_texts
from threadmood.llm.segmentation import Lattice, piece_trie
from threadmood.llm.tasks import map_batches, map_texts, to_utf8_bytes
from threadmood.llm.vocabularies import WordCache, read_tokenizer_file
from threadmood.llm.words import WordBatch, make_space_table
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import repartition_if_small

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 256
_SMOOTHING_WEIGHT = 0.01
# Low enough that one rare word does not get a short text scored as an unknown language.
_BACKGROUND_PRIOR = 0.001
_WORDS_PER_LATTICE = 4096
_NON_LETTERS_TO_SPACES = make_space_table(string.digits + string.punctuation)
# Scripts written without spaces are split into chunks at UTF-8 character boundaries.
_WORD_CHUNK_BYTES = 64
_WORD_CHUNK_PATTERN = re.compile(rb"\S{1,%d}[\x80-\xbf]*" % _WORD_CHUNK_BYTES)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language classifier. `log_probabilities` has shape (vocabulary pieces, languages)."""

    vocabulary: str
    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words = _words(texts)
        _, _, score_buffer = self._memo.look_up(
            pa.array(words.distinct, pa.binary())
        ).buffers()
        shape = len(words.distinct), len(self.languages) + 1
        scores_by_class = np.ndarray(shape, np.float32, score_buffer).T.copy()
        log_likelihoods = np.array(
            [words.sum_by_text(scores[words.ids]) for scores in scores_by_class]
        )
        log_likelihoods[-1] += np.log(_BACKGROUND_PRIOR)
        posteriors = np.exp(
            log_likelihoods[:-1].max(axis=0) - np.logaddexp.reduce(log_likelihoods)
        )
        predictions = np.array(self.languages, object)[
            log_likelihoods[:-1].argmax(axis=0)
        ]
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letter, predictions, UNDETERMINED), posteriors * has_letter

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_words)

    def _score_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's log-likelihood per language, then under a uniform background model."""
        trie = piece_trie(self.vocabulary)
        class_log_probs = [
            *self.log_probabilities.T,
            np.full(trie.size, -np.log(trie.size)),
        ]
        for start in range(0, len(words), _WORDS_PER_LATTICE):
            lattice = Lattice(trie, words[start : start + _WORDS_PER_LATTICE])
            scores = [
                lattice.log_likelihoods(log_probs[lattice.piece])
                for log_probs in class_log_probs
            ]
            yield from map(
                np.ndarray.tobytes, np.column_stack(scores).astype(np.float32)
            )


def train_language_model(
    docs: DataFrame,
    label: str = "lang",
    iterations: int = 3,
    vocabulary: str = VOCABULARY_FILE,
    tokenizer_dir: str | None = None,
) -> LanguageModel:
    """Fit piece probabilities on every word of the documents whose `label` is not null.

    Model size is the vocabulary size times the number of languages. Raises `ValueError` if there are
    more than `MAX_LANGUAGES` languages. Without any labelled words, the model has no languages.
    """
    labelled_df = select_texts(docs, label).filter(col(label).isNotNull())
    labelled_df = labelled_df.select(
        col(label).cast("string").alias("language"), "text"
    )
    partial_counts_df = map_texts(
        labelled_df, _count_words, "language string, word binary, count long"
    )
    totals_df = partial_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    word_counts_df = materialize(totals_df, "word-counts")
    language_rows = (
        word_counts_df.select("language")
        .distinct()
        .orderBy("language")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")

    rank_file = read_tokenizer_file(vocabulary, tokenizer_dir)
    languages = tuple(row.language for row in language_rows)
    counts = np.ones((piece_trie(rank_file).size, len(languages)))
    model = LanguageModel(rank_file, languages, _smoothed_log_probabilities(counts))
    for _ in range(iterations if languages else 0):
        model = LanguageModel(
            rank_file,
            languages,
            _smoothed_log_probabilities(_expected_counts(word_counts_df, model)),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, `lang_pred`, with its posterior probability, `score`.

    The posterior includes a uniform background model, so text in an unseen script scores near 0.
    Ties go to the first language in code-point order. Null texts and texts without letters get `und`
    with score 0, as do all texts if the model has no languages. See the `documents` module for the
    handling of null and duplicate IDs, extra columns and empty inputs.
    """
    return _classify(select_texts(docs), model, ["doc_id"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep documents predicted as one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Columns are unchanged. If the model has no
    languages, only texts without letters are dropped.
    """
    deduplicated_df = deduplicate_by_id(docs)
    if not model.languages:
        return deduplicated_df.filter(col("text").rlike(r"\p{L}"))
    # Avoid serialising the text twice: the struct keeps the original only if it needed UTF-8 repair.
    invalid_text = when(col("text") != valid_utf8_text(), col("text"))
    packed_df = deduplicated_df.select(
        struct("*").withField("text", invalid_text), valid_utf8_text()
    )
    classified_df = _classify(packed_df.toDF("row", "text"), model, ["row", "text"])
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    restored_row = (
        col("row").withField("text", coalesce("row.text", "text")).alias("row")
    )
    return (
        classified_df.filter(is_target_language & (col("score") >= min_score))
        .select(restored_row)
        .select("row.*")
    )


def _classify(
    df: DataFrame, model: LanguageModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    schema = StructType([df.schema[name] for name in passthrough_cols])
    schema.add("lang_pred", "string").add("score", "double")

    def classify_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        yield *batch.select(passthrough_cols).columns, *broadcast_model.value.classify(
            batch["text"]
        )

    return map_texts(df, classify_batch, schema)


def _words(texts: pa.Array) -> WordBatch:
    normalised_texts = [
        text.translate(_NON_LETTERS_TO_SPACES)
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]
    words = WordBatch(normalised_texts)
    if words.lengths.max(initial=0) <= _WORD_CHUNK_BYTES:
        return words
    return WordBatch(
        b" ".join(_WORD_CHUNK_PATTERN.findall(text)) for text in normalised_texts
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[Sequence]:
    for language in batch["language"].unique():
        words = _words(batch["text"].filter(pc.equal(batch["language"], language)))
        yield pa.repeat(language, len(words.distinct)), words.distinct, np.bincount(
            words.ids
        )


def _expected_counts(word_counts_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations (the E-step)."""
    broadcast_model = word_counts_df.sparkSession.sparkContext.broadcast(model)

    def compute_batch_counts(batch: pa.RecordBatch) -> Iterator[Sequence]:
        current_model = broadcast_model.value
        lattice = Lattice(
            piece_trie(current_model.vocabulary), batch["word"].to_pylist()
        )
        language_ids = pc.index_in(
            batch["language"], pa.array(current_model.languages)
        ).to_numpy()
        flat_indices = (
            lattice.piece * len(current_model.languages) + language_ids[lattice.word]
        )
        posteriors = lattice.edge_posteriors(
            current_model.log_probabilities.ravel()[flat_indices].astype(float)
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        yield unique_indices, np.bincount(
            inverse, posteriors * batch["count"].to_numpy()[lattice.word]
        )

    partial_counts_df = map_batches(
        repartition_if_small(word_counts_df),
        compute_batch_counts,
        "cell long, uses double",
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    probabilities = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING_WEIGHT / len(counts)
    return np.log(probabilities).astype(np.float32)
