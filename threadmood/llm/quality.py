"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line is classified from its own features and its neighbours', and adjacent labels tend to
agree. A document's score is the expected fraction of its characters that are in good lines.

Lines inherit the label of their document. Training chains span document boundaries, because
single-label chains would teach the model that labels never change.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, xxhash64

from threadmood.llm.arrays import segment_ids
from threadmood.llm.crf import LinearChainCRF, fit_crf
from threadmood.llm.documents import select_texts
from threadmood.llm.line_features import FEATURE_COUNT, LineBatch
from threadmood.llm.tasks import map_texts, to_utf8_bytes

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_LINES = 50_000
_LINES_PER_RUN = 4
# Include short chains, or the model would misclassify texts with few transitions.
_CHAIN_LENGTHS = (1, 1, 2, 3, 5, 8, 13)


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF over features standardised with `mean` and `scale`."""

    mean: np.ndarray
    scale: np.ndarray
    chain: LinearChainCRF

    def good_probabilities(self, lines: LineBatch) -> np.ndarray:
        features = _standardise(lines.features(), self.mean, self.scale)
        return self.chain.marginals(features, lines.per_text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the model to the documents that `labels` marks as good (1) or bad (0).

    Training uses a deterministic sample of at most `max_lines` lines, drawn in short runs from at
    most `max_documents` documents. Null and other label values are ignored, and conflicting labels
    resolve to the minimum. With no labelled lines, the model predicts 0.5 for every line.
    """
    doc_labels = labels.filter(col(label_col).isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.min(label_col).cast("long").alias("label"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    examples = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    lines = map_texts(
        examples, _describe, "doc_id long, line long, label long, features binary"
    )
    sample_key = xxhash64("doc_id", floor(col("line") / _LINES_PER_RUN))
    sample = lines.orderBy(sample_key, "doc_id", "line").limit(max_lines).toArrow()

    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    features = features.reshape(-1, FEATURE_COUNT).astype(float)
    mean = np.zeros(FEATURE_COUNT)
    scale = np.ones(FEATURE_COUNT)
    if len(features):
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
    chain_ends = np.cumsum(np.resize(_CHAIN_LENGTHS, len(features))).clip(
        max=len(features)
    )
    chain_lengths = np.diff(chain_ends, prepend=0)
    inputs = _standardise(features, mean, scale)
    targets = sample["label"].to_numpy()
    return QualityModel(mean, scale, fit_crf(inputs, targets, chain_lengths, penalty))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's `score`, the length-weighted mean probability that a line is good.

    Null, empty and blank texts have no good lines and score 0. Identical texts get identical
    scores. See the `documents` module for how null and duplicate ids, extra columns and empty input
    are handled.
    """

    def score_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        lines = LineBatch(to_utf8_bytes(batch["text"]))
        doc_indices = segment_ids(lines.per_text)
        weighted_lengths = lines.lengths * model.good_probabilities(lines)
        total_lengths = np.maximum(
            np.bincount(doc_indices, lines.lengths, batch.num_rows), 1
        )
        yield batch["doc_id"], np.bincount(
            doc_indices, weighted_lengths, batch.num_rows
        ) / total_lengths

    return map_texts(select_texts(docs), score_batch, "doc_id long, score double")


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, the zero-based `line`, `length` and `p_good` for each non-blank line."""

    def label_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        lines = LineBatch(to_utf8_bytes(batch["text"]))
        doc_ids = batch["doc_id"].take(segment_ids(lines.per_text))
        yield doc_ids, lines.numbers, lines.lengths, model.good_probabilities(lines)

    return map_texts(
        select_texts(docs),
        label_batch,
        "doc_id long, line long, length long, p_good double",
    )


def _describe(batch: pa.RecordBatch) -> Iterator[Sequence]:
    lines = LineBatch(to_utf8_bytes(batch["text"]))
    doc_indices = segment_ids(lines.per_text)
    features = [row.tobytes() for row in lines.features().astype(np.float32)]
    yield batch["doc_id"].take(doc_indices), lines.numbers, batch["label"].take(
        doc_indices
    ), features


def _standardise(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Centre and scale the features, and append an intercept column."""
    return np.column_stack([(features - mean) / scale, np.ones(len(features))])
