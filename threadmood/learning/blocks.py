"""Per-partition aggregations over training examples, stored in blocks that each hold one fold.

The intercept is treated as an extra, last feature that is present in every example.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# (fold, labels, feature count per example, feature indices, feature values). The values array is
# empty when all values are 1.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Maps a fit id to its held-out fold and its coefficients.
CoefficientsByFit = Mapping[int, tuple[int | None, np.ndarray]]

_BLOCK_DTYPES = {
    "labels": np.int8,
    "lengths": np.int32,
    "indices": np.int32,
    "values": np.float64,
}
PACKED_SCHEMA = ", ".join(
    ["fold bigint", *(f"{name} binary" for name in _BLOCK_DTYPES)]
)


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows of `fold`, `label`, `indices` and `values` into one row per batch and fold."""
    for batch in batches:
        for fold in batch["fold"].unique():
            rows = batch.filter(pc.equal(batch["fold"], fold))
            indices = rows["indices"]
            values = rows["values"].flatten().to_numpy()
            values = values[:0] if (values == 1).all() else values
            arrays = rows["label"], indices.value_lengths(), indices.flatten(), values
            packed = (
                [np.asarray(array, dtype).tobytes()]
                for array, dtype in zip(arrays, _BLOCK_DTYPES.values())
            )
            yield pa.record_batch(
                [[fold.as_py()], *packed], names=["fold", *_BLOCK_DTYPES]
            )


def unpack(row: Sequence) -> Block:
    fold, *buffers = row
    return fold, *map(np.frombuffer, buffers, _BLOCK_DTYPES.values())


def moments(blocks: Iterable[Block], size: int) -> Iterable[tuple[int, np.ndarray]]:
    """Compute the sum and the sum of squares of each feature, per fold."""
    totals = {}
    for fold, _, _, indices, values in blocks:
        if fold not in totals:
            totals[fold] = np.zeros((2, size))
        for power, total in enumerate(totals[fold], 1):
            total += np.bincount(
                indices, values ** power if len(values) else None, size
            )
    return totals.items()


def compute_gradients(
    blocks: Iterable[Block], coefficients_by_fit: CoefficientsByFit
) -> Iterable[tuple[int, np.ndarray]]:
    """Compute each fit's summed log loss gradient over its training folds, with the loss appended."""
    totals = {
        fit_id: np.zeros(len(coefficients) + 1)
        for fit_id, (_, coefficients) in coefficients_by_fit.items()
    }
    for fold, labels, lengths, indices, values in blocks:
        indices = indices.astype(np.intp)
        for fit_id, (held_out_fold, coefficients) in coefficients_by_fit.items():
            if fold != held_out_fold:
                log_odds = _log_odds(coefficients, lengths, indices, values)
                softplus = np.logaddexp(0, log_odds)
                residuals = np.repeat(np.exp(log_odds - softplus) - labels, lengths)
                totals[fit_id][:-1] += np.bincount(
                    indices, residuals * values if len(values) else residuals
                )
                totals[fit_id][-1] += (softplus - labels * log_odds).sum()
    return totals.items()


def held_out_log_odds(
    blocks: Iterable[Block], coefficients_by_fit: CoefficientsByFit
) -> Iterator[tuple[int, list, list]]:
    """Yield (fit id, labels, log-odds) for each block and each fit that held out its fold."""
    for fold, labels, *features in blocks:
        for fit_id, (held_out_fold, coefficients) in coefficients_by_fit.items():
            if fold == held_out_fold:
                yield fit_id, labels.tolist(), _log_odds(
                    coefficients, *features
                ).tolist()


def _log_odds(
    coefficients: np.ndarray,
    lengths: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    weights = coefficients.take(indices)
    return np.add.reduceat(
        weights * values if len(values) else weights, lengths.cumsum() - lengths
    )
