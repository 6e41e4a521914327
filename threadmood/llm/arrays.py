"""Index helpers for flat NumPy arrays of concatenated variable-length segments."""

import numpy as np


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_segment(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including the first index."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def positions_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Group indices by value, with both the groups and their indices in ascending order."""
    order = np.argsort(values, kind="stable")
    return np.split(order, run_starts(values[order]))[1:]
