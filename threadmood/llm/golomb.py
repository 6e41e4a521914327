"""Golomb-Rice coding of sorted integers, using about log2(mean delta) + 1.5 bits per value."""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Delta-encode a non-empty array of ascending, non-negative 64-bit integers.

    Each delta is divided by a power of two. All remainders are written first at a fixed width,
    followed by all quotients in unary, so both encoding and decoding can be vectorised.
    """
    deltas = np.diff(values, prepend=0)
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    remainders = ((deltas[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    unary_ends = np.cumsum((deltas >> width) + 1)
    unary = np.zeros(unary_ends[-1], np.uint8)
    unary[unary_ends - 1] = 1
    bits = np.concatenate([remainders.ravel(), unary])
    return _HEADER.pack(len(values), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original integers."""
    count, width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
