"""A keyed permutation of 0..n-1 that any task can evaluate without a lookup table."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map each index through the permutation of `range(size)` determined by `key`.

    An eight-round Feistel network permutes a domain rounded up to the next power of four.
    Out-of-range values are permuted again until they are below `size` (cycle-walking; Black and
    Rogaway 2002), which takes fewer than four iterations on average.
    """
    indices = np.asarray(indices, np.int64)
    if ((indices < 0) | (indices >= size)).any():
        raise ValueError(f"Only numbers from 0 to {size - 1} can be permuted.")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    round_keys = np.frombuffer(blake2b(key.encode()).digest(), "<u8")[
        :: -1 if inverse else 1
    ]
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(values[pending], np.uint64(1 << half_bits))
        for round_key in round_keys:
            left, right = (
                right,
                left ^ _splitmix64_mix(right ^ round_key) >> 64 - half_bits,
            )
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _splitmix64_mix(x: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing steps."""
    x = (x ^ x >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> 27) * np.uint64(0x94D049BB133111EB)
