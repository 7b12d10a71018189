"""A keyed permutation that each task can evaluate independently."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ratewright.llm.words import splitmix64

_NUM_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of `range(size)`.

    Uses a Feistel network over the smallest even bit width that covers the range. Out-of-range
    values are re-encrypted (cycle walking), on average fewer than four times.
    """

    size: int
    seed: int

    def __call__(self, indexes: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        values = indexes.astype(np.uint64)
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> half_bits, values & mask
        for key in splitmix64(
            splitmix64(np.array([self.seed])) + np.arange(_NUM_ROUNDS, dtype=np.uint64)
        ):
            left, right = right, left ^ (splitmix64(right + key) & mask)
        return left << half_bits | right
