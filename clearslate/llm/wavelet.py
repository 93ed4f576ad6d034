"""A wavelet matrix: a token sequence kept as bit planes that answer queries in place.

Plane by plane, from the highest bit, the tokens are parted stably into those with
a zero and those with a one.  Counts of ones before every 512th bit make ``rank``
a constant-time step, so a token can be read, counted or located without
unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 64


class WaveletMatrix:
    def __init__(self, length: int, planes: np.ndarray, zeros: np.ndarray):
        """``planes``: packed bits, one row per bit of a token; ``zeros``: zeros in each plane."""
        self.length, self.planes, self.zeros = length, planes, zeros
        ones = np.bitwise_count(planes).astype(np.uint32)
        starts = np.arange(0, max(planes.shape[1], 1), BLOCK_BYTES)
        blocks = np.add.reduceat(ones, starts, axis=1) if planes.size else np.zeros((len(planes), 1), np.uint32)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(blocks, axis=1)], axis=1)

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros = np.zeros((bits, (len(tokens) + 7) // 8), np.uint8), np.zeros(bits, np.int64)
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        for plane in range(bits):
            ones = tokens & tokens.dtype.type(1 << (bits - 1 - plane)) != 0
            planes[plane], zeros[plane] = np.packbits(ones), len(tokens) - np.count_nonzero(ones)
            tokens = np.concatenate([tokens[~ones], tokens[ones]])
        return cls(len(tokens), planes, zeros)

    def decode(self) -> np.ndarray:
        """The whole sequence, from the last plane up."""
        tokens = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[plane], count=self.length).astype(bool)
            above = np.empty_like(tokens)
            above[~ones] = tokens[:self.zeros[plane]]
            above[ones] = tokens[self.zeros[plane]:] | tokens.dtype.type(1 << (len(self.planes) - 1 - plane))
            tokens = above
        return tokens

    def _ones(self, plane: int, position: int) -> int:
        """Ones in a plane before a position."""
        byte, block = position // 8, position // 8 // BLOCK_BYTES
        count = int(self.before[plane, block])
        count += int(np.bitwise_count(self.planes[plane, block * BLOCK_BYTES:byte]).sum(dtype=np.int64))
        return count + (int(self.planes[plane, byte]) >> (8 - position % 8)).bit_count() if position % 8 else count

    def access(self, position: int) -> int:
        """The token at a position."""
        token = 0
        for plane in range(len(self.planes)):
            bit = int(self.planes[plane, position // 8]) >> (7 - position % 8) & 1
            ones = self._ones(plane, position)
            position = int(self.zeros[plane]) + ones if bit else position - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for plane in range(len(self.planes)):
            before, until = self._ones(plane, start), self._ones(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                start, end = int(self.zeros[plane]) + before, int(self.zeros[plane]) + until
            else:
                start, end = start - before, end - until
        return start, end

    def rank(self, token: int, position: int) -> int:
        """Occurrences of a token before a position."""
        start, end = self._range(token, position)
        return end - start

    def _nth(self, plane: int, bit: int, n: int) -> int:
        """Position of the n-th (from 0) zero or one of a plane."""
        at = np.arange(self.before.shape[1], dtype=np.int64) * BLOCK_BYTES * 8
        before = self.before[plane] if bit else np.minimum(at, self.length) - self.before[plane]
        block = int(np.searchsorted(before, n, side="right")) - 1
        start = block * BLOCK_BYTES
        bits = np.unpackbits(self.planes[plane, start:start + BLOCK_BYTES])
        return start * 8 + int(np.flatnonzero(bits == bit)[n - int(before[block])])

    def select(self, token: int, n: int) -> int:
        """Position of the n-th (from 0) occurrence of a token."""
        start, end = self._range(token, self.length)
        if not 0 <= n < end - start:
            raise IndexError(f"token {token} occurs {end - start} times")
        position = start + n
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            position = self._nth(plane, bit, position - int(self.zeros[plane]) * bit)
        return position
