"""Minimal perfect hash: places n distinct 64-bit keys at 0 to n - 1 in about four bits a key.

Keys are thrown at a bit array; those that land alone set their bit, the others try again in the next, smaller
array. A key's place is the number of set bits before its own.
"""

from __future__ import annotations

import pickle

import numpy as np

from carecost.llm.common import mix

SPARE = 1.5


class PerfectHash:
    """Built from distinct keys. Other keys get an arbitrary place or -1, so callers check a fingerprint."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        before = 0
        while len(keys):
            size = int(len(keys) * SPARE) + 64
            places = self._places(keys, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            bits = np.concatenate([bits, np.zeros(-len(bits) % 8, np.uint8)]).view(np.uint64)
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((size, bits, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            keys = keys[~alone[places]]
        self.size = before

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key."""
        out, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            places = self._places(keys[open_keys], level, size)
            words, shifts = bits[places >> 6], (places & 63).astype(np.uint64)
            hit = (words >> shifts) & np.uint64(1) == 1
            lower = words & ((np.uint64(1) << shifts) - np.uint64(1))
            out[open_keys[hit]] = (before[places >> 6] + np.bitwise_count(lower))[hit]
            open_keys = open_keys[~hit]
            if not len(open_keys):
                break
        return out

    def to_bytes(self) -> bytes:
        return pickle.dumps(self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        out = cls(np.zeros(0, np.uint64))
        out.levels = pickle.loads(data)
        return out
