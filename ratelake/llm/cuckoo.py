"""A cuckoo filter over 16-byte keys: a set that may hold a few keys too many, takes about two
bytes a key, and lets keys be removed again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_LOAD = 0.75
_ROUNDS = 400


class CuckooFilter:
    """Each key leaves a 16-bit mark in one of two buckets of four slots."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, n) / (SLOTS * _LOAD)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _marks(self, keys: bytes) -> tuple[np.ndarray, np.ndarray]:
        words = np.frombuffer(keys, np.uint64).reshape(-1, 2)
        mark = (words[:, 0] & np.uint64(0xFFFF)).astype(np.uint16)
        mark[mark == 0] = 1
        return mark, (words[:, 1] & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self.slots) - 1))

    def contains(self, keys: bytes) -> np.ndarray:
        mark, bucket = self._marks(keys)
        there = self.slots[bucket] == mark[:, None]
        there |= self.slots[self._other(bucket, mark)] == mark[:, None]
        return there.any(axis=1)

    def add(self, keys: bytes) -> bool:
        """Add distinct keys. False if they do not fit; the filter is then unusable and a larger
        one has to be made."""
        mark, bucket = self._marks(keys)
        chance = np.random.default_rng(0)
        for _ in range(_ROUNDS):
            if not len(mark):
                return True
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            first = np.r_[True, bucket[1:] != bucket[:-1]]
            rank = np.arange(len(mark)) - np.flatnonzero(first)[np.cumsum(first) - 1]
            free = self.slots[bucket] == 0
            place = free & (np.cumsum(free, axis=1) == rank[:, None] + 1)
            done = place.any(axis=1)
            self.slots[bucket[done], place[done].argmax(axis=1)] = mark[done]
            # In each full bucket one new mark takes the slot of an old one, which moves on.
            out = ~done & first
            slot = chance.integers(0, SLOTS, out.sum())
            evicted = self.slots[bucket[out], slot]
            self.slots[bucket[out], slot] = mark[out]
            mark = mark.copy()
            mark[out] = evicted
            mark, bucket = mark[~done], bucket[~done]
            bucket = self._other(bucket, mark)
        return False

    def remove(self, keys: bytes) -> None:
        """Remove keys that were added."""
        mark, bucket = self._marks(keys)
        for _ in range(2):
            there = self.slots[bucket] == mark[:, None]
            found = there.any(axis=1)
            self.slots[bucket[found], there[found].argmax(axis=1)] = 0
            mark = mark[~found]
            bucket = self._other(bucket[~found], mark)
