"""A cuckoo filter over 64-bit hashes: a small set that also forgets, filled in batches with NumPy."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_LOAD = 0.85


class CuckooFilter:
    """Holds a 16-bit fingerprint per key in one of two buckets.

    ``contains`` is never false for a key that is in the set, and true for
    about one in 8,000 others.  Only keys that were inserted may be deleted.
    """

    def __init__(self, table: np.ndarray):
        self.table = table  # buckets x SLOTS; 0 marks a free slot

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for twice as many keys as expected."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) * 2 / SLOTS / MAX_LOAD))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, blob: bytes) -> CuckooFilter:
        return cls(np.frombuffer(blob, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def __len__(self) -> int:
        return int(np.count_nonzero(self.table))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        mark = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        return (keys % np.uint64(len(self.table))).astype(np.int64), mark

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) % len(self.table))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, mark = self._places(keys)
        near = (self.table[bucket] == mark[:, None]).any(axis=1)
        return near | (self.table[self._other(bucket, mark)] == mark[:, None]).any(axis=1)

    def _settle(self, bucket: np.ndarray, mark: np.ndarray, wanted: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Give each row a slot of its bucket that holds ``wanted``, write ``value``; False where none is left."""
        done = np.zeros(len(bucket), dtype=bool)
        for slot in range(SLOTS):
            rows = np.flatnonzero(~done)
            rows = rows[self.table[bucket[rows], slot] == wanted[rows]]
            rows = rows[np.unique(bucket[rows], return_index=True)[1]]  # one row a slot
            self.table[bucket[rows], slot] = value[rows]
            done[rows] = True
        return done

    def insert(self, keys: np.ndarray) -> None:
        """Add distinct keys; more than the filter can hold is an error."""
        if len(self) + len(keys) > MAX_LOAD * self.table.size:
            raise OverflowError("the filter is full: build a larger one from the exact table")
        bucket, mark = self._places(keys)
        draw = np.random.default_rng(len(keys))
        turn = 0
        while len(bucket):
            done = self._settle(bucket, mark, np.zeros_like(mark), mark)
            bucket, mark = self._other(bucket[~done], mark[~done]), mark[~done]
            turn += 1
            if turn % 2 == 0 and len(bucket) and turn > 2 * SLOTS:
                # Both buckets are full: each row takes a slot, and what was there moves on.
                first = np.unique(bucket, return_index=True)[1]
                slot = draw.integers(SLOTS, size=len(first))
                out = self.table[bucket[first], slot]
                self.table[bucket[first], slot] = mark[first]
                mark[first] = out
                bucket[first] = self._other(bucket[first], out)

    def delete(self, keys: np.ndarray) -> None:
        """Remove distinct keys that are in the set."""
        bucket, mark = self._places(keys)
        for _ in range(2 * len(keys) + 2):
            done = self._settle(bucket, mark, mark, np.zeros_like(mark))
            bucket, mark = self._other(bucket[~done], mark[~done]), mark[~done]
            if not len(bucket):
                return
        raise KeyError("a key is not in the filter")
