"""A cuckoo filter (Fan et al., 2014): approximate set membership with support for deletion."""

from typing import Self

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
MAX_LOAD_FACTOR = 0.9
# An odd multiplier that distributes fingerprints across the buckets.
_HASH_MULTIPLIER = 0x5BD1E995


def _fingerprints_and_buckets(
    keys: np.ndarray, n_buckets
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each 64-bit key's fingerprint and two candidate buckets. Fingerprint 0 is reserved for empty slots."""
    fingerprint = np.maximum((keys >> 48).astype(np.int64), 1)
    primary = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64) & (n_buckets - 1)
    return (
        fingerprint,
        primary,
        primary ^ (fingerprint * _HASH_MULTIPLIER & (n_buckets - 1)),
    )


def might_contain(
    buckets: np.ndarray, start, n_buckets, keys: np.ndarray
) -> np.ndarray:
    """Look up keys in concatenated filters. ``start`` and ``n_buckets`` may vary by key."""
    fingerprint, primary, alternate = _fingerprints_and_buckets(keys, n_buckets)
    target = fingerprint[:, None]
    return (
        (buckets[start + primary] == target) | (buckets[start + alternate] == target)
    ).any(axis=1)


class CuckooFilter:
    """A filter with 2**n buckets of four 16-bit fingerprints, and a false positive rate of about 1 in 8,000."""

    def __init__(self, content: bytes):
        self.buckets = (
            np.frombuffer(content, np.uint16).reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray) -> Self:
        """Build the smallest filter that fits the given keys."""
        n_buckets = (
            1 << int(len(keys) / SLOTS_PER_BUCKET / MAX_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the bytes that the constructor accepts."""
        return self.buckets.tobytes()

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.buckets[bucket].tolist()
        if old in slots:
            self.buckets[bucket, slots.index(old)] = new
        return old in slots

    def _each(self, keys: np.ndarray):
        return zip(
            *(
                values.tolist()
                for values in _fingerprints_and_buckets(keys, len(self.buckets))
            ),
            strict=True,
        )

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter is full, in which case it has lost a key and must be rebuilt."""
        rng = np.random.default_rng(0)
        for fingerprint, primary, bucket in self._each(keys):
            if self._replace(primary, 0, fingerprint):
                continue
            for _ in range(MAX_KICKS):
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = rng.integers(SLOTS_PER_BUCKET)
                fingerprint, self.buckets[bucket, slot] = (
                    int(self.buckets[bucket, slot]),
                    fingerprint,
                )
                bucket ^= fingerprint * _HASH_MULTIPLIER & (len(self.buckets) - 1)
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys, each of which must have been inserted previously."""
        for fingerprint, primary, alternate in self._each(keys):
            if not self._replace(primary, fingerprint, 0) and not self._replace(
                alternate, fingerprint, 0
            ):
                raise KeyError("the filter does not hold this key")
