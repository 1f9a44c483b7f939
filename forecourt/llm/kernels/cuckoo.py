"""A cuckoo filter (Fan et al. 2014) with batch insertion, removal and lookup."""

from collections.abc import Mapping

import numpy as np

from forecourt.llm.kernels.buffers import lengths_to_offsets, mix_hashes

_SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_EVICTION_ROUNDS = 500


class CuckooFilter:
    """A set of 64-bit hashes stored as 16-bit fingerprints, each in one of two four-slot buckets.

    There are no false negatives, and the false positive rate is at most about 1 in 8,000.
    """

    def __init__(self, slots: bytes) -> None:
        self._buckets = (
            np.frombuffer(slots, np.uint16).reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``keys``, with capacity for about twice as many."""
        n_buckets = 1 << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialise the filter in the format the constructor accepts."""
        return self._buckets.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        return _may_contain(self._buckets, 0, len(self._buckets), keys)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed and must be rebuilt."""
        fingerprints, bucket = _fingerprint_and_bucket(keys, len(self._buckets))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTION_ROUNDS):
            if not len(fingerprints):
                return True
            targets, indices = np.unique(bucket, return_index=True)
            is_free = self._buckets[targets] == _EMPTY_SLOT
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(targets)),
            )
            self._buckets[targets, slot], fingerprints[indices] = (
                fingerprints[indices],
                self._buckets[targets, slot],
            )
            fingerprints, bucket = (
                fingerprints[fingerprints != _EMPTY_SLOT],
                bucket[fingerprints != _EMPTY_SLOT],
            )
            bucket = _alternate_bucket(bucket, fingerprints, len(self._buckets))
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys, which must have been inserted previously."""
        fingerprints, bucket = _fingerprint_and_bucket(keys, len(self._buckets))
        for fingerprint, *pair in zip(
            fingerprints,
            bucket,
            _alternate_bucket(bucket, fingerprints, len(self._buckets)),
            strict=True,
        ):
            pair_index, slot = np.argwhere(self._buckets[pair] == fingerprint)[0]
            self._buckets[pair[pair_index], slot] = _EMPTY_SLOT


class FilterBank:
    """Per-shard filters concatenated into one array for vectorised lookups across shards."""

    def __init__(self, slots_by_shard: Mapping[int, bytes]) -> None:
        shards = sorted(slots_by_shard)
        # Append an empty sentinel filter as the fallback for shards that have no filter.
        filters = [
            *(slots_by_shard[shard] for shard in shards),
            bytes(2 * _SLOTS_PER_BUCKET),
        ]
        self._shards = np.array([*shards, np.iinfo(np.int64).max])
        self._buckets = np.frombuffer(b"".join(filters), np.uint16).reshape(
            -1, _SLOTS_PER_BUCKET
        )
        self._bounds = lengths_to_offsets(
            np.array([len(slots) // (2 * _SLOTS_PER_BUCKET) for slots in filters])
        )

    def may_contain(self, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership in its shard. False means the key is definitely absent."""
        filter_index = self._shards.searchsorted(shards)
        filter_index[self._shards[filter_index] != shards] = len(self._shards) - 1
        offset = self._bounds[filter_index]
        return _may_contain(
            self._buckets, offset, self._bounds[filter_index + 1] - offset, keys
        )


def _may_contain(
    buckets: np.ndarray,
    offset: int | np.ndarray,
    n_buckets: int | np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    fingerprints, bucket = _fingerprint_and_bucket(keys, n_buckets)
    slots = np.hstack(
        [
            buckets[offset + bucket],
            buckets[offset + _alternate_bucket(bucket, fingerprints, n_buckets)],
        ]
    )
    return (slots == fingerprints[:, None]).any(axis=1)


def _fingerprint_and_bucket(
    keys: np.ndarray, n_buckets: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(keys.astype(np.uint16), 1), (keys >> 16) % n_buckets


def _alternate_bucket(
    bucket: np.ndarray, fingerprints: np.ndarray, n_buckets: int | np.ndarray
) -> np.ndarray:
    return (
        bucket ^ mix_hashes(fingerprints.astype(np.uint64)).view(np.int64)
    ) % n_buckets
