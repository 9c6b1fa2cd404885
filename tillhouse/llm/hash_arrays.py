"""A read-only lookup table from 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

The high 32 bits of a hash select a shard and a bucket of about 32 entries. Each shard is one Arrow file with

    directory   the start offset of each bucket
    keys        the hashes, or their low 32 bits, sorted within each bucket
    codes       each key's index into the shard's dictionary of distinct value rows
    values      the distinct value rows, flattened

Most keys share the most frequent value row. They are stored last, in a second set of buckets, without per-key codes.

With 32-bit keys, the false positive rate is about one in 10^8 lookups, regardless of table size.
"""

from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import hash_rows, narrowed, lengths_to_offsets, iter_runs
from tillhouse.llm.storage import create_file, memory_map_file

_BUCKET_ENTRIES = 32

# Keeps a worker within the operating system's limit on memory maps.
_MAX_MAPPED_SHARDS = 8192


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return narrowed((hashes >> 32) * shards >> 32)


def _assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32).astype(np.uint32) % num_buckets).astype(np.intp)


def _path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.arrow"


def write_shard(
    folder: str,
    shard_id: int,
    hashes: np.ndarray,
    values: Sequence[np.ndarray],
    key_type: type,
) -> None:
    """Write distinct hashes and their values to a shard file. Task retries rewrite the same file."""
    num_buckets = len(hashes) // _BUCKET_ENTRIES + 1
    row_hashes = hash_rows(values)
    distinct, counts = np.unique(row_hashes, return_counts=True)
    codes = np.searchsorted(distinct, row_hashes)
    dict_rows = np.zeros(len(distinct), np.intp)
    dict_rows[codes] = np.arange(len(codes))
    is_most_frequent = codes == (counts.argmax() if len(counts) else 0)
    buckets = _assign_buckets(hashes, num_buckets) + num_buckets * is_most_frequent
    keys = hashes.astype(key_type)
    order = np.argsort(keys)
    order = order[np.argsort(narrowed(buckets)[order], kind="stable")]
    arrays = {
        "directory": narrowed(
            lengths_to_offsets(np.bincount(buckets, minlength=2 * num_buckets))
        ),
        "keys": keys[order],
        "codes": narrowed(codes)[order[: np.count_nonzero(~is_most_frequent) + 1]],
        "values": narrowed(
            np.stack(
                [column[dict_rows].astype(np.int64) for column in values], axis=1
            ).ravel()
        ),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with create_file(_path(folder, shard_id)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


class Shard:
    """A memory-mapped shard file. Its arrays are zero-copy views, so workers on the same host share pages."""

    def __init__(self, folder: str, width: int, shard_id: int):
        columns = (
            pa.ipc.open_file(memory_map_file(_path(folder, shard_id)))
            .get_batch(0)
            .columns
        )
        self._directory, self._keys, self._codes, values = (
            column.values.to_numpy() for column in columns
        )
        self.values = values.reshape(-1, width)

    def value_counts(self) -> np.ndarray:
        """Return the number of keys that map to each row of ``values``."""
        return np.bincount(self._codes.take(np.arange(len(self._keys)), mode="clip"))

    def _bisect(self, lookup_keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Run a vectorized binary search within each key's bucket. Return the key positions, or -1 if missing."""
        positions = self._directory[buckets].astype(np.intp)
        sizes = self._directory[buckets + 1] - positions
        for _ in range(int(sizes.max(initial=1) - 1).bit_length()):
            half = sizes >> 1
            positions += half * (
                self._keys.take(positions + half, mode="clip") <= lookup_keys
            )
            sizes -= half
        return np.where(
            (sizes > 0) & (self._keys.take(positions, mode="clip") == lookup_keys),
            positions,
            -1,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hashes found in this shard, and their value rows."""
        if not len(self._keys):
            return np.zeros(len(hashes), bool), self.values
        num_buckets = len(self._directory) // 2
        lookup_keys = hashes.astype(self._keys.dtype)
        buckets = _assign_buckets(hashes, num_buckets)
        positions = self._bisect(lookup_keys, buckets)
        misses = np.flatnonzero(positions < 0)
        positions[misses] = self._bisect(
            lookup_keys[misses], buckets[misses] + num_buckets
        )
        return (
            positions >= 0,
            self.values[self._codes.take(positions[positions >= 0], mode="clip")],
        )


class ShardedHashTable:
    """A table of ``shards`` files in ``folder`` with ``width`` values per hash. Shards are memory-mapped lazily."""

    def __init__(self, folder: str, shards: int, width: int):
        self._shards, self._width = shards, width
        self._open = lru_cache(_MAX_MAPPED_SHARDS)(partial(Shard, folder, width))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value row for each hash, or zeros if the hash is missing."""
        result = np.zeros((len(hashes), self._width), np.int64)
        shard_ids = assign_shards(hashes, self._shards)
        order = np.argsort(shard_ids, kind="stable")
        for run in iter_runs(shard_ids[order]):
            rows = order[run]
            is_found, values = self._open(int(shard_ids[rows[0]])).find(hashes[rows])
            result[rows[is_found]] = values
        return result
