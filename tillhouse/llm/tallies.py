"""Count aggregation by integer keys, shuffled as compressed blocks.

One row per n-gram would be several times the size of the corpus. Instead, each task pre-aggregates its counts and
emits one block per shard. Blocks are sorted and delta-encoded on the first column, varint-encoded and compressed.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import hash_rows, narrowed, run_starts
from tillhouse.llm.batches import Columns, make_batch_builder
from tillhouse.llm.hash_arrays import assign_shards

BLOCKS_SCHEMA = "shard int, block binary"

# Skip short matches, which would only degrade the entropy coding of the byte planes.
_COMPRESSION = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)


def _encode_varint_planes(
    values: np.ndarray, split_indices: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield varint byte planes, split at ``split_indices``. Each byte has seven data bits and a continuation bit."""
    while len(values):
        has_more = values > 127
        yield np.split(
            values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7, split_indices
        )
        continued_indices = np.flatnonzero(has_more)
        values = values[continued_indices] >> 7
        split_indices = np.searchsorted(continued_indices, split_indices)


def _decode_varint_planes(stream: io.BytesIO, count: int) -> np.ndarray:
    values = np.frombuffer(stream.read(count), np.uint8).astype(np.uint64)
    if len(continued_indices := np.flatnonzero(values > 127)):
        values[continued_indices] += (
            _decode_varint_planes(stream, len(continued_indices)) - 1
        ) << 7
    return values


class CountTable(NamedTuple):
    """A table of key columns and count columns, all unsigned integers."""

    keys: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    def plus(self, other: Self) -> Self:
        return CountTable(
            *(
                [np.concatenate(pair) for pair in zip(left, right)]
                for left, right in zip(self, other)
            )
        )

    def summed(self) -> tuple[np.ndarray, Self]:
        """Sum the counts by key and return the ascending key hashes and a table with one row per hash."""
        hashes = hash_rows(self.keys)
        order = np.argsort(hashes)
        starts = run_starts(hashes[order])
        first_indices = order[starts]
        sums = [
            narrowed(np.add.reduceat(column[order], starts, dtype=np.uint64))
            for column in self.counts
        ]
        return hashes[first_indices], CountTable(
            [column[first_indices] for column in self.keys], sums
        )

    def blocks(self, num_shards: int) -> Columns:
        """Aggregate this table and serialize it to ``BLOCKS_SCHEMA`` rows, one per non-empty shard."""
        hashes, aggregated = self.summed()
        shard_ids, order = assign_shards(hashes, num_shards), np.argsort(
            aggregated.keys[0]
        )
        order = order[np.argsort(shard_ids[order], kind="stable")]
        starts = run_starts(shard_ids[order])
        sort_key, *other_columns = (
            column[order] for column in (*aggregated.keys, *aggregated.counts)
        )
        deltas = sort_key - np.roll(sort_key, 1)
        deltas[starts] = sort_key[starts]
        planes = [
            plane
            for column in (deltas, *other_columns)
            for plane in _encode_varint_planes(column, starts[1:])
        ]
        compressor = zstandard.ZstdCompressor(compression_params=_COMPRESSION)
        blocks = []
        for shard_planes in zip(*planes):
            frame = compressor.compressobj()
            chunks = [
                frame.compress(plane) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for plane in shard_planes
                if len(plane)
            ]
            blocks.append(
                b"".join([len(shard_planes[0]).to_bytes(4), *chunks, frame.flush()])
            )
        return shard_ids[order[starts]], blocks

    @classmethod
    def of_blocks(cls, blocks: Iterable[bytes], num_keys: int, num_counts: int) -> Self:
        decompressor = zstandard.ZstdDecompressor()
        chunks = [[np.empty(0, np.uint8)] * (num_keys + num_counts)]
        for block in blocks:
            stream = io.BytesIO(decompressor.decompressobj().decompress(block[4:]))
            deltas, *other_columns = (
                _decode_varint_planes(stream, int.from_bytes(block[:4]))
                for _ in range(num_keys + num_counts)
            )
            chunks.append(
                [narrowed(column) for column in (deltas.cumsum(), *other_columns)]
            )
        columns = list(map(np.concatenate, zip(*chunks)))
        return cls(columns[:num_keys], columns[num_keys:])


def reduce_shards(
    blocks: DataFrame,
    num_shards: int,
    schema: str,
    reducer: Callable[[int, Iterable[bytes]], Columns],
) -> DataFrame:
    """Call ``reducer`` once per shard, including empty shards, with the shard id and all its blocks."""
    build_batch = make_batch_builder(schema)

    def reduce_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(reducer(key[0].as_py(), group["block"].drop_null().to_pylist()))
        )

    placeholders = blocks.sparkSession.range(num_shards).select(
        F.col("id").cast("int"), F.lit(None).cast("binary")
    )
    return (
        blocks.union(placeholders).groupBy("shard").applyInArrow(reduce_group, schema)
    )
