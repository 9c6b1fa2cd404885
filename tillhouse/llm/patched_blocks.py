"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block stores 256 values as deltas from their minimum. All fields are little-endian:

    header       minimum (4 bytes), width, number of exceptions, bytes per exception (1 byte each)
    bit planes   32 bytes for each of the low ``width`` bits of the deltas
    exceptions   for each delta that needs more bits: its position (1 byte), then its remaining high bits

Encoding is vectorized across blocks: each is a row of a padded byte matrix, and a mask selects the used bytes.
"""

import numpy as np

BLOCK_VALUES = 256

# Percentiles of a block's deltas that give its candidate bit widths. The most compact candidate is used.
PERCENTILES = (100, 95, 90, 80, 70)

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])
_PLANE_BYTES = BLOCK_VALUES // 8


def _choose_headers(blocks: np.ndarray) -> np.ndarray:
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = sorted_blocks - sorted_blocks[:, :1]
    ranks = [(BLOCK_VALUES - 1) * percentile // 100 for percentile in PERCENTILES]
    widths = np.frexp(deltas[:, ranks])[1].astype(np.uint32)
    exception_counts = np.stack(
        [
            np.count_nonzero(deltas[:, min(ranks) :] >> w[:, None], axis=1)
            for w in widths.T
        ],
        1,
    )
    exception_bytes = 1 + (widths.max(axis=1, keepdims=True) - widths + 7) // 8
    best = np.arange(len(blocks)), (
        widths * _PLANE_BYTES + exception_counts * exception_bytes
    ).argmin(axis=1)
    fields = [
        sorted_blocks[:, 0],
        widths[best],
        exception_counts[best],
        exception_bytes[best],
    ]
    return np.asarray(np.rec.fromarrays(fields, dtype=_HEADER_DTYPE))


def _padded_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zeroed records sized to fit any block, a mask of used bytes and a mask of used exception slots."""
    num_blocks = len(headers)
    has_plane = np.arange(headers["width"].max()) < headers["width"][:, None]
    has_exception = (
        np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
    )
    has_byte = (
        np.arange(_EXCEPTION_DTYPE.itemsize) < headers["exception_bytes"][:, None, None]
    )
    byte_masks = [
        np.ones((num_blocks, _HEADER_DTYPE.itemsize), bool),
        has_plane.repeat(_PLANE_BYTES, axis=1),
        (has_exception[:, :, None] & has_byte).reshape(num_blocks, -1),
    ]
    record_dtype = [
        ("header", _HEADER_DTYPE),
        ("planes", "u1", (has_plane.shape[1], _PLANE_BYTES)),
        ("exceptions", _EXCEPTION_DTYPE, (has_exception.shape[1],)),
    ]
    return np.zeros(num_blocks, record_dtype), np.hstack(byte_masks), has_exception


def encode_blocks(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the bytes and block sizes. The last block is padded with its last value."""
    blocks = np.pad(values, (0, -len(values) % BLOCK_VALUES), "edge").reshape(
        -1, BLOCK_VALUES
    )
    headers = _choose_headers(blocks)
    deltas = blocks - headers["minimum"][:, None]
    records, byte_mask, has_exception = _padded_layout(headers)
    records["header"] = headers
    for bit in range(records["planes"].shape[1]):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        records["planes"][:, bit] = np.packbits(
            delta_bytes & (1 << bit % 8), axis=1, bitorder="little"
        )
    high_bits = deltas >> headers["width"][:, None]
    exception_indices = np.flatnonzero(high_bits > 0)
    records["exceptions"]["position"][has_exception] = exception_indices % BLOCK_VALUES
    records["exceptions"]["high"][has_exception] = high_bits.ravel()[exception_indices]
    return records.view(np.uint8)[byte_mask.ravel()].tobytes(), np.count_nonzero(
        byte_mask, axis=1
    )


def decode_blocks(content: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all values from the contiguous blocks in ``content``, which start at ``block_offsets``."""
    data = np.frombuffer(content, np.uint8)
    headers = data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    records, byte_mask, has_exception = _padded_layout(headers)
    records.view(np.uint8)[byte_mask.ravel()] = data
    blocks = np.zeros((len(block_offsets), BLOCK_VALUES), np.uint32)
    for bit in reversed(range(records["planes"].shape[1])):
        blocks += blocks
        blocks += np.unpackbits(records["planes"][:, bit], axis=1, bitorder="little")
    exceptions = records["exceptions"][has_exception]
    block_indices = np.nonzero(has_exception)[0]
    blocks[block_indices, exceptions["position"]] |= (
        exceptions["high"] << headers["width"][block_indices]
    )
    return (blocks + headers["minimum"][:, None]).ravel()
