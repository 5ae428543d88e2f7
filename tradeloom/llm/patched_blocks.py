"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values is stored as deltas from the block minimum, using a bit width that fits 90% of them.
The high bits of the remaining values are stored as exceptions. The block layout, in little-endian order, is::

    minimum: 4 bytes | width | number of exceptions | bytes per exception
    ``width`` bit planes of 16 bytes each, least significant first
    exception positions, one byte each | exception high bits
"""

import numpy as np

from tradeloom.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8
_MAX_EXCEPTIONS = BLOCK_SIZE * (100 - PERCENTILE) // 100
# In memory, each block is padded to its maximum size. Only the used bytes are serialized.
_PADDED_BLOCK_DTYPE = np.dtype(
    [
        ("header", _HEADER_DTYPE),
        ("planes", "u1", (32, _PLANE_BYTES)),
        ("positions", "u1", _MAX_EXCEPTIONS),
        ("high_bits", "<u4", _MAX_EXCEPTIONS),
    ]
)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the start offset of each block. The final block is padded with its last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    frames = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_frames = np.sort(frames, axis=1)
    blocks = np.zeros(len(frames), _PADDED_BLOCK_DTYPE)
    header = blocks["header"]
    deltas = frames - sorted_frames[:, :1]
    header["minimum"] = sorted_frames[:, 0]
    header["width"] = bit_width = _bit_length(
        sorted_frames[:, -1 - _MAX_EXCEPTIONS] - sorted_frames[:, 0]
    )
    header["exception_bytes"] = (
        _bit_length(sorted_frames[:, -1] - sorted_frames[:, 0]) - bit_width + 7
    ) // 8
    for byte in range((bit_width.max() + 7) // 8):
        octets = (deltas >> 8 * byte).astype(np.uint8)
        for bit in range(8):
            blocks["planes"][:, 8 * byte + bit] = np.packbits(
                octets & 1 << bit
            ).reshape(-1, _PLANE_BYTES)

    high_bits = deltas >> bit_width[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    header["exceptions"] = exception_counts = np.bincount(
        block_idx, minlength=len(blocks)
    )
    blocks["positions"][block_idx, concat_ranges(0, exception_counts)] = positions
    blocks["high_bits"][block_idx, concat_ranges(0, exception_counts)] = high_bits[
        block_idx, positions
    ]
    used_mask = _used_bytes_mask(header)
    return (
        blocks.view(np.uint8)[used_mask.ravel()],
        lengths_to_offsets(np.count_nonzero(used_mask, axis=1))[:-1],
    )


def unpack(
    data: np.ndarray, block_starts: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values in the index range ``[start, stop)``, reading only the blocks that contain them."""
    if start >= stop:
        return np.empty(0, np.uint32)
    offsets = np.append(block_starts, len(data))[
        start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2
    ]
    header = (
        data[offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    blocks = np.zeros(len(header), _PADDED_BLOCK_DTYPE)
    blocks.view(np.uint8)[_used_bytes_mask(header).ravel()] = data[
        offsets[0] : offsets[-1]
    ]

    frames = np.zeros((len(blocks), BLOCK_SIZE), np.uint32)
    for byte in range((header["width"].max() + 7) // 8):
        octets = sum(
            np.unpackbits(blocks["planes"][:, 8 * byte + bit]) * np.uint8(1 << bit)
            for bit in range(8)
        )
        frames |= octets.reshape(-1, BLOCK_SIZE).astype(np.uint32) << 8 * byte
    block, slot = np.nonzero(np.arange(_MAX_EXCEPTIONS) < header["exceptions"][:, None])
    frames[block, blocks["positions"][block, slot]] |= (
        blocks["high_bits"][block, slot] << header["width"][block]
    )
    frames += header["minimum"][:, None]
    return frames.ravel()[start % BLOCK_SIZE :][: stop - start]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)


def _used_bytes_mask(header: np.ndarray) -> np.ndarray:
    positions_mask = np.arange(_MAX_EXCEPTIONS) < header["exceptions"][:, None]
    high_bits_mask = positions_mask[:, :, None] & (
        np.arange(4) < header["exception_bytes"][:, None, None]
    )
    planes_mask = (
        np.arange(32, dtype=np.uint8).repeat(_PLANE_BYTES) < header["width"][:, None]
    )
    header_mask = np.ones((len(header), _HEADER_DTYPE.itemsize), bool)
    return np.hstack(
        [
            header_mask,
            planes_mask,
            positions_mask,
            high_bits_mask.reshape(len(header), -1),
        ]
    )
