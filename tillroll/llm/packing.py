"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

A block stores 128 values as residuals from their minimum, at a bit width that fits most of them::

    minimum u32 | width u8 | outliers u8 | patch size u8
    the low ``width`` bits of every residual
    for each outlier: its position u8, and its high bits in ``patch size`` bytes

All fields are little-endian. Blocks are byte-aligned, so each can be decoded independently.
"""

from math import ceil

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.ragged import RaggedArray, concat_ranges

BLOCK_SIZE = 128
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("outliers", "u1"), ("patch", "u1")]
)


def pack(values: np.ndarray, percentile: float) -> RaggedArray:
    """Encode values as PFOR blocks and return the bytes of each block.

    A block's bit width fits ``percentile`` per cent of its values. The last block is padded by
    repeating its final value.
    """
    if not len(values):
        return RaggedArray.of_lengths(np.empty(0, np.uint8), np.empty(0, np.int64))
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, max(ceil(BLOCK_SIZE * percentile / 100) - 1, 0)] - minimum
    )
    patch_size = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8
    residuals = blocks - minimum[:, None]
    high_bits = residuals >> width[:, None].astype("<u4")
    block_idx, position = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    n_outliers = np.bincount(block_idx, minlength=len(blocks))

    sizes = (
        _HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width + n_outliers * (1 + patch_size)
    )
    packed = RaggedArray.of_lengths(np.zeros(sizes.sum(), np.uint8), sizes)
    data, starts = packed.values, packed.offsets[:-1]
    headers = np.rec.fromarrays(
        [minimum, width, n_outliers, patch_size], dtype=_HEADER_DTYPE
    )
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bits in np.unique(width[width > 0]).tolist():
        has_width = width == bits
        payloads = _pack_bits(residuals[has_width], bits)
        _sliding_windows(data, BLOCK_SIZE // 8 * bits)[
            starts[has_width] + _HEADER_DTYPE.itemsize
        ] = payloads
    patch_offsets = _outlier_offsets(starts, width, n_outliers, patch_size)
    data[patch_offsets] = position
    for byte in range(patch_size.max(initial=0)):
        has_byte = patch_size[block_idx] > byte
        data[patch_offsets[has_byte] + 1 + byte] = (
            high_bits[block_idx[has_byte], position[has_byte]] >> 8 * byte & 0xFF
        )
    return packed


def unpack(packed: RaggedArray) -> np.ndarray:
    """Decode PFOR blocks to a flat array of values, including any padding."""
    if not len(packed):
        return np.empty(0, "<u4")
    data, starts = packed.values, packed.offsets[:-1]
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    width, n_outliers, patch_size = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    residuals = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for bits in np.unique(width[width > 0]).tolist():
        has_width = width == bits
        payloads = _sliding_windows(data, BLOCK_SIZE // 8 * bits)[
            starts[has_width] + _HEADER_DTYPE.itemsize
        ]
        residuals[has_width] = _unpack_bits(payloads, bits)
    patch_offsets = _outlier_offsets(starts, width, n_outliers, patch_size)
    block_idx = np.repeat(np.arange(len(starts)), n_outliers)
    high_bits = np.zeros(len(patch_offsets), "<u4")
    for byte in range(patch_size.max(initial=0)):
        has_byte = patch_size[block_idx] > byte
        high_bits[has_byte] |= (
            data[patch_offsets[has_byte] + 1 + byte].astype("<u4") << 8 * byte
        )
    residuals[block_idx, data[patch_offsets]] |= high_bits << width[block_idx].astype(
        "<u4"
    )
    return (residuals + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i : i + length]``."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _pack_bits(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Pack each block's low bits into bytes. Every 32 values occupy ``bits`` 32-bit words."""
    values = np.ascontiguousarray(blocks.reshape(-1, 32).T) & np.uint32((1 << bits) - 1)
    words = np.zeros((bits, values.shape[1]), "<u4")
    for position, value in enumerate(values):
        word, shift = divmod(position * bits, 32)
        words[word] |= value << shift
        if shift + bits > 32:
            words[word + 1] |= value >> 32 - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(payloads: np.ndarray, bits: int) -> np.ndarray:
    """Unpack bytes into blocks of values. Inverse of ``_pack_bits``."""
    words = np.ascontiguousarray(payloads.ravel().view("<u4").reshape(-1, bits).T)
    values = np.empty((32, words.shape[1]), "<u4")
    for position in range(32):
        word, shift = divmod(position * bits, 32)
        values[position] = words[word] >> shift
        if shift + bits > 32:
            values[position] |= words[word + 1] << 32 - shift
    return (values & np.uint32((1 << bits) - 1)).T.reshape(-1, BLOCK_SIZE)


def _outlier_offsets(
    starts: np.ndarray,
    width: np.ndarray,
    n_outliers: np.ndarray,
    patch_size: np.ndarray,
) -> np.ndarray:
    patch_starts = starts + _HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width
    return np.repeat(patch_starts, n_outliers) + concat_ranges(
        0, n_outliers
    ) * np.repeat(1 + patch_size, n_outliers)
