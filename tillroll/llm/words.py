"""Split batches of texts into words and cache per-word computations."""

import sys
from array import array
from collections.abc import Callable, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.ragged import RaggedArray, splitmix64, concat_ranges

SPACE = ord(" ")


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array, also_before: np.ndarray | None = None) -> RaggedArray:
    """Split each text into words on whitespace and before the byte positions in ``also_before``."""
    data = RaggedArray.of_bytes(texts)
    is_word_byte = ~is_whitespace(data.values)
    is_boundary = np.ones(len(is_word_byte) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[data.offsets] = True
    if also_before is not None:
        is_boundary[also_before] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_word_byte[boundaries[:-1]]
    words = RaggedArray.of_lengths(
        data.values[is_word_byte], np.diff(boundaries)[is_word]
    )
    return RaggedArray(
        words.to_binary(), np.searchsorted(boundaries[:-1][is_word], data.offsets)
    )


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_rows(rows: RaggedArray) -> np.ndarray:
    """Compute a 64-bit hash of each row of bytes or code points."""
    positions = concat_ranges(0, rows.lengths).view(np.uint64)
    return rows.sums(splitmix64(positions << np.uint64(32) | rows.values), np.uint64)


@cache
def case_folding(with_digits: bool) -> np.ndarray:
    """Build a lowercase lookup table indexed by code point.

    Letters, marks and, if ``with_digits`` is set, digits are kept. Everything else maps to a space.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = SPACE
    return np.concatenate(
        [
            _normalize_code_points(plane, with_digits)
            for plane in code_points.reshape(-1, 1 << 16)
        ]
    )


def _normalize_code_points(code_points: np.ndarray, with_digits: bool) -> np.ndarray:
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    characters = RaggedArray(data, offsets).to_binary().cast(pa.large_string())
    is_word_char = pc.match_substring_regex(
        characters, r"[\pL\pM\pN]" if with_digits else r"[\pL\pM]"
    )
    lowercase = RaggedArray.of_code_points(pc.utf8_lower(characters)).values
    return np.where(
        is_word_char.to_numpy(zero_copy_only=False), lowercase, np.uint32(SPACE)
    )


def to_list(strings: pa.Array) -> list:
    """Convert Arrow strings to a Python list without creating an Arrow scalar per element."""
    return strings.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """A memoised per-word function, evaluated once for each distinct word in a batch.

    Results for the first ``capacity`` short words are also cached across batches, which quickly
    covers the frequent words. Each entry takes about 150 bytes.
    """

    LONGEST_KEPT = 32

    def __init__(
        self,
        compute: Callable[[list[bytes]], list],
        result_type: pa.DataType,
        precomputed: Mapping[bytes, object] | None = None,
        capacity: int = 75_000,
    ):
        self._compute = compute
        self._type = result_type
        self._capacity = capacity
        self._known = dict(precomputed or {})

    def __call__(self, words: pa.Array) -> pa.Array:
        vocabulary, indices = distinct(words)
        keys = to_list(vocabulary)
        results = list(map(self._known.get, keys))
        misses = [index for index, result in enumerate(results) if result is None]
        has_capacity = len(self._known) < self._capacity
        if misses:
            for index, result in zip(
                misses, self._compute([keys[index] for index in misses])
            ):
                results[index] = result
                if has_capacity and len(keys[index]) <= self.LONGEST_KEPT:
                    self._known[keys[index]] = result
        return pa.array(results, self._type).take(indices)


def pack_ids(token_ids: list[int]) -> bytes:
    """Pack a word's token ids into bytes for compact caching."""
    return array("i", token_ids).tobytes()


def concat_token_ids(words: RaggedArray, packed_ids: pa.Array) -> RaggedArray:
    """Concatenate packed per-word token ids into one sequence per text."""
    data = RaggedArray.of_bytes(packed_ids)
    return RaggedArray(data.values.view(np.int32), data.offsets[words.offsets] // 4)
