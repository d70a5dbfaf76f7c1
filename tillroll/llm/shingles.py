"""Word shingle sets, MinHash signatures and exact set intersection sizes."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillroll.llm.ragged import RaggedArray, splitmix64
from tillroll.llm.words import distinct, hash_rows, split_words

SIGNATURE_LENGTH = 128
SIGNATURE_DTYPE = np.dtype("<u2")

SKETCH_SCHEMA = "n_shingles long, sum_a long, sum_b long, signature binary"

_PERMUTATIONS = (
    splitmix64(np.arange(SIGNATURE_LENGTH, dtype=np.uint64)).astype(np.uint32) | 1
)
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Shingler:
    """Converts a text to a set of 64-bit hashes of its shingles of ``words`` consecutive words.

    ASCII letters are lower-cased. A shorter text yields one shingle, or none if it has no words.
    """

    words: int

    def sets(self, texts: pa.Array) -> RaggedArray:
        tokens = split_words(pc.ascii_lower(texts))
        vocabulary, word_ids = distinct(tokens.values)
        word_hashes = hash_rows(RaggedArray.of_bytes(vocabulary)).take(word_ids)
        remaining = tokens.remaining()
        shingle_hashes = splitmix64(word_hashes)
        for offset in range(1, self.words):
            np.copyto(
                shingle_hashes,
                splitmix64(shingle_hashes + np.roll(word_hashes, -offset)),
                where=remaining > offset,
            )
        is_shingle_start = remaining >= self.words
        is_shingle_start[tokens.offsets[:-1][tokens.lengths > 0]] = True
        shingles = RaggedArray(shingle_hashes, tokens.offsets).where(is_shingle_start)
        shingles.sort_rows()
        return shingles.where(~shingles.repeats())

    def listed(self, texts: pa.Array) -> list[pa.Array]:
        """Return the shingle sets as lists of signed integers."""
        sets = self.sets(texts)
        return [RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()]

    def sketches(self, texts: pa.Array) -> list:
        """Return each set's size, two sums forming its 128-bit digest, and its MinHash signature."""
        sets = self.sets(texts)
        sums = [
            sets.sums(terms, np.uint64)
            for terms in (sets.values, splitmix64(sets.values))
        ]
        non_empty = sets.lengths > 0
        hashes32 = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1][non_empty]
        minhashes = np.zeros((len(sets), SIGNATURE_LENGTH), SIGNATURE_DTYPE)
        for i, permutation in enumerate(_PERMUTATIONS):
            minhashes[non_empty, i] = np.minimum.reduceat(
                hashes32 * permutation, starts
            )
        signatures = RaggedArray.of_lengths(
            minhashes.ravel(), np.full(len(sets), SIGNATURE_LENGTH)
        )
        return [
            sets.lengths,
            *(total.view(np.int64) for total in sums),
            signatures.to_binary(),
        ]


def meets_jaccard_threshold(
    intersection_size: Column | np.ndarray,
    union_size: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Return whether the Jaccard similarity for these sizes is at least ``threshold``."""
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets via binary matrix products."""
    _, shingle_ids = distinct(sets.values)
    is_shared = np.bincount(shingle_ids) > 1
    mask = is_shared[shingle_ids]
    rows = sets.owners()[mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    sizes = np.zeros((len(sets), len(sets)))
    n_shared = int(is_shared.sum())
    chunk_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += matrix @ matrix.T
    return sizes.astype(np.int64)
