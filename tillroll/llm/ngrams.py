"""Hashed word and character n-gram features for the text classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.ragged import RaggedArray, splitmix64
from tillroll.llm.tasks import iter_slices
from tillroll.llm.words import SPACE, case_folding, distinct, hash_rows, split_words

# Fibonacci hashing: an odd multiplier near 2^32 / golden ratio spreads keys over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Training hashes words without deduplicating them first, so it uses smaller batches.
_TRAINING_SLICE = 1 << 17


@dataclass(frozen=True)
class NgramHasher:
    """Hashes words, word bigrams and within-word character n-grams into buckets.

    ``letters_only`` lowercases words and strips non-letters. Repeat occurrences of bigrams within
    a text share one bucket, so that a model can learn repetition regardless of content.
    """

    orders: tuple[int, ...]
    bits: int = 18
    word_pairs: bool = True
    letters_only: bool = False

    @property
    def buckets(self) -> int:
        return (1 << self.bits) + 1

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their n-gram counts."""
        for batch in iter_slices(texts, _TRAINING_SLICE):
            words = split_words(texts[batch])
            grams, hashes = self._word_grams(words.values)
            grams_by_text = RaggedArray(grams.values, grams.offsets[words.offsets])
            for word_grams, bigrams in zip(
                grams_by_text, self._pairs(RaggedArray(hashes, words.offsets))
            ):
                buckets, counts = np.unique(
                    np.concatenate([word_grams, bigrams]), return_counts=True
                )
                yield buckets, counts.astype(np.float32)

    def means(
        self, texts: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean n-gram weight for each row of ``weights``, and its word count.

        A text without n-grams has means of zero. Each distinct word is hashed and summed once.
        """
        words = split_words(texts)
        vocabulary, vocab_idx = distinct(words.values)
        grams, hashes = self._word_grams(vocabulary)
        bigrams = self._pairs(RaggedArray(hashes.take(vocab_idx), words.offsets))
        gram_counts = grams.lengths.take(vocab_idx)
        totals = [
            words.sums(
                grams.sums(row.take(grams.values), np.float32).take(vocab_idx),
                np.float64,
            )
            + bigrams.sums(row.take(bigrams.values), np.float64)
            for row in weights
        ]
        n_grams = np.maximum(words.sums(gram_counts) + bigrams.lengths, 1)
        return np.stack(totals, axis=1) / n_grams[:, None], words.sums(gram_counts > 0)

    def _word_grams(self, words: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the buckets for each word and its space-padded n-grams, and the word hashes."""
        chars = RaggedArray.of_code_points(words)
        if self.letters_only:
            folded = case_folding(with_digits=False).take(chars.values)
            chars = RaggedArray(folded, chars.offsets).where(folded != SPACE)
        hashes = hash_rows(chars)
        non_empty = chars.lengths > 0
        boundaries = np.column_stack([chars.offsets[:-1], chars.offsets[1:]])[
            non_empty
        ].ravel()
        padded_chars = np.insert(chars.values, boundaries, SPACE)
        padded_words = RaggedArray.of_lengths(
            padded_chars, chars.lengths + 2 * non_empty
        )

        # One row per character for the n-grams starting there. A word's first row also holds the
        # whole-word bucket.
        buckets = np.full((len(padded_chars), len(self.orders) + 1), -1, np.int32)
        buckets[padded_words.offsets[:-1][non_empty], -1] = hashes[
            non_empty
        ] >> np.uint64(64 - self.bits)
        running_hash = np.ones(len(padded_chars), np.uint32)
        remaining = padded_words.remaining()
        for order in range(1, max(self.orders) + 1):
            running_hash = (
                running_hash ^ running_hash >> 15 ^ np.roll(padded_chars, 1 - order)
            ) * _HASH_MULTIPLIER
            if order in self.orders:
                bucket = (running_hash >> 32 - self.bits).view(np.int32)
                buckets[:, self.orders.index(order)] = np.where(
                    remaining >= order, bucket, -1
                )
        grams = RaggedArray(buckets.ravel(), padded_words.offsets * buckets.shape[1])
        return grams.where(grams.values >= 0), hashes

    def _pairs(self, hashes: RaggedArray) -> RaggedArray:
        """Return the word bigram buckets for each text."""
        if not self.word_pairs:
            return RaggedArray(np.empty(0, np.int32), np.zeros_like(hashes.offsets))
        keys = splitmix64(splitmix64(hashes.values) + np.roll(hashes.values, -1))
        bigrams = RaggedArray(keys, hashes.offsets).where(hashes.remaining() > 1)
        bigrams.sort_rows()
        buckets = (bigrams.values >> np.uint64(64 - self.bits)).astype(np.int32)
        buckets[bigrams.repeats()] = self.buckets - 1
        return RaggedArray(buckets, bigrams.offsets)
