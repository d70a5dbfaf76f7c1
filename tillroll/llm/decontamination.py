"""Benchmark contamination detection using approximate string matching.

Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space.
Benchmark items are split into overlapping passages so that partial quotes are also detected.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m - q + 1 - kq q-grams with the matched text, on k + 1 adjacent diagonals. Shared q-grams are
therefore counted in overlapping diagonal bands, and only bands that reach this threshold are
aligned. The filter has no false negatives, and the alignment removes all false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ragged import RaggedArray, concat_ranges, batch_spans
from tillroll.llm.tasks import with_kernel_columns, sanitise_text
from tillroll.llm.words import SPACE, case_folding
from tillroll.sources.scratch import create_temp_dir

_MATCH_FIELDS = ("item_id", "n_passages", "edits", "start", "stop")
_MATCHES_SCHEMA = (
    f"matches array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item.

    Items are split into passages of one to two times ``passage_chars`` characters, with 50%
    overlap. A passage's edit budget is ``edit_percent`` per cent of its length, rounded down and
    capped so that at least one q-gram stays intact. Items shorter than ``min_chars`` characters
    are skipped because they would match by chance.
    """

    passage_chars: int = 64
    edit_percent: int = 10
    min_chars: int = 24
    q: int = 8

    def __post_init__(self):
        if not 0 < self.q <= min(self.min_chars, self.passage_chars):
            raise ValueError("every passage must hold a q-gram")

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keys: Sequence[Column | str] = ("doc_id",),
    tolerance: MatchTolerance = MatchTolerance(),
    chars_per_pass: int = 4_000_000,
) -> DataFrame:
    """Return one row per document and benchmark item with at least one matching passage.

    Each row has the document's ``keys``, ``item_id``, the number of matches (``n_passages``), their
    minimum edit distance (``edits``), and the ``start`` and ``stop`` character offsets of the
    matched span, accurate to within the number of edits.

    Texts are searched in full without a shuffle. The broadcast index covers about
    ``chars_per_pass`` characters of the benchmark; larger benchmarks take multiple passes.

    Null and empty texts on either side never match. Benchmark items are deduplicated, while
    duplicate documents are each reported. Null ids are preserved. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    n_passes = max(
        ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / chars_per_pass), 1
    )
    texts = docs.select(F.struct(*keys).alias("key"), "text")
    temp_dir = create_temp_dir(spark, "leaks")
    for pass_idx in range(n_passes):
        batch = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_passes) == pass_idx
        ).toArrow()
        index = PassageIndex(
            *(column.combine_chunks() for column in batch.columns), tolerance
        )
        matches = with_kernel_columns(texts, sanitise_text(), index, _MATCHES_SCHEMA)
        matches = matches.select("key.*", F.inline_outer("matches")).where(
            F.col("n_passages") > 0
        )
        matches.write.parquet(f"{temp_dir}/{pass_idx}")
    return spark.read.schema(matches.schema).parquet(f"{temp_dir}/*")


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``first_item_id`` for each document.

    Rows with the same id get the same result. Null ids are treated as equal.
    """
    counts = matches.groupBy(F.col("doc_id").alias("leaky_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min("item_id").alias("first_item_id"),
    )
    joined = docs.select("doc_id").join(
        counts, F.col("doc_id").eqNullSafe(F.col("leaky_id")), "left"
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "first_item_id",
    )


def normalise_texts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the normalised texts and each character's offset in its original text."""
    code_points = RaggedArray.of_code_points(texts)
    folded = case_folding(with_digits=True).take(code_points.values)
    follows_word = np.zeros(len(folded) + 1, bool)
    follows_word[1:] = folded != SPACE
    follows_word[code_points.offsets] = False
    keep_idx = np.flatnonzero((folded != SPACE) | follows_word[:-1])
    normalised = RaggedArray(
        folded[keep_idx], np.searchsorted(keep_idx, code_points.offsets)
    )
    return normalised, keep_idx - np.repeat(
        code_points.offsets[:-1], normalised.lengths
    )


class PassageIndex:
    """Inverted q-gram index of benchmark passages. Call it on texts to get their matches."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, tolerance: MatchTolerance):
        self._item_ids, self._q = item_ids, tolerance.q
        self.passages, self.item_of = _split_into_passages(
            normalise_texts(texts)[0], tolerance
        )
        self._lengths = self.passages.lengths
        self.budgets = tolerance.budgets(self._lengths)
        self._needed = self._lengths - self._q + 1 - self.budgets * self._q
        # Each band is two strides wide, so any k + 1 adjacent diagonals fall within one band.
        self._stride_bits = int(self.budgets.max(initial=0)).bit_length()
        self._stride = 1 << self._stride_bits
        self._reach = int(self._lengths.max(initial=0)) + 4 * self._stride

        starts = np.flatnonzero(self.passages.remaining() >= self._q)
        self._slot_bits = min(len(starts).bit_length() + 5, 24)
        slots = self._slots(self.passages.values)[starts]
        starts = starts[np.argsort(slots)]
        self._gram_passage = self.passages.owners()[starts].astype(np.int32)
        self._gram_place = (starts - self.passages.offsets[self._gram_passage]).astype(
            np.int32
        )
        slot_counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._is_filled = slot_counts > 0
        self._first_gram = np.concatenate([[0], np.cumsum(slot_counts)]).astype(
            np.int32
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        normalised, source_offsets = normalise_texts(texts)
        doc, passage, edits, stop = self.occurrences(normalised)
        flat_start = normalised.offsets[doc] + np.maximum(
            stop - self._lengths[passage], 0
        )
        start = source_offsets[flat_start]
        stop = source_offsets[normalised.offsets[doc] + stop - 1] + 1

        item = self.item_of[passage]
        run_starts = np.flatnonzero(
            np.diff(doc * len(self._item_ids) + item, prepend=-1)
        )
        fields = [
            self._item_ids.take(item[run_starts]),
            np.diff(run_starts, append=len(doc)),
            np.minimum.reduceat(edits, run_starts),
            np.minimum.reduceat(start, run_starts),
            np.maximum.reduceat(stop, run_starts),
        ]
        matches = pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
        return [
            RaggedArray.of_lengths(
                matches, np.bincount(doc[run_starts], minlength=len(texts))
            ).to_lists()
        ]

    def occurrences(self, plain: RaggedArray) -> np.ndarray:
        """Return the best match per text and passage, as sorted (text, passage, edits, end) columns."""
        # Concatenate the texts with enough padding that no band or alignment can span two of them.
        padding = 4 * self._stride
        doc_starts = plain.offsets[:-1] + padding * np.arange(len(plain)) + self._reach
        buffer = np.zeros(
            len(plain.values) + padding * len(plain) + 2 * self._reach + self._q,
            np.uint32,
        )
        for start, code_points in zip(doc_starts.tolist(), plain):
            buffer[start : start + len(code_points)] = code_points

        matches = [np.empty((4, 0), np.int64)]
        for passage, diagonal in self._promising_bands(buffer):
            passage, edits, end = self._align(buffer, passage, diagonal)
            doc = (
                np.searchsorted(
                    doc_starts, end - self._lengths[passage] // 2, side="right"
                )
                - 1
            )
            stop = np.minimum(end - doc_starts[doc], plain.lengths[doc])
            matches.append(_select_best_matches(np.stack([doc, passage, edits, stop])))
        return _select_best_matches(np.concatenate(matches, axis=1))

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can only inflate the shared q-gram counts."""
        hashes = np.zeros(max(len(code_points) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> 32 - self._slot_bits

    def _promising_bands(
        self, buffer: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (passages, first diagonals) for bands that pass the q-gram count filter."""
        slots = self._slots(buffer)
        positions = np.flatnonzero(
            self._is_filled.take(slots) & (buffer[: len(slots)] > 0)
        )
        posting_starts = self._first_gram[slots[positions]]
        hits = self._first_gram[slots[positions] + 1] - posting_starts
        for start, stop in batch_spans(hits, _HITS_AT_ONCE):
            window = slice(
                start, np.searchsorted(positions, positions[stop - 1] + self._reach)
            )
            grams = concat_ranges(posting_starts[window], hits[window])
            diagonals = (
                np.repeat(positions[window], hits[window]) - self._gram_place[grams]
            )
            keys = (
                self._gram_passage[grams].astype(np.int64) << 32
                | diagonals >> self._stride_bits
            )
            stride_keys, counts = np.unique(keys, return_counts=True)
            counts[:-1] += counts[1:] * (np.diff(stride_keys) == 1)
            bands = stride_keys[counts >= self._needed[stride_keys >> 32]]
            for batch_start in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
                batch = bands[batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]
                yield batch >> 32, (batch & 0xFFFFFFFF) << self._stride_bits

    def _align(
        self, buffer: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return (passage, edits, end) for candidates that align within their edit budget.

        Computes the banded semi-global edit distance between a whole passage and any substring of
        the buffer, one row at a time across all bands. Each band is extended to lower diagonals
        because an alignment may start before its first shared q-gram.
        """
        band_offsets = np.arange(3 * self._stride, dtype=np.int32)[:, None]
        band_start = diagonal - self._stride
        costs = np.zeros((len(band_offsets), len(passage)), np.int32)
        matches, row = [], 0
        while len(passage):
            passage_chars = self.passages.values[self.passages.offsets[passage] + row]
            prev_costs = costs
            costs = costs + (buffer[band_start + row + band_offsets] != passage_chars)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            costs = np.minimum.accumulate(costs - band_offsets, axis=0) + band_offsets
            row += 1
            edits = costs.min(axis=0)
            within_budget = edits <= self.budgets[passage]
            finished = self._lengths[passage] == row
            if finished.any() or not within_budget.all():
                ends = band_start + row + costs.argmin(axis=0)
                matches.append(
                    np.stack([passage, edits, ends])[:, within_budget & finished]
                )
                active = within_budget & ~finished
                passage = passage[active]
                band_start = band_start[active]
                costs = costs[:, active]
        return np.concatenate(matches, axis=1)


def _split_into_passages(
    items: RaggedArray, tolerance: MatchTolerance
) -> tuple[RaggedArray, np.ndarray]:
    """Return the passages and their item indices. Alternate passages cover an item without overlap."""
    items = items.where((items.remaining() > 1) | (items.values != SPACE))
    n_halves = 2 * np.maximum(items.lengths // tolerance.passage_chars, 1)
    counts = np.where(items.lengths >= tolerance.min_chars, n_halves - 1, 0)
    item = np.repeat(np.arange(len(items)), counts)
    ordinal = concat_ranges(0, counts)
    start, stop = (
        items.lengths[item] * (ordinal + step) // n_halves[item] for step in (0, 2)
    )
    code_points = items.values[concat_ranges(items.offsets[item] + start, stop - start)]
    return RaggedArray.of_lengths(code_points, stop - start), item


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the match with the fewest edits per text and passage, breaking ties by earliest end.

    Each column of ``matches`` is (text, passage, edits, end).
    """
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]
