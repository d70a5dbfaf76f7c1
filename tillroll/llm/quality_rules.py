"""Quality filtering with count-based heuristics, then fixed thresholds on a calibrated score.

The score comes from a logistic regression on hashed word and character n-grams. Platt scaling on
held-out examples calibrates it to a probability, so the thresholds remain valid when the model is
retrained.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ngrams import NgramHasher
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.tasks import with_kernel_columns, sanitise_text
from tillroll.llm.training import (
    SampleLimits,
    build_examples,
    collect_labelled_sample,
    iter_training_steps,
    sigmoid,
)
from tillroll.llm.words import distinct, is_whitespace, split_words

_HASHER = NgramHasher(orders=(1, 3))
_CALIBRATION_STRIDE = 5

# Byte lookup table for symbols typical of markup and spam.
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for keeping a text and for grading it as high quality."""

    min_words: int = 50
    max_repeated_percent: int = 50
    keep_from: float = 0.5
    high_from: float = 0.9


@dataclass(frozen=True)
class NgramRegression:
    """Per-bucket weights, plus the slope and intercept mapping a text's mean weight to log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: list[int],
        epochs: int = 6,
        learning_rate: float = 4.0,
        seed: int = 0,
    ) -> Self:
        """Train with SGD on a stratified 80% split and calibrate on the remaining 20%."""
        train_set = sorted(
            build_examples(_HASHER, texts, labels), key=lambda example: example.label
        )
        calibration_set = train_set[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        del train_set[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        weights = np.zeros(_HASHER.buckets, np.float32)
        for example, step_size in iter_training_steps(
            train_set, epochs, learning_rate, np.random.default_rng(seed)
        ):
            bucket_weights = weights.take(example.buckets)
            error = sigmoid(example.shares @ bucket_weights) - example.label
            weights[example.buckets] = (
                bucket_weights - step_size * error * example.direction()
            )
        margins = np.array(
            [example.shares @ weights[example.buckets] for example in calibration_set]
        )
        return cls(
            weights,
            *platt_scaling(
                margins, np.array([example.label for example in calibration_set])
            ),
        )

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1, or 0 for a text with no words."""
        margins, n_words = _HASHER.means(texts, self.weights[None])
        return sigmoid(self.slope * margins[:, 0] + self.intercept) * (n_words > 0)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        return [*text_counts(texts), self.probability(texts)]


def train_quality_regression(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
) -> NgramRegression:
    """Train on the texts labelled 0 or 1. If there are none, only the heuristics reject texts."""
    valid_labels = labels.where(F.col(label_col).isin(0, 1))
    return NgramRegression.fit(
        *collect_labelled_sample(docs, valid_labels, label_col, sample_limits)
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramRegression,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``text_counts`` columns, ``probability``, ``base_failed``, ``kept`` and ``grade``.

    ``base_failed`` flags too few words or too many repeated words. ``grade`` is ``rejected``,
    ``fair`` or ``high``. Each row is evaluated independently on its full text. Null and empty texts
    have zero counts and fail. Existing columns with these names are overwritten.
    """
    scored = with_kernel_columns(
        docs, sanitise_text(), model, f"{_COUNTS_SCHEMA}, probability double"
    )
    n_words = F.col("n_words")
    probability = F.col("probability")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    is_kept = ~base_failed & (probability >= thresholds.keep_from)
    grade = (
        F.when(~is_kept, "rejected")
        .when(probability < thresholds.high_from, "fair")
        .otherwise("high")
    )
    return scored.withColumns(
        {"base_failed": base_failed, "kept": is_kept, "grade": grade}
    )


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """Count words, word characters, symbols, duplicate lines and repeated-trigram words per text."""
    text_bytes = RaggedArray.of_bytes(texts)
    words = split_words(texts)
    is_word_char = ~is_whitespace(text_bytes.values) & (
        (text_bytes.values & 0xC0) != 0x80
    )
    return [
        words.lengths,
        text_bytes.sums(is_word_char),
        text_bytes.sums(_IS_SYMBOL.take(text_bytes.values)),
        _count_duplicate_lines(texts),
        _count_repeated_trigram_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n")
    line_bytes = RaggedArray.of_bytes(lines.flatten())
    unique_lines, line_ids = distinct(lines.flatten())
    keys = pc.list_parent_indices(lines).to_numpy() * len(unique_lines) + line_ids
    keys = np.sort(keys[line_bytes.sums(~is_whitespace(line_bytes.values)) > 0])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(unique_lines), minlength=len(texts)
    )


def _count_repeated_trigram_words(words: RaggedArray) -> np.ndarray:
    """Count words in repeated trigrams. Trigram ids are built from word ids, so none collide."""
    vocabulary, word_ids = distinct(words.values)
    starts = np.flatnonzero(words.remaining() >= 3)
    vocab_size = len(vocabulary)
    first_word_keys = words.owners()[starts] * vocab_size + word_ids[starts]
    _, bigram_ids = distinct(first_word_keys * vocab_size + word_ids[starts + 1])
    _, trigram_ids = distinct(
        bigram_ids.astype(np.int64) * vocab_size + word_ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return words.sums(in_repeated_trigram)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping margins to log-odds (the identity if a class is missing).

    Targets are smoothed away from 0 and 1 to keep the fit finite on perfectly separable data.
    """
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    if not (n_positive and n_negative):
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    # Use an upper bound on the Hessian of the loss, so the updates cannot overshoot.
    update_matrix = np.linalg.pinv(design.T @ design / 4) @ design.T
    for _ in range(2000):
        coefficients -= update_matrix @ (sigmoid(design @ coefficients) - targets)
    return float(coefficients[0]), float(coefficients[1])
