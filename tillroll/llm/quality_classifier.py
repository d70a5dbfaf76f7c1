"""Text quality classifier based on learned subword embeddings.

Each hashed word, word bigram and character n-gram has an embedding. A text is represented by the
mean of its embeddings, which a softmax layer maps to low- and high-quality probabilities. Both
layers are trained with SGD on a bounded sample; all texts are then scored without a shuffle.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ngrams import NgramHasher
from tillroll.llm.tasks import with_kernel_columns, apply_kernel, sanitise_text
from tillroll.llm.training import (
    SampleLimits,
    build_examples,
    collect_labelled_sample,
    iter_training_steps,
    softmax,
)

DEFAULT_QUALITY_THRESHOLD = 0.7

_HASHER = NgramHasher(orders=(1, 2, 3))

# The biases are updated on every example, so they use a lower learning rate than the embeddings.
_BIAS_LEARNING_RATE_SCALE = 0.01


@dataclass
class SubwordClassifier:
    """Binary classifier with one embedding per hash bucket and a linear output layer."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: list[int],
        embedding_dim: int = 8,
        epochs: int = 3,
        learning_rate: float = 0.5,
        seed: int = 0,
    ) -> Self:
        """Minimise cross-entropy with SGD, normalising updates for text length."""
        rng = np.random.default_rng(seed)
        vectors = np.zeros((_HASHER.buckets, embedding_dim), np.float32)
        output = rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(
            np.float32
        )
        bias = np.zeros(2, np.float32)
        for example, step_size in iter_training_steps(
            build_examples(_HASHER, texts, labels), epochs, learning_rate, rng
        ):
            embeddings = vectors.take(example.buckets, axis=0)
            hidden = example.shares @ embeddings
            error = softmax(output @ hidden + bias)
            error[example.label] -= 1
            vectors[example.buckets] = embeddings - np.outer(
                example.direction(), step_size * error @ output
            )
            output -= np.outer(step_size * error, hidden) / (1 + hidden @ hidden)
            bias -= _BIAS_LEARNING_RATE_SCALE * step_size * error
        return cls(vectors, output, bias)

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        # The output layer is linear, so it can be applied to the embeddings before mean pooling.
        return self.output @ self.vectors.T

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        logits, n_words = _HASHER.means(texts, self._bucket_logits)
        return [softmax(logits + self.bias)[:, 1] * (n_words > 0)]


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
) -> SubwordClassifier:
    """Train on the texts labelled 0 or 1. If there are none, every non-blank text scores 0.5."""
    valid_labels = labels.where(F.col(label_col).isin(0, 1))
    return SubwordClassifier.fit(
        *collect_labelled_sample(docs, valid_labels, label_col, sample_limits)
    )


def score_quality(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full ``text``, so identical texts score the same regardless of id.
    Null, empty and blank texts score 0. Existing columns with these names are overwritten.
    """
    scored = with_kernel_columns(docs, sanitise_text(), model, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_high_quality(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Filter to the rows for which ``score_quality`` predicts 1, leaving the columns unchanged."""
    scores = apply_kernel(docs.sparkSession, sanitise_text(), model, "score double")
    return docs.where(scores["score"] >= threshold)
