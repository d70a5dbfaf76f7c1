"""Size-limited sampling of labelled texts, and the training schedule for gradient descent."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.ngrams import NgramHasher
from tillroll.llm.tasks import sanitise_text

_MIN_TRAINING_STEPS = 3000


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample, which is held in memory in a single process."""

    docs: int = 4000
    total_bytes: int = 16 << 20
    text_bytes: int = 256 << 10


@dataclass(frozen=True)
class Example:
    """A labelled text as a sparse vector of relative n-gram frequencies per hash bucket."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int

    def direction(self) -> np.ndarray:
        """Return the minimum-norm update that raises this example's mean bucket weight by one."""
        return self.shares / (self.shares @ self.shares)


def is_held_out(doc_id_col: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% holdout set."""
    return F.coalesce(F.crc32(F.col(doc_id_col).cast("string")) % 4 == 2, F.lit(False))


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    balanced: bool = False,
) -> tuple[pa.Array, list]:
    """Collect untruncated texts and their labels, sampled by ``doc_id`` hash up to ``limits``.

    Null ids, null labels and oversized texts are skipped. If an id has several labels, the smallest
    is used. ``balanced`` samples roughly equal counts per label, so rare labels are kept in full.
    """
    doc_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)).cast("double")
    if balanced:
        doc_labels = doc_labels.join(doc_labels.groupBy("label").count(), "label")
        sample_key = sample_key * F.col("count")
    sampled_labels = (
        doc_labels.select("doc_id", "label", sample_key.alias("draw"))
        .orderBy("draw")
        .limit(limits.docs)
    )

    sort_cols = ("draw", "doc_id", "text")
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitise_text())
        .where(F.octet_length("text") <= limits.text_bytes)
        .orderBy(*sort_cols)
        .limit(limits.docs)
    )
    cumulative_window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    texts = texts.withColumn(
        "bytes", F.sum(F.octet_length("text")).over(cumulative_window)
    )
    sample = (
        texts.where(F.col("bytes") <= limits.total_bytes)
        .select("text", "label")
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()


def build_examples(
    hasher: NgramHasher, texts: pa.Array, labels: list[int]
) -> list[Example]:
    """Convert labelled texts to training examples, skipping texts with no n-grams."""
    return [
        Example(buckets, counts / counts.sum(), int(label))
        for (buckets, counts), label in zip(hasher.counts(texts), labels)
        if len(buckets)
    ]


def iter_training_steps(
    examples: list[Example], epochs: int, learning_rate: float, rng: np.random.Generator
) -> Iterator[tuple[Example, float]]:
    """Yield (example, learning rate) pairs in shuffled epochs, with linear decay towards zero.

    Small training sets get extra epochs.
    """
    if not examples:
        return
    num_epochs = max(epochs, _MIN_TRAINING_STEPS // len(examples))
    indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(num_epochs)]
    )
    for step, index in enumerate(indices.tolist()):
        yield examples[index], learning_rate * (1 - step / len(indices))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
