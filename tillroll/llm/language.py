"""Bayesian language identification from text and source metadata.

A language's posterior is the product of four factors: the likelihoods of the text under an n-gram
model, of the language declared in the markup and of the country-code TLD, and a prior from other
texts on the same host. Each host's prior is smoothed towards its site's, which is smoothed towards
the corpus's. The n-gram model dominates for long texts, while metadata disambiguates short ones.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ngrams import NgramHasher
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.tasks import with_kernel_columns, sanitise_text
from tillroll.llm.training import SampleLimits, collect_labelled_sample
from tillroll.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 250

# Country-code TLDs, grouped by the majority language of their sites.
COUNTRY_TLDS = {
    "en": ("uk", "us", "au", "nz", "ie"),
    "de": ("de", "at"),
    "fr": ("fr",),
    "es": ("es", "mx", "ar", "cl", "pe", "cr", "gt"),
    "it": ("it",),
    "pt": ("pt", "br"),
    "nl": ("nl",),
    "pl": ("pl",),
    "ru": ("ru",),
    "ja": ("jp",),
    "zh": ("cn", "tw"),
}

_HASHER = NgramHasher(orders=(2, 3), bits=17, word_pairs=False, letters_only=True)
_UNSEEN_SHARE = 0.1


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of evidence.

    ``declared`` and ``suffix`` are the probabilities that the markup and the TLD indicate the
    correct language. ``prior_texts`` is the pseudo-count for smoothing hosts towards their site,
    and sites towards the corpus. ``surprise`` is the fraction of the prior that is distributed
    uniformly, so that no host gives a language zero probability.
    """

    declared: float = 0.95
    suffix: float = 0.7
    prior_texts: float = 5.0
    surprise: float = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities per language. The last entry represents all unknown languages."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[str]) -> Self:
        """Estimate n-gram probabilities per language, reserving some mass for unseen n-grams."""
        languages = (*sorted(set(labels)), UNDETERMINED)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        counts = np.zeros((len(languages), _HASHER.buckets), np.float32)
        counts[-1] = 1
        for (buckets, bucket_counts), label in zip(_HASHER.counts(texts), labels):
            counts[languages.index(label), buckets] += bucket_counts
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages, np.log((1 - _UNSEEN_SHARE) * probs + _UNSEEN_SHARE * probs[-1])
        )

    def __call__(self, texts: pa.Array) -> list:
        means, n_words = _HASHER.means(texts, self.log_chances)
        # N-grams overlap and words repeat, so scale the evidence sublinearly with text length.
        evidence = means * np.sqrt(n_words)[:, None]
        scores = RaggedArray.of_lengths(
            evidence.ravel(), np.full(len(texts), len(self.languages))
        )
        return [scores.to_lists(), n_words > 0]


def train_language_model(
    docs: DataFrame, label: str = "lang", limits: SampleLimits = SampleLimits(docs=2000)
) -> LanguageModel:
    """Train on a sample that is roughly balanced across the languages in the ``label`` column."""
    labelled = docs.where(~F.col(label).isin("", UNDETERMINED))
    return LanguageModel.fit(
        *collect_labelled_sample(docs, labelled, label, limits, balanced=True)
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keys: Sequence[Column | str],
    text: Column | str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.5,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Return ``keys``, ``language``, ``confidence``, ``text_language`` and ``kept`` for each row.

    ``text_language`` is the prediction from the text alone. A row is kept if it reaches
    ``min_confidence`` and its language is in ``accepted``, which defaults to all known languages.
    A model with no known languages keeps every text that contains a letter.

    Texts are read once, in full, and never shuffled. A text that is null, has no letters or matches
    no known language is labelled ``und``. A null declared language is ignored, and null hosts are
    treated as one host. Ties between languages are broken alphabetically. Duplicate rows each
    contribute to the priors and are each returned. Other columns are ignored.
    """
    null_string = F.lit(None).cast("string")
    languages = model.languages
    df = df.select(
        F.struct(*keys).alias("key"),
        sanitise_text(text).alias("text"),
        (null_string if declared is None else declared).alias("declared"),
        _normalise_host(null_string if host is None else host).alias("host"),
    )
    df = with_kernel_columns(
        df, F.col("text"), model, "by_text array<double>, has_letters boolean"
    )
    markup_scores = _hint_log_likelihoods(
        F.col("declared"), languages, weights.declared
    )
    df = df.withColumn("evidence", _add_arrays(F.col("by_text"), markup_scores))
    df = df.withColumn("vote", _softmax(F.col("evidence")))
    text_language = _most_likely_language(F.col("by_text"), languages).alias(
        "text_language"
    )
    df = df.select("key", "host", "has_letters", "evidence", "vote", text_language)
    df = materialize(df, "language-evidence")

    priors = materialize(
        _host_language_counts(df, len(languages), weights), "host-priors"
    )
    df = df.join(priors, "host", "left")
    # Leave-one-out prior: subtract the row's own vote to avoid double-counting its evidence.
    prior = _normalise_weights(_subtract_arrays_clamped(F.col("counts"), F.col("vote")))
    min_prob = weights.surprise / len(languages)
    log_prior = F.transform(
        prior, lambda prob: F.log((1 - weights.surprise) * prob + min_prob)
    )
    tld_hint = _tld_language(F.col("host"))
    tld_scores = _bind_once(
        tld_hint, lambda hint: _hint_log_likelihoods(hint, languages, weights.suffix)
    )
    logits = _add_arrays(F.col("evidence"), _add_arrays(log_prior, tld_scores))
    df = df.withColumn("posterior", _softmax(logits))

    language = _most_likely_language(F.col("posterior"), languages)
    confidence = F.when(F.col("has_letters"), F.array_max("posterior")).otherwise(0.0)
    accepted_languages = list(
        (languages[:-1] or languages) if accepted is None else accepted
    )
    is_accepted = (
        F.col("has_letters")
        & language.isin(accepted_languages)
        & (confidence >= min_confidence)
    )
    return df.select(
        "key.*",
        language.alias("language"),
        confidence.alias("confidence"),
        "text_language",
        is_accepted.alias("kept"),
    )


def _host_language_counts(
    df: DataFrame, n_languages: int, weights: EvidenceWeights
) -> DataFrame:
    """Return soft language counts per host, smoothed with pseudo-counts from the rest of its site."""
    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(n_languages)))
    hosts = df.where("has_letters").groupBy("host").agg(vote_sums.alias("vote"))
    hosts = materialize(
        hosts.withColumn("site", _registered_domain(F.col("host"))), "host-votes"
    )
    sites = materialize(
        hosts.groupBy("site").agg(vote_sums.alias("site_vote")), "site-votes"
    )
    corpus_counts = np.array(
        [1 + (count or 0) for count in hosts.agg(vote_sums).first()[0]]
    )
    pseudo_counts = F.lit(
        (weights.prior_texts * corpus_counts / corpus_counts.sum()).tolist()
    )
    site_prior = _normalise_weights(
        _add_arrays(
            _subtract_arrays_clamped(F.col("site_vote"), F.col("vote")), pseudo_counts
        )
    )
    counts = F.zip_with(
        "vote", site_prior, lambda count, prob: count + weights.prior_texts * prob
    )
    return hosts.join(sites, "site").select("host", counts.alias("counts"))


def _normalise_host(host: Column) -> Column:
    """Lowercase a host and strip any user info, port and trailing dot."""
    return F.coalesce(
        F.regexp_replace(F.lower(host), r"^.*@|\.?:\d*$|\.$", ""), F.lit("")
    )


def _registered_domain(host: Column) -> Column:
    """Return a host's last two labels, or three under a public suffix such as ``co.uk``."""
    has_compound_suffix = host.rlike(r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    last_three, last_two = (
        F.substring_index(host, ".", -n_labels) for n_labels in (3, 2)
    )
    return F.when(has_compound_suffix, last_three).otherwise(last_two)


def _tld_language(host: Column) -> Column:
    pairs = [(tld, language) for language, tlds in COUNTRY_TLDS.items() for tld in tlds]
    language_by_tld = F.create_map(*(F.lit(code) for pair in pairs for code in pair))
    return F.try_element_at(
        language_by_tld, F.regexp_extract(host, r"\.([a-z]{2})$", 1)
    )


def _hint_log_likelihoods(
    hint: Column, languages: Sequence[str], reliability: float
) -> Column:
    """Return a hint's log-likelihood per language, up to a constant. A null hint gives zeros."""
    weight = log(reliability * max(len(languages) - 1, 1) / (1 - reliability))
    known_languages = list(languages[:-1])
    matches = [
        *(hint == language for language in known_languages),
        ~hint.isin(known_languages),
    ]
    return F.array(*(F.when(match, weight).otherwise(0.0) for match in matches))


def _most_likely_language(scores: Column, languages: Sequence[str]) -> Column:
    position = _bind_once(
        scores, lambda values: F.array_position(values, F.array_max(values))
    )
    best_language = F.element_at(F.lit(list(languages)), position.cast("int"))
    return F.when(F.col("has_letters"), best_language).otherwise(UNDETERMINED)


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _subtract_arrays_clamped(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: F.greatest(x - y, F.lit(0.0)))


def _normalise_weights(weights: Column) -> Column:
    """Scale an array so that it sums to one."""

    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return _bind_once(
            total, lambda divisor: F.transform(values, lambda x: x / divisor)
        )

    return _bind_once(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        max_logit = F.array_max(values)
        return _bind_once(
            max_logit, lambda shift: F.transform(values, lambda x: F.exp(x - shift))
        )

    return _normalise_weights(_bind_once(logits, exponentiate))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a variable so Spark does not re-evaluate it at each reference in a lambda."""
    return F.transform(F.array(value), func)[0]
