"""Check that quality counts are exact and both models are accurate on held-out documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted,
    documents,
    create_df,
    random_text,
    stored,
)
from tillroll.llm import queries
from tillroll.llm.ngrams import NgramHasher
from tillroll.llm.quality_classifier import (
    SubwordClassifier,
    keep_high_quality,
    score_quality,
    train_quality_classifier,
)
from tillroll.llm.quality_rules import (
    NgramRegression,
    apply_quality_rules,
    platt_scaling,
    text_counts,
    train_quality_regression,
)
from tillroll.llm.tables import read_table
from tillroll.llm.training import (
    SampleLimits,
    is_held_out,
    collect_labelled_sample,
    sigmoid,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def spam_text(seed: int) -> str:
    """Generate low-quality text by inserting symbols between random words."""
    return random_text(seed, 80).replace(" ", "$$$ ")


def fit_model(model_cls):
    texts = [random_text(seed, 80) for seed in range(30)] + [
        spam_text(seed) for seed in range(30, 60)
    ]
    return model_cls.fit(pa.array(texts), [1] * 30 + [0] * 30)


def counted_by_hand(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def collect_held_out_pairs(rows: list[dict], data_dir: str, column: str) -> np.ndarray:
    labels = {
        row["doc_id"]: row["quality"] for row in stored(data_dir, "labels").to_pylist()
    }
    held_out_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    pairs = [
        (row[column], labels[row["doc_id"]])
        for row in held_out_rows
        if row["doc_id"] in labels
    ]
    return np.array(pairs).T


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab  \n\n\r#\u00e9\xa0", max_size=60) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_text_counts_match_reference_implementation(texts):
    assert list(zip(*text_counts(pa.array(texts)))) == list(map(counted_by_hand, texts))


@pytest.mark.parametrize("letters_only", [False, True])
def test_scoring_and_training_use_same_ngrams(letters_only):
    hasher = NgramHasher((1, 3, 5), bits=10, letters_only=letters_only)
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] + ["a b a b a b"])
    weights = (
        np.random.default_rng(0).normal(size=(2, hasher.buckets)).astype(np.float32)
    )
    expected = [
        weights[:, buckets] @ counts / max(counts.sum(), 1)
        for buckets, counts in hasher.counts(texts)
    ]
    np.testing.assert_allclose(hasher.means(texts, weights)[0], expected, atol=1e-4)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.4 * margins - 1)
    assert platt_scaling(margins, labels) == pytest.approx((0.4, -1), abs=0.06)


def test_rules_handle_edge_case_and_long_texts(spark):
    texts = [
        random_text(99, 50),
        random_text(99, 49),
        spam_text(98),
        random_text(97, 40) + " and" * 41,
        *LONG_TEXTS,
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS, "kept", "n_words", "probability")
    rows = collect_sorted(apply_quality_rules(docs, fit_model(NgramRegression)))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        counted_by_hand(text or "") for text in texts + EDGE_CASE_TEXTS
    ]
    assert [row["doc_id"] for row in rows if not row["base_failed"]] == [0, 2, 4]
    assert [row["doc_id"] for row in rows if row["kept"]] == [0, 4]
    assert all(row["kept"] == (row["grade"] != "rejected") for row in rows)


def test_classifier_handles_edge_case_and_long_texts(spark):
    model = fit_model(SubwordClassifier)
    texts = [
        random_text(99, 60),
        LONG_TEXTS[0],
        spam_text(98),
        random_text(97, 10) + " " + spam_text(96),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, "score", "predicted")
    rows = collect_sorted(score_quality(docs, model))
    assert [row["predicted"] for row in rows[:4]] == [1, 1, 0, 0]
    assert [row["score"] for row in rows[4:8]] == [0, 0, 0, 0]
    assert (
        all(0 <= row["score"] <= 1 for row in rows)
        and rows[9]["score"] == rows[10]["score"]
    )
    high_quality_rows = collect_sorted(keep_high_quality(docs, model))
    assert high_quality_rows == [
        doc for doc, row in zip(collect_sorted(docs), rows) if row["predicted"]
    ]


def test_models_handle_missing_labels_and_empty_input(spark):
    docs = create_df(
        spark,
        [(None, random_text(1, 60)), (1, random_text(2, 60))] * 2,
        "doc_id long, text string",
    )
    labels = create_df(
        spark, [(None, 1), (1, None), (1, 7), (2, 0)], "doc_id long, quality int"
    )
    classifier = train_quality_classifier(docs, labels)
    regression = train_quality_regression(docs.limit(0), labels)
    assert [row.score for row in score_quality(docs, classifier).collect()] == [0.5] * 4
    assert [row.kept for row in apply_quality_rules(docs, regression).collect()] == [
        True
    ] * 4
    assert score_quality(docs.limit(0), classifier).collect() == []
    assert apply_quality_rules(docs.limit(0), regression).collect() == []


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, ["x" * 5000] + [f"text {i:05d}" for i in range(1, 200)])
    labels = docs.select("doc_id", (F.col("doc_id") < 4).alias("is_rare"))

    def collect_sample(df, balanced=False, **limits):
        texts, sampled_labels = collect_labelled_sample(
            df, labels, "is_rare", SampleLimits(**limits), balanced
        )
        return texts.to_pylist(), sampled_labels

    assert collect_sample(docs, docs=20) == collect_sample(docs.repartition(5), docs=20)
    assert len(collect_sample(docs, total_bytes=305, text_bytes=100)[0]) == 30
    assert Counter(collect_sample(docs, balanced=True, docs=20)[1]) == {
        True: 4,
        False: 16,
    }


def test_rules_query_matches_sql_and_is_accurate_and_calibrated(
    spark, large_dir, small_dir
):
    assert_matches_sql(
        queries.quality_rule_verdicts(spark, small_dir), small_dir, "text_counts"
    )
    rows = collect_sorted(queries.quality_rule_verdicts(spark, large_dir))
    probability, label = collect_held_out_pairs(rows, large_dir, "probability")
    assert np.mean((probability >= 0.5) == label) >= 0.98
    assert abs(probability.mean() - label.mean()) < 0.01
    assert np.mean((probability - label) ** 2) < 0.01


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = collect_sorted(queries.quality_scores(spark, sample_dir))
    predicted, label = collect_held_out_pairs(rows, sample_dir, "predicted")
    assert predicted[label == 1].mean() >= 0.98 and predicted[label == 0].mean() <= 0.1
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_df, original_df = (
        queries.quality_scores(spark, str(path)) for path in (tmp_path, small_dir)
    )
    assert collect_sorted(flipped_df) == collect_sorted(original_df)
