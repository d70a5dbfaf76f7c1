"""Test the q-gram filter against full alignment. Benchmark items and their edits are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_df,
    random_text,
    stored,
)
from tillroll.llm import decontamination, queries
from tillroll.llm.decontamination import (
    PassageIndex,
    MatchTolerance,
    contamination_report,
    find_contamination,
    normalise_texts,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = (
    "Which river flows through the old town of Zürich, and into which does it drain?"
)


def substring_edit_distance(passage: np.ndarray, text: np.ndarray) -> int:
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for character in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text != character))
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return costs.min()


def apply_char_edits(text: str, edits: int, rng: random.Random) -> str:
    delete_lengths, insertions = rng.choice(
        [([1], [""]), ([0], ["x"]), ([0, 1], ["", "x"])]
    )
    for _ in range(edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(insertions)
            + text[position + rng.choice(delete_lengths) :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
def test_qgram_filter_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    items = [
        random_text(seed, n_words) for seed, n_words in enumerate([5, 9, 14, 20, 30])
    ] + ["ka " * 30]
    texts = []
    for seed in range(100, 250):
        item = rng.choice(items)
        prefix, suffix = (
            random_text(seed * multiplier, rng.randrange(4)) for multiplier in (2, 3)
        )
        texts.append(
            prefix + apply_char_edits(item, rng.randrange(len(item) // 5), rng) + suffix
        )
    index = PassageIndex(pa.array(range(len(items))), pa.array(items), MatchTolerance())
    normalised, _ = normalise_texts(pa.array(texts))
    expected = [
        [doc_idx, passage_idx, edits]
        for doc_idx, text in enumerate(normalised)
        for passage_idx, passage in enumerate(index.passages)
        if (edits := substring_edit_distance(passage, text))
        <= index.budgets[passage_idx]
    ]
    assert index.occurrences(normalised)[:3].T.tolist() == expected
    assert 50 < len({doc_idx for doc_idx, _, _ in expected}) < 140


@pytest.mark.parametrize("chars_per_pass", [300, 1_000_000])
def test_detects_exact_reformatted_edited_and_partial_quotes(spark, chars_per_pass):
    long_item = random_text(7, 80, "bi du fo ga hu")
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "the same twice"),
    ]
    texts = [
        f"Intro. {QUESTION} Outro. {QUESTION}",
        QUESTION.upper().replace(" ", " **\n"),
        QUESTION.replace("old", "odl").replace("river", "rivers"),
        f"{LONG_TEXTS[0]} {long_item[100:230]}",
        QUESTION[:40],
        QUESTION[40:],
        " ".join(reversed(QUESTION.split())),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, "item_id", "matches", "key", "n_items")
    matches_df = find_contamination(
        docs, create_df(spark, items, BENCHMARK_SCHEMA), chars_per_pass=chars_per_pass
    )
    actual = collect_sorted(matches_df)
    assert [(row["doc_id"], row["item_id"], row["edits"]) for row in actual] == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 1, 3),
        (3, None, 0),
    ]
    assert texts[0][actual[0]["start"] : actual[0]["stop"]] == QUESTION[:-1]
    report = collect_sorted(contamination_report(docs, matches_df))
    assert [row["n_items"] for row in report] == [1] * 4 + [0] * (len(texts) - 4)


def test_handles_empty_tables_null_ids_and_duplicate_rows(spark):
    docs = create_df(spark, [(None, QUESTION)] * 2, "doc_id long, text string")
    benchmark = create_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    assert find_contamination(docs, benchmark.limit(0)).collect() == []
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    report = contamination_report(docs, find_contamination(docs, benchmark))
    assert list(map(tuple, report.collect())) == [(None, True, 1, 1)] * 2


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    benchmark = stored(sample_dir, "benchmark")["text"].to_pylist()
    items = [text.lower().rstrip(".") for text in benchmark]
    texts = stored(sample_dir, "documents")["text"].to_pylist()
    expected_flags = [any(item in text.lower() for item in items) for text in texts]
    actual = collect_sorted(queries.benchmark_contamination(spark, sample_dir))
    assert [row["contaminated"] for row in actual] == expected_flags and any(
        expected_flags
    )
