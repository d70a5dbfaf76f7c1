"""Test that each corpus pipeline stage removes only the documents it targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import collect_sorted, create_df, random_text
from tillroll.llm.tables import read_table, tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "kept",
    "language",
    "row_key",
    "id",
    "matches",
    "token_ids",
]

CLEAN_DOCS = {number: random_text(number, 120) for number in range(40)}
BENCHMARK_ITEM = random_text(500, 30)
# Synthetic documents to filter out: spam, texts without letters, duplicates and a benchmark leak.
SPAM_DOCS = {
    number: random_text(number, 60).replace(" ", "### ") for number in range(100, 120)
}
NUMERIC_DOCS = {
    number: random_text(number, 60, "1 2 3 4") for number in range(200, 206)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[3], 301: CLEAN_DOCS[4] + " and more"}
CONTAMINATED_DOCS = {
    400: f"{random_text(400, 60)} {BENCHMARK_ITEM} {random_text(401, 60)}"
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | SPAM_DOCS | NUMERIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    labels = [(doc_id, int(doc_id not in SPAM_DOCS)) for doc_id in texts]
    tables = {
        "documents": create_df(
            spark, [(*doc, "xx", "web") for doc in texts.items()], DOCUMENTS_SCHEMA
        ),
        "labels": create_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "name, removed, keeps_empty, repeats",
    [
        ("quality_classifier", SPAM_DOCS, False, 2),
        ("language_id", NUMERIC_DOCS, False, 2),
        ("near_dedup", DUPLICATE_DOCS, True, 1),
        ("decontamination", CONTAMINATED_DOCS, True, 2),
    ],
)
def test_filter_removes_only_targeted_documents(
    spark, corpus_dir, name, removed, keeps_empty, repeats
):
    edge_cases = [
        (None, random_text(600, 80), None, None),
        (601, random_text(601, 200_000), None, None),
    ]
    edge_cases += [
        (602, None, "xx", "web"),
        (603, "", "", ""),
        *[(604, random_text(604, 80), "xx", "web")] * 2,
    ]
    docs = read_table(spark, corpus_dir, "documents").union(
        create_df(spark, edge_cases, DOCUMENTS_SCHEMA)
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)

    dropped_ids = {*removed, *([] if keeps_empty else [602, 603])}
    expected_rows = [row for row in docs.collect() if row.doc_id not in dropped_ids]
    assert filtered_df.columns == docs.columns
    assert Counter(filtered_df.collect()) == {
        row: repeats if row.doc_id == 604 else 1 for row in expected_rows
    }


def test_tokenize_handles_nulls_and_duplicate_rows(spark, corpus_dir):
    docs = create_df(
        spark,
        [(None,) * 4, (1, "a", None, None), (1, "a", None, None)],
        DOCUMENTS_SCHEMA,
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    rows = corpus_pipeline.tokenize(spark, docs, corpus_dir).collect()
    assert [row.token_ids for row in rows] == [[], [64], [64]]
    assert all(row.round_trips for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    assert (
        stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), corpus_dir).collect() == []
    )


def test_run_returns_token_ids_for_clean_documents_only(spark, corpus_dir):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = collect_sorted(corpus_pipeline.run(spark, corpus_dir))
    assert {row["doc_id"]: row["token_ids"] for row in rows} == {
        doc_id: reference_tokenizer.encode(text).ids
        for doc_id, text in CLEAN_DOCS.items()
    }
