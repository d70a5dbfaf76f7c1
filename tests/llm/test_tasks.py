"""Tests for the helpers shared by all text operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted, documents, get_physical_plan, stored
from tillroll.llm import selection
from tillroll.llm.__main__ import main
from tillroll.llm.files import split_by_size
from tillroll.llm.ragged import RaggedArray, batch_spans
from tillroll.llm.tasks import SLICE_SIZE, iter_slices
from tillroll.llm.totals import aggregate_for_skew_join


def test_slices_respect_size_limit_and_isolate_oversized_text():
    texts = pa.array(["a" * (SLICE_SIZE // 3)] * 3 + ["b" * 2 * SLICE_SIZE, None, ""])
    assert list(iter_slices(texts)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(batch_spans(np.array([], int), 1)) == []


def test_ragged_array_handles_sliced_input_with_empty_rows():
    code_points = RaggedArray.of_code_points(
        pa.array(["skipped", "", "éa", "", "b"])[1:]
    )
    assert code_points.sums(code_points.values).tolist() == [
        0,
        0xE9 + ord("a"),
        0,
        ord("b"),
    ]


def test_split_by_size_starts_new_group_after_reaching_limit():
    groups = split_by_size(zip([4, 4, 9, 1], "abcd"), limit=5)
    assert ["".join(group) for group in groups] == ["ab", "c", "d"]


def test_selective_join_is_exact_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(selection, "_SIEVE_WORDS", 1)
    keys_df = spark.range(0, 1000, 3).select(F.col("id").alias("doc_id"))
    joined_df = selection.selective_join(
        documents(spark, ["text"] * 1000), keys_df, "doc_id"
    )
    assert [row["doc_id"] for row in collect_sorted(joined_df)] == list(
        range(0, 1000, 3)
    )


def test_selective_join_prefilters_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keys_df = session.range(3).select(F.col("id").alias("doc_id"))
    plan = get_physical_plan(
        selection.selective_join(documents(session, ["text"] * 9), keys_df, "doc_id")
    )
    assert plan.index("Exchange hashpartitioning(doc_id") < plan.index(
        "BroadcastHashJoin"
    )


def test_joining_hot_key_to_aggregates_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(0, 20_000, 1, 8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, "key", F.count("*").alias("rows")), "key"
    )
    assert (
        sorted(row["rows"] for row in joined_df.collect())
        == [1] * 100 + [19_900] * 19_900
    )
    assert "skew=true" in get_physical_plan(joined_df)


def test_cli_writes_all_result_rows(spark, small_dir, tmp_path):
    main(["token_counts", "--data", small_dir, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        stored(small_dir, "documents")
    )
