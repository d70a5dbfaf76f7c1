"""Turn raw documents into token ids for language model training.

Each stage reads the previous stage's output and is materialized to shared storage before the next
one starts, so losing an executor reruns a task rather than the whole job. The cheap filters run
first. The models are trained on a bounded sample of the labelled documents in the data directory.

The filters return their input columns unchanged, regardless of column names. Empty input produces
empty output, long texts are evaluated without truncation, and no row is dropped for having a null
id, language or source.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, recipe
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.language import identify_languages
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality_classifier import keep_high_quality
from tillroll.llm.selection import row_key, anti_join_docs
from tillroll.llm.tables import read_table, tokenizer_path
from tillroll.llm.tasks import sanitise_text
from tillroll.session import create_job_session
from tillroll.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return keep_high_quality(docs, recipe.quality_classifier(spark, sf_dir))


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are unlikely to be in a corpus language."""
    model = recipe.build_language_model(spark, sf_dir)
    predictions = identify_languages(
        docs, model, keys=[row_key()], host=F.col("source")
    )
    return anti_join_docs(
        docs,
        materialize(predictions.where(~F.col("kept")).select("row_key"), "foreign"),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Keep all texts without words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return anti_join_docs(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark"), [row_key()]),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and whether they decode to the text."""
    path = tokenizer_path(recipe.ENCODING_TOKENIZER)
    return bpe.round_trip(docs, path).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitise_text()).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the token ids of the documents that pass every filter."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="a folder of <table>.parquet")
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    options = parser.parse_args()
    run(create_job_session("corpus pipeline"), options.data).write.parquet(
        options.output
    )
