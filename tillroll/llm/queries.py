"""Queries that run each corpus operator over its full input table in a data directory."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, recipe, warc
from tillroll.llm.decontamination import contamination_report, find_contamination
from tillroll.llm.language import identify_languages
from tillroll.llm.library_encoder import LibraryEncoder
from tillroll.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tillroll.llm.quality_classifier import score_quality
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.tables import read_table, tokenizer_path
from tillroll.llm.tasks import with_kernel_columns
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.training import is_held_out
from tillroll.llm.url_filter import classify_urls, label_by_content
from tillroll.llm.web import (
    extract_html_language,
    extract_url_host,
    extract_visible_text,
)
from tillroll.sources.scratch import create_temp_dir


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_texts(spark, sf_dir), tokenizer_path(recipe.COUNTING_TOKENIZER)
    )
    return counts.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > recipe.CONTEXT_TOKENS
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by the content labels of its path template."""
    pages = read_table(spark, sf_dir, "pages")
    classified = classify_urls(
        pages.select("page_id", "url"), label_by_content(pages), recipe.URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    path = tokenizer_path(recipe.ENCODING_TOKENIZER)
    return _with_id_bytes(bpe.round_trip(_read_texts(spark, sf_dir), path)).select(
        "doc_id",
        "n_tokens",
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files and return each stored document's offset and checksum."""
    encoder = LibraryEncoder(tokenizer_path(recipe.FILE_TOKENIZER), word_by_word=True)
    output_dir = create_temp_dir(spark, "tokens")
    index = write_token_files(
        _read_texts(spark, sf_dir), output_dir, encoder, recipe.END_OF_DOCUMENT
    )
    stored_docs = _with_id_bytes(read_token_files(index))
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, calibrated score and verdict."""
    model = recipe.build_quality_regression(spark, sf_dir)
    graded = apply_quality_rules(_read_texts(spark, sf_dir), model)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return graded.select(
        "doc_id", *count_cols, "base_failed", "kept", "probability", "grade"
    )


def archive_revisits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate payloads and return the record metadata."""
    pages = read_table(spark, sf_dir, "pages")
    crawl = warc.write_archives(pages, create_temp_dir(spark, "crawl"))
    deduplicated = warc.deduplicate_archives(
        crawl, create_temp_dir(spark, "deduplicated")
    )
    records = warc.resolve_revisits(warc.read_archives(deduplicated))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and page, using a document's source as its host."""
    html = F.col("html")
    documents = read_table(spark, sf_dir, "documents")
    documents = documents.select("doc_id", "text", F.col("source").alias("host"))
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id",
        extract_visible_text(html).alias("text"),
        extract_url_host(F.col("url")).alias("host"),
        extract_html_language(html).alias("declared"),
    )
    return identify_languages(
        documents.unionByName(pages, allowMissingColumns=True),
        recipe.build_language_model(spark, sf_dir),
        keys=["doc_id", "page_id"],
        declared=F.col("declared"),
        host=F.col("host"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, sf_dir), SimilarityConfig(words=3, similarity=0.85)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality classifier score and whether it was held out from training."""
    scored = score_quality(
        _read_texts(spark, sf_dir), recipe.quality_classifier(spark, sf_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains an exact or near match of a benchmark passage."""
    docs = _read_texts(spark, sf_dir)
    return contamination_report(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _with_id_bytes(df: DataFrame) -> DataFrame:
    return with_kernel_columns(
        df,
        F.col("token_ids"),
        _to_little_endian_bytes,
        "n_tokens long, id_bytes binary",
    )


def _to_little_endian_bytes(token_ids: pa.Array) -> tuple[np.ndarray, pa.Array]:
    ids = RaggedArray.of_lists(token_ids)
    return ids.lengths, RaggedArray(ids.values.astype("<u4"), ids.offsets).to_binary()
