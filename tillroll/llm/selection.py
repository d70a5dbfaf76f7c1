"""Joins that apply filter decisions computed on narrow rows to the full documents.

The decisions are a materialised table that lists only the exceptions. Documents are prefiltered
with a broadcast bitmap of those keys' hashes (a single-hash Bloom filter), and only candidate
matches are joined. The rest are never shuffled. With hundreds of millions of keys the bitmap
saturates and matches every row, so this degrades to a regular join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, capping it at 64 MB including the word indices.
_SIEVE_WORDS = 1 << 22


def row_key(docs: DataFrame | None = None) -> Column:
    """Build a composite key of document id and text hash, to distinguish rows that share an id."""
    doc_id, text = (
        F.col(name) if docs is None else docs[name] for name in ("doc_id", "text")
    )
    key = F.struct(
        doc_id.cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")
    )
    return key.alias("row_key")


def anti_join_docs(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``lookup_df``."""
    key = row_key(docs)
    keys = lookup_df.select("row_key")
    candidates = _prefilter_by_key(docs, key, keys, "left_semi")
    false_positives = candidates.join(keys, key == keys["row_key"], "left_anti")
    return _prefilter_by_key(docs, key, keys, "left_anti").union(false_positives)


def semi_join_docs(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``lookup_df``."""
    key = row_key(docs)
    keys = lookup_df.select("row_key")
    return _prefilter_by_key(docs, key, keys, "left_semi").join(
        keys, key == keys["row_key"], "left_semi"
    )


def selective_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join wide rows with a materialised table containing a small fraction of their keys."""
    return _prefilter_by_key(df, F.col(key), lookup_df.select(key), "left_semi").join(
        lookup_df, key
    )


def _prefilter_by_key(
    df: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Return rows whose key is possibly in ``keys`` (semi join) or definitely not (anti join)."""
    word_index, bit_index = _bitmap_position(keys[0])
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    word_index, bit_index = _bitmap_position(key)
    is_candidate = (word_index == bitmap["sieve_word"]) & (
        F.bit_get(bitmap["sieve_bits"], bit_index) == 1
    )
    return df.join(F.broadcast(bitmap), is_candidate, how)


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    return F.pmod(F.shiftright(key_hash, 6), _SIEVE_WORDS), F.pmod(key_hash, 64).cast(
        "int"
    )
