"""Check that token counts match the reference tokenizer libraries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_df,
    get_physical_plan,
    stored,
)
from tillroll.llm import queries
from tillroll.llm.tables import tokenizer_path
from tillroll.llm.token_counts import TokenCounter, count_tokens
from tillroll.llm.words import WordCache

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoders():
    byte_level_tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    return {
        PIECES: SentencePieceProcessor(model_file=tokenizer_path(PIECES)).encode,
        BYTES: lambda text: byte_level_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
    }


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_path(PIECES))


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_counts_match_library_for_edge_case_and_long_texts(spark, encoders, name):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    rows = collect_sorted(
        count_tokens(
            documents(spark, texts, "N_TOKENS", "result"), tokenizer_path(name)
        )
    )
    assert [row["n_tokens"] for row in rows] == [
        len(encoders[name](text or "")) for text in texts
    ]
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert {row["result"] for row in rows} == {"other"}


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \u2581\n\rthe;{") | st.text(), min_size=1, max_size=5))
def test_counts_match_library_for_arbitrary_text(counter, encoders, texts):
    assert list(counter(pa.array(texts))[1]) == [
        len(encoders[PIECES](text)) for text in texts
    ]


def test_single_token_lookup_excludes_special_and_byte_tokens(counter):
    assert b" the" in counter.whole
    assert not {b"<s>", b"<unk>", b"<0x41>"} & counter.whole


def test_word_cache_avoids_recomputing_known_and_cached_words():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return list(map(len, words))

    cache = WordCache(compute_lengths, pa.int64(), {b"whole": 1}, capacity=2)
    for _ in range(2):
        assert cache(pa.array([b"whole", b"ab", b"ab"])).to_pylist() == [1, 2, 2]
        assert cache(pa.array([b"late"])).to_pylist() == [4]
    assert computed_words == [b"ab", b"late", b"late"]


def test_rejects_tokenizer_that_normalizes_input():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_path("word_bpe_49k.json"))


def test_handles_empty_input_null_ids_and_invalid_utf8(spark, encoders):
    assert count_tokens(documents(spark, []), tokenizer_path(PIECES)).collect() == []
    invalid_utf8_df = create_df(
        spark, [(None, b"a\xff")] * 2, "doc_id long, text binary"
    )
    counts = [
        row.n_tokens
        for row in count_tokens(invalid_utf8_df, tokenizer_path(PIECES)).collect()
    ]
    assert counts == [len(encoders[PIECES]("a\ufffd"))] * 2


def test_query_counts_corpus_tokens_without_shuffle(spark, sample_dir, encoders):
    result = queries.token_counts(spark, sample_dir)
    expected_counts = map(
        len, encoders[PIECES](stored(sample_dir, "documents")["text"].to_pylist())
    )
    actual = [(row["n_tokens"], row["over_limit"]) for row in collect_sorted(result)]
    assert actual == [(count, count > 4096) for count in expected_counts]
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("in_slices") == 1
    )
