"""Test speculative BPE encoding and decoding against the tokenizers library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_df,
    stored,
)
from tillroll.llm import bpe, queries
from tillroll.llm.byte_level import ByteLevelTokenizer
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.tables import tokenizer_path

FRAGMENTS = [*" \n'stmdlrev1!\u00e9\xa0", "  ", "<|endoftext|>", "aa", "=="]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def tokenizer(path):
    return ByteLevelTokenizer(path)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe.SpeculativeEncoder(tokenizer)


def test_edge_case_and_long_texts_round_trip(spark, path, library):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    docs = documents(spark, texts, "token_ids", "decoded")
    for row, text in zip(
        collect_sorted(bpe.decode(bpe.encode(docs, path), path)), texts, strict=True
    ):
        assert row["token_ids"] == library.encode(text or "").ids
        assert row["decoded"] == (text or "")


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_library_on_arbitrary_text(encoder, library, texts):
    assert encoder(pa.array(texts))[0].to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_pair_compatibility_matches_bpe_merge(encoder, tokenizer):
    token_bytes = {token: word for word, token in tokenizer.vocabulary().items()}
    repeated_char_tokens = [
        token
        for token, word in token_bytes.items()
        if set(word) in ({ord("=")}, {ord("a")})
    ]
    rng = random.Random(0)
    pairs = [
        [rng.randrange(id_limit), rng.randrange(id_limit)]
        for id_limit in (900, len(token_bytes)) * 10_000
    ]
    pairs += [
        [left, right] for left in repeated_char_tokens for right in repeated_char_tokens
    ]
    merged = tokenizer.merge(
        [token_bytes[left] + token_bytes[right] for left, right in pairs]
    )
    expected = [ids == pair for ids, pair in zip(merged, pairs)]
    assert encoder.pairs.compatible(*np.array(pairs).T).tolist() == expected
    assert 500 < sum(expected) < len(expected) - 500


def test_falls_back_to_merge_only_for_incorrect_proposals(
    encoder, tokenizer, library, monkeypatch
):
    words = [
        " harbour",
        " unbelievably",
        " thinanble",
        " eraninnd",
        " lighthouses",
        " ontithha",
    ]
    proposals = encoder.matcher.propose(RaggedArray.of_bytes(pa.array(words)))
    mispredicted = [
        word
        for word, ids in zip(words, proposals)
        if list(ids) != library.encode(word).ids
    ]
    merged_words, original_merge = [], tokenizer.merge
    monkeypatch.setattr(
        tokenizer,
        "merge",
        lambda batch: merged_words.extend(batch) or original_merge(batch),
    )
    encoder(pa.array(["".join(words)]))
    assert merged_words == [word.encode() for word in mispredicted] and 0 < len(
        mispredicted
    ) < len(words)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after those of its parts"):
        bpe.TokenPairValidator(np.array([[2, 0, 3], [0, 1, 2]]), 4)


def test_decode_matches_library_on_arbitrary_ids(spark, path, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(id_limit) for _ in range(20)] for id_limit in (256, 60_000) * 50
    ] + [[50256]]
    rows = list(enumerate([*id_lists, None, [], [None, -1, 64]]))
    decoded = bpe.decode(
        create_df(spark, rows, "doc_id long, token_ids array<int>"), path
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row["decoded"] for row in collect_sorted(decoded)] == [
        *expected,
        "",
        "",
        "a",
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_query_digests_match_library(spark, small_dir, library):
    texts = stored(small_dir, "documents")["text"].to_pylist()
    for row, text in zip(
        collect_sorted(queries.encoding_round_trip(spark, small_dir)),
        texts,
        strict=True,
    ):
        ids = np.array(library.encode(text).ids, "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
