"""Check that token files round-trip losslessly, preserve order and support random access."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_df,
    random_text,
    stored,
)
from tillroll.llm import files, queries
from tillroll.llm.library_encoder import LibraryEncoder
from tillroll.llm.packing import BLOCK_SIZE, pack, unpack
from tillroll.llm.tables import tokenizer_path
from tillroll.llm.token_files import TokenFile, read_token_files, write_token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(tokenizer_path("word_bpe_49k.json"), word_by_word=True)


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_packing_round_trips_all_bit_widths(percentile):
    rng = np.random.default_rng(percentile)
    values = np.concatenate(
        [rng.integers(0, 1 << bits, 2 * BLOCK_SIZE) for bits in range(33)]
    )
    values[:: 2 * BLOCK_SIZE + 1] = (1 << 32) - 1
    for size in (0, 1, BLOCK_SIZE, len(values) - 5):
        assert np.array_equal(
            unpack(pack(values[:size], percentile))[:size], values[:size]
        )


def test_outlier_does_not_increase_block_bit_width():
    values = 40_000 + np.arange(BLOCK_SIZE) % 8
    values[77] = 1_000_000
    header_bytes = 7
    packed_3bit_bytes = 48
    outlier_patch_bytes = 1 + 3
    assert (
        len(pack(values, 90).values)
        == header_bytes + packed_3bit_bytes + outlier_patch_bytes
    )
    assert len(pack(values, 100).values) == header_bytes + 20 * BLOCK_SIZE // 8


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n.,'sAz\u0130\u00df\u0301\u00aa\u02bc1") | st.text(), min_size=1
    )
)
def test_word_by_word_encoding_matches_library(encoder, library, texts):
    token_ids = encoder(pa.array(texts)).to_lists().to_pylist()
    assert token_ids == [library.encode(text).ids for text in texts]


def test_word_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    path = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="as it does its words"):
        LibraryEncoder(path, word_by_word=True)
    assert LibraryEncoder(path)(pa.array(["a  b"])).values.tolist() == [64, 220, 275]


def test_multiple_files_read_back_as_contiguous_sequence(
    spark, tmp_path, encoder, library
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        *(random_text(seed, 90) for seed in range(60)),
    ]
    docs = documents(session, texts, "start", "path", "token_ids").repartition(3)
    output_dir = str(tmp_path / "with space")
    write_token_files(docs, output_dir, encoder, end_id=1, file_tokens=1000)
    (tmp_path / "with space/data/lost-attempt.tokens").write_bytes(b"unfinished")

    index = files.read_index(session, output_dir)
    rows = collect_sorted(read_token_files(index))
    expected = [[*library.encode(text or "").ids, 1] for text in texts]
    assert [row["token_ids"] for row in rows] == expected
    assert [row["start"] for row in rows] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]
    assert index.where("number > 0").count() > 0 and index.count() > 8
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, output_dir, encoder, end_id=1)


def test_token_file_supports_range_reads(spark, tmp_path, encoder, library):
    text = random_text(3, 400)
    path = (
        write_token_files(documents(spark, [text]), str(tmp_path), encoder, 1)
        .first()
        .path
    )
    token_ids = [*library.encode(text).ids, 1]
    with files.open_file(path) as source:
        token_file = TokenFile(source)
        for start, stop in [
            (0, 0),
            (0, 1),
            (127, 129),
            (128, 256),
            (300, len(token_ids)),
        ]:
            assert token_file.tokens(start, stop).tolist() == token_ids[start:stop]
        with pytest.raises(IndexError):
            token_file.tokens(0, len(token_ids) + 1)
        with pytest.raises(ValueError, match="cut short"):
            TokenFile(pa.BufferReader(source.read_at(source.size() - 1, 0)))


def test_null_and_duplicate_ids_are_preserved_in_sorted_order(
    spark, tmp_path, encoder, library
):
    rows = [(5, "b"), (None, "c"), (5, "a"), (-2, None), (5, "b")]
    docs = create_df(spark, rows, "doc_id long, text string")
    actual = collect_sorted(
        read_token_files(write_token_files(docs, str(tmp_path), encoder, 1)), "start"
    )
    assert [(row["doc_id"], row["token_ids"][:-1]) for row in actual] == [
        (doc_id, library.encode(text).ids)
        for doc_id, text in [(None, "c"), (-2, ""), (5, "a"), (5, "b"), (5, "b")]
    ]


def test_empty_input_writes_no_token_files(spark, tmp_path, encoder):
    index = write_token_files(documents(spark, []), str(tmp_path), encoder, 1)
    assert index.collect() == read_token_files(index).collect() == []


def test_query_checksums_match_library(spark, small_dir, library):
    rows = collect_sorted(queries.token_file_round_trip(spark, small_dir))
    offset = 0
    for row, doc in zip(rows, stored(small_dir, "documents").to_pylist(), strict=True):
        token_ids = np.array([*library.encode(doc["text"]).ids, 1], "<u4")
        assert list(row.values()) == [
            doc["doc_id"],
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        ]
        offset += len(token_ids)
