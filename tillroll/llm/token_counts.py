"""Exact token counting that skips BPE merges for single-token words.

Before the job starts, each vocabulary string is encoded on its own. Merges never cross pre-token
boundaries, so a string that encodes to one token here always does as a pre-token. Tasks count these
pre-tokens by lookup and run merges only for the rest, once per distinct pre-token.
"""

import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillroll.llm.byte_level import ByteLevelTokenizer
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.tasks import with_kernel_columns, sanitise_text
from tillroll.llm.words import SPACE, WordCache

_SPACE_MARK = "\u2581"

# Serialised protobuf "normalizer_spec { add_dummy_prefix: false }". Append to a model to override.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` (token count without adding special tokens).

    The tokenizer is a SentencePiece ``.model`` or a byte-level ``.json`` file, read on the driver.
    It is rejected if the single-token lookup cannot be guaranteed to be exact.

    Each row is counted independently and in full, regardless of length, id or duplicates. Null and
    empty texts have zero bytes and zero tokens. Existing columns with these names are overwritten.
    """
    counter = TokenCounter(tokenizer_path)
    return with_kernel_columns(
        docs, sanitise_text(text_col), counter, "n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Kernel that counts the bytes and tokens of each text in a batch."""

    def __init__(self, path: str):
        self._model = (
            _SentencePieceModel(path)
            if Path(path).suffix == ".model"
            else _ByteLevelModel(path)
        )
        vocabulary = self._model.strings()
        counts = self._model.count(vocabulary)
        self.whole = {piece for piece, count in zip(vocabulary, counts) if count == 1}
        self._counts = WordCache(
            self._model.count, pa.int64(), dict.fromkeys(self.whole, 1)
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        pretokens = self._model.split(texts)
        return pc.binary_length(texts), pretokens.sums(
            self._counts(pretokens.values).to_numpy()
        )


class _SentencePieceModel:
    """A SentencePiece model whose pre-tokens are words with their leading spaces."""

    def __init__(self, path: str):
        model_proto = Path(path).read_bytes()
        self._library = SentencePieceProcessor(
            model_proto=model_proto + _NO_DUMMY_PREFIX
        )
        self._adds_space = (
            SentencePieceProcessor(model_proto=model_proto).normalize("a") != "a"
        )
        code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1), SPACE, SPACE]
        probe = str(np.array(code_points, "<u4"), "utf-32-le")
        if self._library.normalize(probe) != probe.replace(" ", _SPACE_MARK):
            raise ValueError(
                f"{path} rewrites its input, so words cannot be counted apart"
            )
        if any(b" " in piece.lstrip(b" ") for piece in self.strings()):
            raise ValueError(
                f"{path} has pieces that span words, so they cannot be counted apart"
            )

    def strings(self) -> list[bytes]:
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        return [piece.replace(_SPACE_MARK, " ").encode() for piece in pieces]

    def count(self, pretokens: list[bytes]) -> list[int]:
        return list(map(len, self._library.encode(pretokens, num_threads=1)))

    def split(self, texts: pa.Array) -> RaggedArray:
        normalised = pc.replace_substring(texts, _SPACE_MARK, " ")
        if self._adds_space:
            prefixed = pc.binary_replace_slice(normalised, 0, 0, " ")
            normalised = pc.if_else(pc.equal(normalised, ""), normalised, prefixed)
        text_bytes = RaggedArray.of_bytes(normalised)
        is_space = text_bytes.values == SPACE
        is_start = np.zeros(len(is_space) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[text_bytes.offsets] = True
        return text_bytes.cut(np.flatnonzero(is_start[:-1]))


class _ByteLevelModel(ByteLevelTokenizer):
    """A byte-level tokenizer that treats each added token as a separate pre-token."""

    def strings(self) -> list[bytes]:
        return [*self.vocabulary(), *map(str.encode, self.added)]

    def count(self, pretokens: list[bytes]) -> list[int]:
        added_tokens = set(map(str.encode, self.added))
        token_ids = self.merge(pretokens)
        return [
            1 if pretoken in added_tokens else len(ids)
            for pretoken, ids in zip(pretokens, token_ids)
        ]
