"""Encode text with any ``tokenizer.json`` using the tokenizers library."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.byte_level import bytes_to_vocab_string
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.words import (
    WordCache,
    concat_token_ids,
    pack_ids,
    split_words,
    to_list,
)

# Combining marks start here. No Unicode normalisation form composes two characters below it.
_FIRST_COMBINING_MARK = 0x300

# Use a larger cache than usual because the library is slow on words that need normalisation.
_WORD_CACHE_SIZE = 330_000

_PROBE_TEXT = (
    " It's\tE\u0301t\xe9,  \u0301x\n\n12 34\x0b?!\x0c\u039f\u03a3 'll\r\nMr. a.b so,'s "
)


class LibraryEncoder:
    """Encodes batches of texts to token ids, without special tokens, truncation or padding.

    ``word_by_word`` encodes each distinct word once, which is many times faster. It requires a
    tokenizer that drops whitespace and splits letters from punctuation, and raises ``ValueError``
    if a probe text encodes differently in this mode.
    """

    def __init__(self, path: str, word_by_word: bool = False):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self._library = Tokenizer.from_str(
            json.dumps(spec | {"truncation": None, "padding": None})
        )
        self._ids = None
        if word_by_word:
            self._ids = WordCache(
                self._encode_words, pa.large_binary(), capacity=_WORD_CACHE_SIZE
            )
            letters = "".join(
                filter(self._is_plain, map(chr, range(_FIRST_COMBINING_MARK)))
            )
            self._plain_word = re.compile(f"[{letters}]+" if letters else "(?!)")
            probes = pa.array(
                [
                    _PROBE_TEXT,
                    *(f"a{token['content']}a" for token in spec["added_tokens"]),
                ]
            )
            if self(probes).to_lists().to_pylist() != list(
                map(self._encode, to_list(probes))
            ):
                raise ValueError(f"{path} does not encode a text as it does its words")

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if self._ids is None:
            token_ids = list(map(self._encode, to_list(texts)))
            return RaggedArray.of_lists(pa.array(token_ids, pa.list_(pa.int32())))
        words = split_words(
            texts,
            also_before=_find_trailing_punctuation(RaggedArray.of_bytes(texts).values),
        )
        return concat_token_ids(words, self._ids(words.values))

    def _encode(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _is_plain(self, character: str) -> bool:
        """Check for a letter that preprocessing only lowercases and does not split from its word."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        if not (character.isalpha() and normalizer and pre_tokenizer):
            return False
        word = f"{character}a{character}"
        pretokens = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word))
        return [pretoken for pretoken, _ in pretokens] == [
            bytes_to_vocab_string(word.lower().encode())
        ]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words to packed ids. As a fast path, plain words go directly to the BPE model."""
        tokenize = self._library.model.tokenize
        is_plain = self._plain_word.fullmatch
        return [
            (
                pack_ids(
                    [
                        token.id
                        for token in tokenize(
                            bytes_to_vocab_string(word.lower().encode())
                        )
                    ]
                )
                if is_plain(word)
                else pack_ids(self._encode(word))
            )
            for word in map(bytes.decode, words)
        ]


def _find_trailing_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of full stops and commas that follow a lowercase ASCII letter."""
    prev_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return (
        prev_offsets[
            (data[prev_offsets] >= ord("a")) & (data[prev_offsets] <= ord("z"))
        ]
        + 1
    )
