"""Byte-level BPE tokenizer loading and pre-tokenization."""

import codecs
import json
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.ragged import RaggedArray
from tillroll.llm.words import SPACE, to_list

# The vocabulary maps printable bytes to themselves, and other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
_CHAR_CLASS_SAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}


def bytes_to_vocab_string(word: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return codecs.charmap_decode(word, "strict", _ALPHABET)[0]


class ByteLevelTokenizer:
    """Wrap a byte-level ``tokenizer.json`` with no normaliser. Other kinds are rejected."""

    def __init__(self, path: str):
        self._library = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        config = json.loads(self._library.to_str())
        if not _is_plain(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._added = re.compile(
            "|".join(map(re.escape, sorted(self.added, key=len)[::-1]))
        )
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def vocabulary(self) -> dict[bytes, int]:
        """Return the bytes-to-id mapping for all single-byte and merged tokens."""
        charmap = codecs.charmap_build(_ALPHABET)
        tokens = self._library.get_vocab(with_added_tokens=False).items()
        return {
            codecs.charmap_encode(name, "strict", charmap)[0]: token
            for name, token in tokens
        }

    def merges(self) -> np.ndarray:
        """Return the left, right and merged token ids of each merge rule, in rank order."""
        model = json.loads(self._library.to_str())["model"]
        vocab = model["vocab"]
        rules = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        return np.array(rules, np.int64).reshape(-1, 3)

    def merge(self, pretokens: list[bytes]) -> list[list[int]]:
        """Encode each pre-token into token ids by applying the merge rules sequentially."""
        tokenize = self._library.model.tokenize
        return [
            [token.id for token in tokenize(bytes_to_vocab_string(word))]
            for word in pretokens
        ]

    def split(self, texts: pa.Array) -> RaggedArray:
        """Split texts into pre-tokens: added tokens, contractions and runs of one character class.

        A run of letters, numbers or other symbols includes one leading space, if present.
        """
        chars = RaggedArray.of_code_points(texts)
        code_points = chars.values
        added_spans = self._added_spans(texts, chars.offsets)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[chars.offsets] = is_boundary[added_spans.ravel()] = True

        classes = self._classify(code_points)
        is_space = classes == _BLANK
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        is_start = is_boundary.copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
            is_last_space & (code_points[:-1] == SPACE)
        )
        is_start[:-2] |= is_last_space
        _join_contractions(code_points, is_boundary, is_start)
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False

        text_bytes = RaggedArray.of_bytes(texts)
        is_start_byte = (text_bytes.values & 0xC0) != 0x80
        is_start_byte[is_start_byte.copy()] = is_start[:-1]
        return text_bytes.cut(np.flatnonzero(is_start_byte))

    def _added_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(to_list(texts) if self.added else [], offsets)
            for match in self._added.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters with the library's pre-tokenizer, to match its Unicode tables."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        split = self._library.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNSEEN]):
            matches = (
                kind
                for kind, sample in _CHAR_CLASS_SAMPLES.items()
                if len(split(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _BLANK)
        return self._classes.take(code_points)


def _join_contractions(
    code_points: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def _is_plain(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and all(byte in model["vocab"] for byte in _ALPHABET)
    )
