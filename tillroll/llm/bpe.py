"""Speculative byte-pair encoding (BPE), and decoding.

A token sequence is the BPE encoding of its bytes if and only if every token and every adjacent pair
encodes to itself. Tokens are therefore proposed by greedy longest match, all adjacent pairs in a
batch are validated at once, and only words with an invalid pair fall back to sequential merging.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_level import ByteLevelTokenizer
from tillroll.llm.ragged import RaggedArray, concat_ranges
from tillroll.llm.tasks import Kernel, with_kernel_columns, sanitise_text
from tillroll.llm.words import WordCache, concat_token_ids, pack_ids, to_list

# Long words are split into chunks of this many bytes and matched in parallel. Token pairs that
# span a chunk boundary are validated too.
_CHUNK_SIZE = 128


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column that exactly matches a byte-level ``tokenizer.json``'s output.

    No BOS or EOS token is added; special token strings in the text are encoded as those tokens.
    Each row is encoded independently, regardless of its id, without truncation or deduplication.
    Null and empty texts produce an empty array. An existing ``token_ids`` column is replaced.
    """
    encoder = SpeculativeEncoder(ByteLevelTokenizer(tokenizer_path))
    return with_kernel_columns(
        docs, sanitise_text(text_col), encoder, "token_ids array<int>"
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. An existing ``decoded`` column is replaced.
    """
    decoder = Decoder(ByteLevelTokenizer(tokenizer_path))
    return with_kernel_columns(df, F.col(ids_col), decoder, "decoded string")


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""
    tokenizer = ByteLevelTokenizer(tokenizer_path)
    kernel = partial(
        _encode_and_decode, SpeculativeEncoder(tokenizer), Decoder(tokenizer)
    )
    return with_kernel_columns(
        docs, sanitise_text(text_col), kernel, "token_ids array<int>, decoded string"
    )


def _encode_and_decode(
    encoder: Kernel, decoder: Kernel, texts: pa.Array
) -> list[pa.Array]:
    (ids,) = encoder(texts)
    return [ids, *decoder(ids)]


class SpeculativeEncoder:
    """Encode a batch of texts into token ids."""

    def __init__(self, tokenizer: ByteLevelTokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.vocabulary()
        encoded_vocab = zip(vocabulary.items(), tokenizer.merge(list(vocabulary)))
        self.matcher = LongestMatchTrie(
            {word: token for (word, token), ids in encoded_vocab if ids == [token]}
        )
        self.pairs = TokenPairValidator(
            tokenizer.merges(), max(vocabulary.values()) + 1
        )
        added_tokens = {
            name.encode(): pack_ids([token]) for name, token in tokenizer.added.items()
        }
        self._ids = WordCache(self._encode_words, pa.large_binary(), added_tokens)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words = self._tokenizer.split(texts)
        return [concat_token_ids(words, self._ids(words.values)).to_lists()]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        proposed = self.matcher.propose(
            RaggedArray.of_bytes(pa.array(words, pa.large_binary()))
        )
        left_idx = np.flatnonzero(proposed.remaining() > 1)
        is_valid = self.pairs.compatible(
            proposed.values[left_idx], proposed.values[left_idx + 1]
        )
        failed_idx = np.unique(proposed.owners()[left_idx[~is_valid]]).tolist()
        encoded = to_list(proposed.to_binary())
        for i, ids in zip(
            failed_idx, self._tokenizer.merge([words[i] for i in failed_idx])
        ):
            encoded[i] = pack_ids(ids)
        return encoded


class LongestMatchTrie:
    """A token trie for greedy longest-match lookup, vectorized over a batch of words."""

    def __init__(self, tokens: dict[bytes, int]):
        prefixes = sorted(
            {word[:stop] for word in tokens for stop in range(len(word) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        # Edge i points to node i + 1, so a missing edge (-1) maps to the root, which has no token.
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._tokens = np.array(
            [tokens.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Return the greedy longest-match token ids for each byte sequence."""
        starts = np.flatnonzero(concat_ranges(0, words.lengths) % _CHUNK_SIZE == 0)
        limits = np.append(starts[1:], len(words.values))
        token_ids = np.full(len(words.values), -1, np.int32)
        while len(starts):
            token_ids[starts], ends = self._longest(words.values, starts, limits)
            starts = ends[ends < limits]
            limits = limits[ends < limits]
        return RaggedArray(token_ids, words.offsets).where(token_ids >= 0)

    def _longest(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        best_nodes = np.zeros_like(starts)
        ends = starts.copy()
        active = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        offsets = starts
        while len(active):
            nodes = self._edges.get_indexer(nodes * 256 + data[offsets]) + 1
            offsets = offsets + 1
            matched = np.flatnonzero(self._tokens[nodes] >= 0)
            best_nodes[active[matched]], ends[active[matched]] = (
                nodes[matched],
                offsets[matched],
            )
            pending = np.flatnonzero((nodes > 0) & (offsets < limits[active]))
            active = active[pending]
            nodes = nodes[pending]
            offsets = offsets[pending]
        return self._tokens[best_nodes], ends


class TokenPairValidator:
    """Check whether two tokens are unchanged when their concatenated bytes are re-encoded.

    The merges that produced them are undone in reverse rank order. At each step, the pair is
    invalid if the two symbols at the boundary would have merged before the merge just undone.
    """

    def __init__(self, merges: np.ndarray, size: int):
        left, right, merged = merges.T
        ranks = np.arange(len(merges))
        self._size = size
        self._merges = pd.Index(left * size + right)
        self._born, self._left, self._right = np.full((3, size), -1)
        self._born[merged], self._left[merged], self._right[merged] = ranks, left, right
        is_ordered = np.maximum(self._born[left], self._born[right]) < ranks
        if not (is_ordered & (self._born[merged] == ranks)).all():
            raise ValueError(
                "each token must be made by one merge, after those of its parts"
            )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = left.astype(np.int64)
        right = right.astype(np.int64)
        rank_limit = len(self._merges)
        while len(active):
            boundary_rank = self._merges.get_indexer(left * self._size + right)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_valid[active[has_conflict]] = False
            pending = ~has_conflict & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            active = active[pending]
            left = left[pending]
            right = right[pending]
            # Equal-rank merges apply left to right, so a boundary merge precedes the right token's.
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_valid


class Decoder:
    """Decode a batch of token id lists into text."""

    def __init__(self, tokenizer: ByteLevelTokenizer):
        id_to_bytes = {token: word for word, token in tokenizer.vocabulary().items()}
        id_to_bytes |= {token: name.encode() for name, token in tokenizer.added.items()}
        self._unknown = max(id_to_bytes) + 1
        words = [id_to_bytes.get(token, b"") for token in range(self._unknown + 1)]
        self._words = pa.array(words, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = RaggedArray.of_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths
        )
        is_known = (ids.values >= 0) & (ids.values < self._unknown)
        token_bytes = RaggedArray.of_bytes(
            self._words.take(np.where(is_known, ids.values, self._unknown))
        )
        texts = RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])
        return [
            pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())
        ]
