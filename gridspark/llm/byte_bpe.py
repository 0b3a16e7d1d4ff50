"""Byte-level BPE: encoding with the `tokenizers` library, and decoding by table lookup.

The library operates on characters, so each byte is mapped to a unique printable character. Decoding
inverts that mapping once for the vocabulary and then only looks up bytes. A token may contain a
partial UTF-8 character, so bytes are decoded to text only after a document's tokens are joined.
"""

import base64
import json
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from gridspark.llm.arrays import (
    binary_array,
    list_array,
    offsets_and_bytes,
    lengths_to_offsets,
    row_sums,
)
from gridspark.llm.batches import broadcast, utf8_text, with_arrow_columns
from gridspark.llm.tokenizing import TOKENIZING_SLICE_BYTES, BatchTokenizer

# Pre-tokenization regex used by the GPT-2 family of vocabularies.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _byte_characters() -> str:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100."""
    remapped = [
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    )


BYTE_CHARACTERS = _byte_characters()


class ByteBpe:
    """A byte-level BPE vocabulary with its encoder and decoder."""

    def __init__(self, encoder: BatchTokenizer):
        self.encoder = encoder

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = DEFAULT_PATTERN) -> "ByteBpe":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls.from_ranks(ranks, pattern)

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = DEFAULT_PATTERN
    ) -> "ByteBpe":
        """Build a codec that merges each `pattern` match lowest rank first. Ranks are token ids."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        token_to_str = {
            token: token.decode("latin-1").translate(BYTE_CHARACTERS) for token in ranks
        }
        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(token_to_str.get, parts)) for parts in splits if len(parts) == 2
        ]
        vocabulary = {token_to_str[token]: rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(
            BatchTokenizer(tokenizer.to_str(), by_word=pattern == DEFAULT_PATTERN)
        )

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each row's token ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        token_offsets, data = offsets_and_bytes(tokens)
        return binary_array(token_offsets[offsets], data)

    def spans(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's character span. Tokens that share a character all include it."""
        token_offsets, data = offsets_and_bytes(self._tokens)
        is_continuation = np.append(data >> 6 == 0b10, False)
        char_offsets = lengths_to_offsets(
            row_sums(~is_continuation[:-1], token_offsets, np.int64)[ids]
        )
        row_starts = np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
        return (
            char_offsets[:-1] - row_starts - is_continuation[token_offsets][ids],
            char_offsets[1:] - row_starts,
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to bytes. The last entry is the fallback for unknown ids."""
        vocabulary = json.loads(self.encoder.definition)["model"]["vocab"]
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        tokens = ["\ufffd".encode()] * (max(vocabulary.values()) + 2)
        for token_str, token_id in vocabulary.items():
            tokens[token_id] = token_str.translate(char_to_byte).encode("latin-1")
        return pa.array(tokens, pa.large_binary())


def encode(
    documents: DataFrame,
    codec: ByteBpe,
    with_offsets: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Add `token_ids` for each full `text` without a shuffle. Null or empty text has no tokens.

    Special token strings are treated as plain text. `with_offsets` adds `token_starts` and
    `token_stops`, each token's zero-based character span. `with_decoded` adds `decoded_bytes`
    (see `decode`) in the same pass, for verifying that the encoding is lossless.
    """
    codec_bc = broadcast(documents, codec)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        offsets, ids = codec_bc.value.encoder.encode(texts)
        spans = codec_bc.value.spans(offsets, ids) if with_offsets else ()
        decoded = [codec_bc.value.decode(offsets, ids)] if with_decoded else []
        return [list_array(offsets, values) for values in (ids, *spans)] + decoded

    schema_ddl = "token_ids array<int>"
    schema_ddl += (
        ", token_starts array<int>, token_stops array<int>" if with_offsets else ""
    )
    schema_ddl += ", decoded_bytes binary" if with_decoded else ""
    return with_arrow_columns(
        documents, utf8_text(), encode_batch, schema_ddl, TOKENIZING_SLICE_BYTES
    )


def decode(df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Decode `token_ids`, adding the exact `decoded_bytes` and their UTF-8 `decoded_text`.

    Null lists are treated as empty. Null or unknown ids decode to U+FFFD. Incomplete UTF-8
    sequences also become U+FFFD, but only in `decoded_text`.
    """
    codec_bc = broadcast(df, codec)

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return [
            codec_bc.value.decode(offsets, token_ids.flatten().fill_null(-1).to_numpy())
        ]

    decoded = with_arrow_columns(
        df, F.col("token_ids"), decode_batch, "decoded_bytes binary"
    )
    return decoded.withColumn("decoded_text", utf8_text("decoded_bytes"))


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Recover a token's final merge pair, which ranks omit. Return more parts if merging stalls."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, inf), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank == inf:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts
