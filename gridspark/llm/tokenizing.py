"""Batch text tokenization with the `tokenizers` library."""

import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridspark.llm.arrays import binary_array, offsets_and_bytes, lengths_to_offsets
from gridspark.llm.batches import release_memory
from gridspark.llm.word_rules import WordRules
from gridspark.llm.words import hash_spans

# Larger than the default slice, so that more repeated words are deduplicated within each one.
TOKENIZING_SLICE_BYTES = 2 * 1024 * 1024

# Memory limit for cached words and their token ids.
_PIECE_CACHE_BYTES = 24 * 1024 * 1024
# Approximate text size at which the library is fastest, and the number of texts per call.
_JOINED_BYTES = 1024
_TEXTS_PER_CALL = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BatchTokenizer:
    """A tokenizer built from a JSON `definition`. It does not add special tokens.

    With `by_word`, texts are split into words and punctuation, and each distinct piece is encoded
    once. This is several times faster and uses little memory on long texts. The ids are identical
    as long as the tokenizer meets the assumptions of `WordRules`.
    """

    def __init__(self, definition: str, by_word: bool = False):
        self.definition = definition
        self._by_word = by_word
        self._known = _PieceCache()

    def __reduce__(self):
        return BatchTokenizer, (self.definition, self._by_word)

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "BatchTokenizer":
        """Load a `tokenizer.json`. Executors receive its content and need no access to the file."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), by_word)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying `Tokenizer`, with truncation and padding disabled."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        release_memory()
        return tokenizer

    @cached_property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(self.tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row offsets and token ids. The ids use the smallest dtype that fits the vocabulary."""
        offsets, data = offsets_and_bytes(texts)
        is_boundary = self._can_cut(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(boundaries, data).dictionary_encode()
        encoded = self._known.ids_of(pieces.dictionary, self._encode_pieces)
        id_offsets, id_bytes = offsets_and_bytes(encoded.take(pieces.indices))
        id_dtype = self._id_type
        return id_offsets[
            np.searchsorted(boundaries, offsets)
        ] // id_dtype.itemsize, id_bytes.view(id_dtype)

    @cached_property
    def _rules(self) -> WordRules:
        return WordRules(self.tokenizer)

    @property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(self.vocabulary_size)

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        return (
            self._rules.can_cut(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece as bytes."""
        pieces = pieces.cast(pa.large_string())
        if not self._by_word:
            return self._encode_texts(pieces)
        is_plain = self._rules.are_plain(pieces)
        words = pieces.filter(is_plain)
        other_pieces = pieces.filter(~is_plain)
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(words) + (~is_plain).cumsum()) - 1
        )
        encoded = pa.concat_arrays(
            [self._encode_words(words), self._encode_texts(other_pieces)]
        )
        return encoded.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the model, bypassing the normalizer and pre-tokenizer."""
        ids, offsets = [], [0]
        for tokens in map(
            self.tokenizer.model.tokenize, map(self._rules.spell, words.to_pylist())
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return binary_array(offsets, np.array(ids, self._id_type))

    def _encode_texts(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces with the full tokenizer pipeline.

        Pieces that meet at a safe split point are concatenated to avoid one call per piece. Token
        offsets then map each token back to its piece.
        """
        offsets, data = offsets_and_bytes(pieces)
        in_same_chunk = np.diff(offsets // _JOINED_BYTES, prepend=-1) == 0
        is_joined = self._can_cut(data)[offsets] & in_same_chunk
        texts = (
            binary_array(offsets[~is_joined], data).cast(pa.large_string()).to_pylist()
        )
        ids, token_ends, counts = [], [], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self.tokenizer.encode_batch(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                token_ends += [end for _, end in encoding.offsets]
                counts.append(len(encoding))
        char_offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())
        last_char_indices = (
            np.repeat(char_offsets[~is_joined][:-1], counts)
            + np.maximum(token_ends, 1)
            - 1
        )
        return binary_array(
            np.searchsorted(last_char_indices, char_offsets),
            np.array(ids, self._id_type),
        )


class _PieceCache:
    """A size-limited cache of token ids by piece. It never evicts, as frequent pieces appear early."""

    def __init__(self):
        # Sentinel: an empty piece with the maximum hash keeps every binary search in bounds.
        self._pieces = self._ids = pa.array([b""], pa.large_binary())
        self._sorted_hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        offsets, data = offsets_and_bytes(pieces)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        pieces, hashes = pieces.take(order), hashes[order]
        positions = np.searchsorted(self._sorted_hashes, hashes)
        is_miss = pc.not_equal(self._pieces.take(self._places[positions]), pieces)
        new_pieces = pieces.filter(is_miss)
        new_ids = encode(new_pieces)
        ids = pc.replace_with_mask(
            self._ids.take(self._places[positions]), is_miss, new_ids
        )

        if (
            sum(a.nbytes for a in (self._pieces, self._ids, new_pieces, new_ids))
            <= _PIECE_CACHE_BYTES
        ):
            misses = np.flatnonzero(is_miss)
            self._sorted_hashes = np.insert(
                self._sorted_hashes, positions[misses], hashes[misses]
            )
            self._places = np.insert(
                self._places, positions[misses], len(self._ids) + np.arange(len(misses))
            )
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, new_ids])
            release_memory()
        return ids.take(np.argsort(order))
