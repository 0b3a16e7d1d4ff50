"""Word-level tokenization rules, inferred by probing a tokenizer's normalizer and pre-tokenizer.

These two steps take three times as long as the model that follows them. For a *plain* word (letters
preceded by at most one whitespace character), they reduce to a per-character mapping.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Latin, Greek and Cyrillic letters. Each takes at most two bytes in UTF-8.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
# Non-ASCII Unicode whitespace.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Classes of trailing character, from least to most safe to split after. No text ends in `_NOTHING`.
_SPACE, _OTHER, _LETTER, _NOTHING = range(4)


class WordRules:
    """Splitting and normalization rules. Assumes the tokenizer always splits where whitespace begins,
    and treats a character next to any letter the same as next to "a"."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        letter_map = self._spellings(_LETTERS, "a")
        space_map = self._spellings(string.whitespace, "")
        self._table = str.maketrans(letter_map | space_map)
        # Added tokens are matched first, so a plain word must never be able to contain one.
        supports_plain_words = letter_map and all(
            set(token) - {*letter_map, *space_map} for token in added_tokens
        )
        prefix_pattern = f"[{''.join(space_map)}]?" if space_map else ""
        self._plain_word = (
            f"^{prefix_pattern}[{''.join(letter_map)}]+$"
            if supports_plain_words
            else None
        )

        # Trailing character class, indexed by a text's last two bytes.
        self._endings = np.full((256, 256), _OTHER, np.uint8)
        self._endings[:, : ord(" ") + 1] = _SPACE
        for characters, char_class in (
            (map(chr, _UNICODE_SPACES), _SPACE),
            (letter_map, _LETTER),
        ):
            for *leading_bytes, last_byte in map(str.encode, characters):
                self._endings[
                    leading_bytes[-1] if leading_bytes else slice(None), last_byte
                ] = char_class

        # Minimum trailing character class that allows a split, indexed by the next byte.
        self._needs = np.full(256, _NOTHING, np.uint8)
        self._needs[list(string.whitespace.encode())] = _OTHER
        for punct in set(string.punctuation).difference(*added_tokens):
            if self._split(f"a{punct}s") == self._split("a") + self._split(f"{punct}s"):
                self._needs[ord(punct)] = _LETTER

    def can_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points, with one entry per byte and one for the end.

        The text before a split point can be encoded independently. This holds where whitespace
        begins, and between a letter and common punctuation.
        """
        can_split = np.zeros(len(data) + 1, bool)
        pos = np.flatnonzero(data[1:] < ord("A"))
        can_split[1:][pos] = (
            self._endings[data[pos - 1], data[pos]] >= self._needs[data[1:][pos]]
        )
        return can_split

    def are_plain(self, pieces: pa.Array) -> np.ndarray:
        """Return a mask of the pieces that are plain words."""
        if self._plain_word is None:
            return np.zeros(len(pieces), bool)
        return pc.match_substring_regex(pieces, self._plain_word).to_numpy(
            zero_copy_only=False
        )

    def spell(self, word: str) -> str:
        """Normalize a plain word to the form that the tokenizer's model expects."""
        return word.translate(self._table)

    def _spellings(self, characters, prefix: str) -> dict[str, str]:
        """Map each character to its normalized form, if `prefix` + character + "a" stays one word."""
        probes = (
            (character, self._split(f"{prefix}{character}a"))
            for character in characters
        )
        return {
            character: words[0][len(prefix) : -1]
            for character, words in probes
            if len(words) == 1
            and words[0].startswith(prefix)
            and words[0].endswith("a")
        }

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
