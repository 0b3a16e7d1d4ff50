import random
import string

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridspark.llm.tokenizing import BatchTokenizer, tokenizer_file
from gridspark.llm.word_rules import WordRules


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def library(request):
    return Tokenizer.from_file(tokenizer_file(request.param))


def assert_same_ids(reference_tokenizer, texts):
    offsets, token_ids = BatchTokenizer(
        reference_tokenizer.to_str(), by_word=True
    ).encode(pa.array(texts))
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


def test_splits_words_from_punctuation(library):
    rules = WordRules(library)
    text = "Café, да! 12.5 <|endoftext|>".encode()
    boundaries = [
        0,
        *np.flatnonzero(rules.can_cut(np.frombuffer(text, np.uint8))),
        len(text),
    ]
    segments = [
        text[start:stop].decode() for start, stop in zip(boundaries, boundaries[1:])
    ]
    assert segments == ["Café", ",", " да", "!", " 12.5", " <|endoftext|>"]
    assert rules.are_plain(pa.array(segments)).tolist() == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]


def test_token_ids_match_reference_for_all_one_and_two_byte_characters(library):
    templates = ["{0}", " {0}{0}, x{0}'s\n{0}y.", "É{0}≠ {0}<|endoftext|>{0}"]
    assert_same_ids(
        library,
        [
            template.format(chr(code_point))
            for code_point in range(0x800)
            for template in templates
        ],
    )


def test_token_ids_match_reference_for_random_texts(library):
    rng = random.Random(2)
    base_alphabet = [
        *"aelrstS   \n\t",
        *string.punctuation,
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = []
    for _ in range(5000):
        alphabet = base_alphabet + [chr(rng.randrange(0x530)) for _ in range(40)]
        texts.append("".join(rng.choices(alphabet, k=rng.randrange(30))))
    assert_same_ids(library, texts)


def test_added_tokens_are_found_inside_words_and_across_punctuation(library):
    library.add_tokens(["alom", "e.g."])
    assert_same_ids(library, ["kalomi alom, e.g. this.", "Kalomi"])
