import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gridspark.llm import byte_bpe
from gridspark.llm.tokenizing import tokenizer_file
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import create_dataframe, plan_of, values

RANK_FILE = "byte_bpe_50k.tiktoken"


def tiktoken_encoding():
    lines = map(bytes.split, Path(tokenizer_file(RANK_FILE)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.DEFAULT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteBpe.from_rank_file(tokenizer_file(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    return tiktoken_encoding().encode_ordinary


def test_byte_alphabet_matches_huggingface():
    assert sorted(byte_bpe.BYTE_CHARACTERS) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.text("ast'1.=é漢🙂  \n\t\x1c\x85\xa0\u2003\u200b\u3000", max_size=24),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tiktoken(codec, expected_ids, texts):
    offsets, ids = codec.encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        *map(expected_ids, texts)
    ]


def test_encoding_matches_reference_ids_and_offsets_and_round_trips(
    spark, codec, expected_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50_000, "cc")),
        *[(20, "=" * 3000)] * 2,
    ]
    input_df = corpus.with_conflicting_columns(documents(spark, rows), "token_ids")
    encoded_df = byte_bpe.encode(input_df, codec, with_offsets=True)
    results = byte_bpe.decode(encoded_df, codec).collect()
    hf_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    assert len(results) == len(rows)
    for row in results:
        text = row.text or ""
        assert row.token_ids == expected_ids(text)
        assert (
            list(zip(row.token_starts, row.token_stops))
            == hf_tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, row.decoded_bytes) == (text, text.encode())
    corpus.assert_conflicting_columns_preserved(results)


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, codec, expected_ids):
    ids = expected_ids("a漢")
    assert len(ids) > 2
    id_sequences = [ids, ids[:-1], [ids[0], None, -1, 10**6], [], None]
    df = create_dataframe(
        spark, [*enumerate(id_sequences)], "n int, token_ids array<int>"
    )
    decoded_df = byte_bpe.decode(df, codec)
    assert "Exchange" not in plan_of(decoded_df)
    assert values(decoded_df, "n", "decoded_text", "decoded_bytes") == [
        (0, "a漢", "a漢".encode()),
        (1, "a\ufffd", "a漢".encode()[:-1]),
        (2, "a\ufffd\ufffd\ufffd", "a\ufffd\ufffd\ufffd".encode()),
        (3, "", b""),
        (4, "", b""),
    ]


def test_custom_pattern_allows_merges_across_spaces():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256, b"a b": 257}
    _, ids = byte_bpe.ByteBpe.from_ranks(ranks, r"[^\n]+|\n").encoder.encode(
        pa.array(["a b\na"])
    )
    np.testing.assert_array_equal(ids, [257, 10, 97])
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.ByteBpe.from_ranks({b"a": 0})
