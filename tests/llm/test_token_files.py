import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridspark.llm import varbyte
from gridspark.llm.arrays import lengths_to_offsets
from gridspark.llm.token_files import decode_file, read_token_files, write_token_files
from gridspark.llm.tokenizing import BatchTokenizer, tokenizer_file
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

VOCABULARY_FILE = "word_bpe_49k.json"
END = 2


def test_varbyte_encoding_matches_expected_bytes():
    numbers = np.array([1, 256, 65536, 2**32 - 1, 7])
    (_, control), (_, data) = varbyte.encode(np.array([0, 5]), numbers)
    assert control.tobytes() == bytes([0b11100100, 0])
    assert data.tobytes().hex(" ") == "01 00 01 00 00 01 ff ff ff ff 07 00 00 00"


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=11), max_size=5))
def test_varbyte_round_trip(rows):
    lengths = np.array([len(row) for row in rows], int)
    flat_values = [n for row in rows for n in row]
    (_, control), (_, data) = varbyte.encode(
        lengths_to_offsets(lengths), np.array(flat_values, np.uint32)
    )
    assert varbyte.decode(lengths, control, data).tolist() == flat_values


@pytest.mark.parametrize("by_word", [True, False])
def test_batch_token_ids_match_reference_under_unicode_normalisation(by_word):
    rng = random.Random(1)
    alphabet = (
        "aeS'1.   \n\t\xa0\u2000\u0301\u0323\u0344\u0958İßΣﬁ\u1100\u1161\u11a8漢🙂"
    )
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    tokenizer = BatchTokenizer.from_file(tokenizer_file(VOCABULARY_FILE), by_word)
    for batch in (texts[:2000], texts[1000:]):
        offsets, token_ids = tokenizer.encode(pa.array(batch))
        expected = tokenizer.tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [
            sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
        ] == [e.ids for e in expected]


def test_documents_round_trip_in_order_across_multiple_files(spark, folder):
    rows = [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS, start=1)] + [
        (None, "no id")
    ]
    rows += [(n * 7919 % 400, generate_text(n, n % 90)) for n in range(400)]
    rows += [(2**62, "twice")] * 2 + [(500, generate_text(1, 60_000, "bb"))]
    tokenizer = BatchTokenizer.from_file(tokenizer_file(VOCABULARY_FILE), by_word=True)
    input_df = corpus.with_conflicting_columns(documents(spark, rows))
    write_token_files(input_df, tokenizer, folder, END, file_bytes=40_000)

    reference_tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    sequences = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], start, len(sequence), sequence)
        for row, start, sequence in zip(rows, offsets, sequences)
    ]
    assert [
        *map(tuple, read_token_files(spark, folder).orderBy("start").collect())
    ] == expected

    # The files can be read in filename order without Spark.
    part_files = sorted(Path(folder).glob("*.svb"))
    token_ids = [n for sequence in sequences for n in sequence]
    ids_by_rank = np.fromfile(f"{folder}/ranks.bin", "<u4")
    rank_chunks = [
        chunk
        for part_file in part_files
        for _, chunk in decode_file(part_file.read_bytes())
    ]
    assert (
        len(part_files) > 3
        and ids_by_rank[np.concatenate(rank_chunks)].tolist() == token_ids
    )
    counts = Counter(token_ids)
    assert ids_by_rank[: len(counts)].tolist() == sorted(
        counts, key=lambda n: (-counts[n], n)
    )

    with pytest.raises(ValueError, match="not as long"):
        next(decode_file(part_files[0].read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(input_df, tokenizer, folder, END)
