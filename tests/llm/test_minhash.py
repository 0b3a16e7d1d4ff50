import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridspark.llm import minhash
from gridspark.llm.minhash import drop_near_duplicates, near_duplicate_classes
from gridspark.llm.signatures import MinHash
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.rows import create_dataframe, values


def brute_force_dedup(texts, shingle_size):
    def extract_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(1, len(words) - shingle_size + 1))
            if words
        }

    shingle_sets = dict(enumerate(map(extract_shingles, texts)))
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    components = corpus.reference_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in shingle_sets
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize("size", [2, 5])
def test_duplicate_classes_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(minhash, "_TILE_DOCUMENTS", 8)
    rng = random.Random(size)
    texts = [
        apply_random_edits(generate_text(n % 3, 100), rng.randrange(24 // size), rng)
        for n in range(150)
    ]
    texts += [make_numbered_text(start, start + 60) for start in range(0, 150, 5)]
    texts += (
        [generate_text(n, 30) for n in range(10, 40)]
        + corpus.EDGE_CASE_TEXTS * 2
        + ["ONE", "É", "é"]
    )
    rng.shuffle(texts)
    classes_df = near_duplicate_classes(
        documents(spark, texts), MinHash(shingle_words=size)
    )
    assert values(classes_df) == brute_force_dedup(texts, size)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = generate_text("long", 200_000)
    texts = [
        make_numbered_text(0, 104),
        make_numbered_text(0, 84),
        make_numbered_text(200, 304),
        make_numbered_text(200, 283),
    ]
    texts += [
        long_text,
        f"{long_text} more",
        f"{long_text} {generate_text('other ending', 100_000)}",
    ]
    classes_df = near_duplicate_classes(
        corpus.with_conflicting_columns(documents(spark, texts))
    )
    assert [row[1] for row in values(classes_df, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_large_near_duplicate_group_needs_one_comparison_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirmed = minhash._confirmed
    monkeypatch.setattr(
        minhash,
        "_confirmed",
        lambda tiled_df, *args: candidate_counts.append(tiled_df.count())
        or original_confirmed(tiled_df, *args),
    )
    rng = random.Random(3)
    texts = [apply_random_edits(generate_text(1, 200), 1, rng) for _ in range(1500)]
    assert set(
        values(near_duplicate_classes(documents(spark, texts)), "component_id")
    ) == {0}
    assert sum(candidate_counts) < 1.1 * len(texts)


def test_long_texts_get_smaller_tiles(spark):
    schema = "group long, doc_id long, is_inner boolean, n_shingles long"
    rows = [(size, n, n > 0, size) for size in (100, 100_000) for n in range(200)]
    tile_sizes_df = (
        minhash._tile_groups(create_dataframe(spark, rows, schema))
        .groupBy("group", "low", "high")
        .count()
    )
    (_, short_text_tile_size), (_, long_text_tile_size) = values(
        tile_sizes_df.groupBy("group").agg(F.max("count"))
    )
    assert short_text_tile_size == 200 and long_text_tile_size < 15


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(spark, bits):
    hasher = MinHash(shingle_words=1, bits=bits)
    rows = []
    for shift, similarity in [(0, 1.0), (10, 0.8), (30, 0.5), (90, 0.0)]:
        left_signatures, right_signatures = (
            hasher.sign(
                pa.array(
                    [
                        make_numbered_text(n + offset, n + offset + 90)
                        for n in range(0, 20_000, 200)
                    ]
                )
            )[2]
            for offset in (0, shift)
        )
        assert len(left_signatures[0]) * 64 == hasher.minima * bits
        rows += [
            (similarity, *pair)
            for pair in zip(left_signatures.to_pylist(), right_signatures.to_pylist())
        ]
    pairs_df = create_dataframe(
        spark, rows, "similarity double, one array<long>, other array<long>"
    )
    means_df = pairs_df.groupBy("similarity").agg(
        F.avg(hasher.estimate(F.col("one"), F.col("other")))
    )
    np.testing.assert_allclose(*zip(*means_df.collect()), atol=0.02)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (9, text.upper()),
        (None, text),
        (None, text),
        (3, None),
        (4, ""),
    ]
    rows += [(7, other_text), (7, generate_text(3, 50)), (8, other_text)]
    input_df = corpus.with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id") == [3, 4, 5, 7, None, None]
    corpus.assert_conflicting_columns_preserved(deduplicated_df.collect())


@pytest.mark.parametrize("settings", [{"bits": 3}, {"minima": 10}, {"threshold": 0}])
def test_invalid_settings_raise_value_error(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
