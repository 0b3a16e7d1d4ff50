import random

import pytest

from gridspark.llm import substrings
from gridspark.llm.substrings import drop_repeats, remove_repeats, repeated_spans
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.rows import values


def brute_force_dedup(texts, window):
    """Return (removed word count, remaining words) per text after removing windows seen in earlier texts."""
    seen, results = set(), []
    for words in ((text or "").encode().split() for text in texts):
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed_indices = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        results.append(
            (
                len(removed_indices),
                [word for n, word in enumerate(words) if n not in removed_indices],
            )
        )
        seen.update(ngrams)
    return results


def check(spark, texts, window=50, anchor_words=20):
    rows = values(remove_repeats(documents(spark, texts), window, anchor_words))
    actual = [(n_removed, (text or "").encode().split()) for _, text, n_removed in rows]
    assert actual == brute_force_dedup(texts, window)


@pytest.mark.parametrize(("window", "anchor_words"), [(12, 3), (9, 9)])
def test_dedup_handles_ambiguous_anchors_from_two_word_vocabulary(
    spark, monkeypatch, window, anchor_words
):
    monkeypatch.setattr(substrings, "_SEEDS_PER_CELL", 16)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    check(spark, texts, window, anchor_words)


def test_dedup_handles_overlapping_periodic_and_long_texts(spark):
    rng = random.Random(1)
    passage = corpus.words("passage", 300)
    texts = corpus.EDGE_CASE_TEXTS * 2
    for n in range(120):
        start = rng.randrange(250)
        span = passage[start : start + rng.choice([30, 49, 50, 51, 120])]
        texts.append(
            "\n".join(
                [
                    generate_text(n, rng.randrange(40)),
                    "\t".join(span),
                    generate_text(-n, n % 3),
                ]
            )
        )
    texts += ["x " * 60, "x " * 5000, "y z " * 20, "y z " * 400, "z y " * 30]
    texts += [
        generate_text("long", 200_000),
        f"new {generate_text('long', 150_000)} ending",
    ]
    check(spark, texts)


def test_finds_repeated_window_absent_from_first_document_with_its_anchor(spark):
    words = [f"w{n}" for n in range(50)]
    partial_windows = " ".join([*words[:49], *corpus.words(1, 60), *words[1:]])
    texts = [
        f"{generate_text(n, 40)} {partial_windows} {generate_text(-n, 40)}"
        for n in range(9)
    ] + [" ".join(words)] * 2
    spans_df = repeated_spans(documents(spark, texts)).filter("doc_id >= 9")
    assert values(spans_df, "doc_id", "start", "stop", "source_id") == [(10, 0, 50, 9)]


def test_removes_only_repeated_span_and_handles_null_and_duplicate_ids(spark):
    passage = generate_text(1, 50)
    passage_with_context = f"\n Keep\tthis.\n\n{passage}\n\nAnd  this. "
    rows = [
        (1, passage),
        (1, f"x {passage}"),
        (2, passage_with_context),
        (2, passage_with_context),
        (2, "short"),
    ]
    rows += [
        (None, passage_with_context),
        (3, None),
        (4, passage),
        (5, passage.upper()),
    ]
    result_df = remove_repeats(
        corpus.with_conflicting_columns(documents(spark, rows), "n_removed")
    )
    assert values(result_df, "doc_id", "n_removed", "text") == [
        (1, 0, passage),
        (1, 0, f"x {passage}"),
        (2, 0, "short"),
        *[(2, 50, "\n Keep\tthis.\n\nAnd  this. ")] * 2,
        (3, 0, None),
        (4, 50, ""),
        (5, 0, passage.upper()),
        (None, 0, passage_with_context),
    ]
    corpus.assert_conflicting_columns_preserved(result_df.collect())


def test_drops_only_fully_duplicated_documents(spark):
    input_df = corpus.with_conflicting_columns(
        documents(spark, [generate_text(1, 60)] * 2 + ["", None]), "n_removed"
    )
    deduplicated_df = drop_repeats(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "n_removed") == [
        (0, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]
