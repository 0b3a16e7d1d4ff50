import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridspark.llm import ppm, unigram
from gridspark.llm.count_models import score_documents
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import create_dataframe, values

TRAINING_TEXTS = (
    [generate_text(n, 40) for n in range(30)]
    + EDGE_CASE_TEXTS[:6]
    + ["abracadabra"] * 2
)
HELD_OUT_TEXTS = [
    generate_text(99, 50),
    generate_text(98, 20, "cc"),
    "abracadabr abrad",
    *EDGE_CASE_TEXTS[6:],
]


def split_words(text):
    return (text or "").encode().lower().split()


def build_reference_ppm(training_texts, order):
    """Return a function that computes a text's log10 probability using byte-level PPM with exclusion."""

    def iter_byte_contexts(text):
        data = b"\n" * order + b" ".join(split_words(text)) + b"\n"
        for pos in range(order, len(data)):
            yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for text in training_texts for pair in iter_byte_contexts(text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1

    def compute_probability(contexts, byte):
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            symbol_counts = {
                symbol: n
                for symbol, n in context_counts[context].items()
                if symbol not in excluded
            }
            if symbol_counts:
                denominator = sum(symbol_counts.values()) + len(symbol_counts)
                if byte in symbol_counts:
                    return escape_prob * symbol_counts[byte] / denominator
                escape_prob *= len(symbol_counts) / denominator
                excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*pair)) for pair in iter_byte_contexts(text)
    )


def test_scores_match_reference_ppm_regardless_of_broadcast_limit(spark):
    training_df = documents(spark, TRAINING_TEXTS)
    texts = TRAINING_TEXTS + HELD_OUT_TEXTS
    models = {
        "deep": ppm.train(training_df, 4, 100),
        "shallow": ppm.train(training_df, 1, 0),
    }
    assert 0 < models["deep"].frequent.count() <= 100
    rows = score_documents(documents(spark, texts), models).orderBy("doc_id").collect()
    for name, order in [("deep", 4), ("shallow", 1)]:
        expected = list(map(build_reference_ppm(TRAINING_TEXTS, order), texts))
        assert [row[name].log_p for row in rows] == pytest.approx(expected)


def test_byte_probabilities_sum_to_one_per_context(spark):
    model = ppm.train(documents(spark, TRAINING_TEXTS), order=3)
    contexts = [b"abr", b"zra", b"zzz", b"\n\n\n"]
    items = [
        (c, int.from_bytes(c + bytes([n]), "little"))
        for c in contexts
        for n in range(256)
    ]
    log_probs_df = model.look_up(
        create_dataframe(spark, items, "before binary, item long")
    )
    totals_df = log_probs_df.groupBy("before").agg(
        F.sum(F.pow(10, "log_p")).alias("total")
    )
    assert values(totals_df, "total") == pytest.approx([1] * len(contexts))


def test_unigram_baseline_handles_null_and_duplicate_ids_and_long_text(spark):
    counts = Counter(
        word for text in TRAINING_TEXTS for word in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = [
        *enumerate(HELD_OUT_TEXTS),
        (0, "another text"),
        *[(None, None)] * 2,
        (9, generate_text(1, 400_000)),
    ]
    model = unigram.train(documents(spark, TRAINING_TEXTS), broadcast_items=20)
    scores_df = score_documents(
        corpus.with_conflicting_columns(documents(spark, rows)), {"words": model}
    )
    assert model.training_items == counts.total()

    expected = []
    for doc_id, text in rows:
        frequencies = [counts[word] for word in [*split_words(text), None]]
        log_p = math.fsum(math.log10((n + 0.5) / smoothed_total) for n in frequencies)
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(n > 0 for n in frequencies),
                pytest.approx(log_p),
            )
        )
    expected.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert values(scores_df.select("doc_id", "words.*")) == expected


def test_empty_model_scores_eight_bits_per_byte(spark):
    model = ppm.train(documents(spark, []))
    scores_df = score_documents(
        documents(spark, [None, "ab " * 1_000_000]), {"bytes": model}
    )
    bits = [-log_p / math.log10(2) for log_p in values(scores_df, "bytes.log_p")]
    assert bits == pytest.approx([8 * 3_000_000, 8])
