import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from gridspark.llm import language
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.rows import values

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 60, lang), lang)
        for n in range(20)
        for lang in corpus.SYLLABLES
    ]
    return language.train(
        documents(spark, [*rows, (None, "zz"), ("text", None)], LABELLED_SCHEMA)
    )


def test_scores_match_reference_naive_bayes(spark):
    def extract_ngrams(text):
        normalised = re.sub("[^a-zé]+", " ", f" {text.lower()} ")
        return [
            normalised[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(normalised) - size + 1)
        ]

    training_texts = {"x": ["ab ab, BA", "aab"], "y": ["bé ba 12 éb"]}
    class_scores = {}
    for lang, texts in training_texts.items():
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        total = counts.total() + 0.1 * 2**17
        likelihoods = ((counts[ngram] + 0.1) / total for ngram in extract_ngrams("Ba!"))
        class_scores[lang] = len(texts) * math.prod(likelihoods)

    rows = [(text, lang) for lang, texts in training_texts.items() for text in texts]
    (predicted_lang,), (score,) = language.train(
        documents(spark, rows, LABELLED_SCHEMA)
    ).predict(pa.array(["Ba!"]))
    assert predicted_lang == max(class_scores, key=class_scores.get)
    assert score == pytest.approx(
        class_scores[predicted_lang] / sum(class_scores.values()), rel=1e-4
    )


def test_identify_classifies_unseen_documents_by_full_text_only(spark, model):
    rows = [
        (generate_text(-n, 6, lang).upper(), lang)
        for n in range(1, 40)
        for lang in corpus.SYLLABLES
    ]
    rows += [
        (f"{generate_text(1, 50_000)} {generate_text(2, 150_000, 'bb')}", "bb")
    ] * 2
    rows += [(text, "und") for text in (None, "", " \n", "12 + 3 = ? 🙂 ½")]
    input_df = documents(spark, rows, "text string, truth string")
    results = language.identify(
        corpus.with_conflicting_columns(input_df, "lang", "SCORE"), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc") and len(results) == len(rows)
    for row in results:
        assert row.lang_pred == row.truth
        assert row.score == 0 if row.truth == "und" else 0.9 < row.score <= 1
    corpus.assert_conflicting_columns_preserved(results)


def test_filter_drops_low_confidence_texts_and_unselected_languages(spark, model):
    input_df = documents(
        spark, [generate_text(1, 30), generate_text(2, 30, "bb"), "ע", "42", None]
    )
    input_df = corpus.with_conflicting_columns(input_df, "score", "lang_pred")
    assert values(language.filter_by_language(input_df, model)) == values(
        input_df.filter("doc_id < 2")
    )
    assert values(
        language.filter_by_language(input_df, model, languages=["bb"]), "doc_id"
    ) == [1]


def test_ties_are_broken_alphabetically(spark):
    model = language.train(
        documents(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    )
    assert [column[0] for column in model.predict(pa.array(["same"]))] == ["x", 0.5]


def test_empty_model_predicts_und_and_keeps_texts_with_letters(spark):
    model = language.train(documents(spark, [], LABELLED_SCHEMA))
    input_df = documents(spark, ["word", "42"])
    assert (
        values(language.identify(input_df, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert values(language.filter_by_language(input_df, model), "text") == ["word"]
