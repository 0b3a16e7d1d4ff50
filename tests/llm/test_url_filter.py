"""Test URL filtering. All URLs in this module are fictitious."""

import numpy as np
import pytest

from gridspark.llm import url_filter
from gridspark.llm.logistic import SparseRows, fit_logistic, sigmoid
from gridspark.llm.queries import URL_RULES
from tests.llm import corpus
from tests.rows import create_dataframe, plan_of, values

LABELLED_SCHEMA = "url string, verdict string"

RULE_CASES = [
    (
        "https://A.Example.COM/en/X?q=/#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://www.example.com/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("x://net/es/\n://a.com/", "net", "/es/\n://a.com/", "net/es/", "block"),
    ("http://Éthernet/fr/", "Éthernet", "/fr/", None, None),
    ("file:///fr/#", "", "/fr/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_labelled_urls(seeds):
    """Return (url, label) pairs, blocking `casino` only in the host and `pills` only in the path."""
    templates = {
        "http://{}casino.example/{}": "block",
        "http://{}.example/pills/{}": "block",
        "http://{}.example/casino/{}": "allow",
        "http://{}pills.example/{}": "allow",
        "http://{}.example/{}": "allow",
    }
    return [
        (template.format(*corpus.words(seed, 2)), label)
        for seed in seeds
        for template, label in templates.items()
    ]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_dataframe(spark, [case[:1] for case in RULE_CASES], "url string")
    assert set(values(url_filter.apply_rules(pages_df, URL_RULES))) == set(RULE_CASES)
    with pytest.raises(ValueError):
        url_filter.apply_rules(pages_df, {"com": "block"})


def test_model_classifies_unseen_urls_and_rules_override_predictions(spark):
    invalid_rows = [
        (None, "block"),
        ("http://a.example/", None),
        ("http://b.example/", "maybe"),
    ]
    model = url_filter.train(
        create_dataframe(
            spark, generate_labelled_urls(range(80)) + invalid_rows, LABELLED_SCHEMA
        ),
        300,
    )
    held_out = (
        generate_labelled_urls(range(100, 140))
        + [("http://ourcasino.example/help", "allow")] * 2
    )
    pages_df = corpus.with_conflicting_columns(
        create_dataframe(spark, held_out, "url string, truth string"), "host", "Verdict"
    )
    classified_df = url_filter.classify_urls(
        pages_df, model, {"ourcasino.example/": "allow"}
    )
    assert "Exchange" not in plan_of(classified_df)
    rows = classified_df.collect()
    assert len(rows) == len(held_out) and all(row.verdict == row.truth for row in rows)
    assert rows[-1].block_probability > 0.5
    corpus.assert_conflicting_columns_preserved(rows)


def test_empty_model_allows_urls_by_default(spark):
    urls = [case[:1] for case in RULE_CASES] + [
        ("http://long.example/" + "é" * 300_000,)
    ]
    model = url_filter.train(create_dataframe(spark, [], LABELLED_SCHEMA))
    classified_df = url_filter.classify_urls(
        create_dataframe(spark, urls, "url string"), model
    )
    assert values(classified_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ] * len(urls)


def test_logistic_fit_minimises_regularised_loss():
    rng = np.random.default_rng(1)
    dense = rng.standard_normal((200, 8)) * (rng.random((200, 8)) < 0.5)
    labels = rng.random(200) < sigmoid(dense @ rng.standard_normal(8))
    features = SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)
    weights = fit_logistic(features, labels, penalty=0.01)
    gradient = (
        dense.T @ (1 / (1 + np.exp(-dense @ weights)) - labels) / 200 + 0.01 * weights
    )
    assert np.abs(gradient).max() < 1e-5
