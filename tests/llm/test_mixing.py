import re
from collections import Counter

import numpy as np
import pytest

from gridspark.llm import domains, mixing
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.rows import create_dataframe, plan_of, values

LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 400, domain), domain)
        for n in range(30)
        for domain in corpus.SYLLABLES
    ]
    return domains.train(
        create_dataframe(spark, [*rows, (None, "zz"), ("text", None)], LABELLED_SCHEMA),
        80,
    )


@pytest.fixture(scope="module")
def skewed(spark):
    labels = ["aa"] * 700 + ["bb"] * 200 + ["cc"] * 100
    rows = [
        (n, generate_text(n, 20 + n % 30, domain), domain)
        for n, domain in enumerate(labels)
    ]
    rows += [
        (-n, f"{generate_text(n, 20)} {generate_text(n, 20, 'cc')}", "both")
        for n in range(1, 100)
    ]
    return documents(spark, rows, "doc_id long, text string, truth string")


def expected_tokens(mixture):
    rows = mixture.rates.collect()
    assert min(row.rate for row in rows) >= 0
    return sum(
        row.rate * row.n_rows * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_posteriors_are_confident_for_single_domain_and_split_for_mixed_documents(
    model, skewed
):
    rows = domains.predict_memberships(skewed, model).join(skewed, "doc_id").collect()
    np.testing.assert_allclose([sum(row.posteriors) for row in rows], 1)
    single_domain_rows = [row for row in rows if row.truth != "both"]
    assert all(
        row.posteriors[model.domains.index(row.truth)] > 0.99
        for row in single_domain_rows
    )
    assert (
        sum(0.05 < row.posteriors[0] < 0.95 for row in rows if row.truth == "both") > 30
    )


def test_expected_and_resampled_token_counts_match_targets(model, skewed):
    mixture = mixing.fit_mixture(
        skewed, model, {"aa": 1, "bb": 1, "cc": 2}, total_tokens=40_000
    )
    assert mixture.is_matched
    np.testing.assert_allclose(
        expected_tokens(mixture), [10_000, 10_000, 20_000], atol=4
    )

    resampled_df = mixing.resample(skewed, mixture)
    for plan in map(
        plan_of, (domains.predict_memberships(skewed, model), resampled_df)
    ):
        assert not re.search("Python|Pandas|InArrow", plan)
    token_counts = Counter()
    for row in resampled_df.collect():
        token_counts[row.truth] += len(row.text.split())
    assert token_counts["bb"] == pytest.approx(10_000, rel=0.1)
    assert token_counts["cc"] + token_counts["both"] / 2 == pytest.approx(
        20_000, rel=0.15
    )


def test_fit_converges_when_rates_are_clipped_to_zero(model, skewed):
    mixture = mixing.fit_mixture(
        skewed, model, {"aa": 1, "bb": 30, "cc": 69}, total_tokens=10_000
    )
    assert mixture.is_matched and mixture.rates.where("rate = 0").count() > 500
    np.testing.assert_allclose(expected_tokens(mixture), [100, 3000, 6900], atol=1)


def test_infeasible_targets_are_logged_and_invalid_weights_raise(spark, model, caplog):
    input_df = documents(spark, [generate_text(n, 50) for n in range(5)])
    mixture = mixing.fit_mixture(input_df, model, {"aa": 1, "bb": 1})
    assert not mixture.is_matched and "out of reach" in caplog.text
    assert mixture.expected["aa"] == pytest.approx(125)
    for weights in ({"dd": 1}, {"aa": -1, "bb": 2}, {}):
        with pytest.raises(ValueError, match="weights must"):
            mixing.fit_mixture(input_df, model, weights)


def test_resample_handles_nulls_duplicate_ids_and_extreme_lengths(spark, model):
    rows = [
        (None, generate_text(1, 30)),
        *[(1, generate_text(2, 10))] * 2,
        (1, generate_text(3, 200_000)),
    ]
    rows += [(2, None), (3, "")]
    input_df = corpus.with_conflicting_columns(documents(spark, rows))
    mixture = mixing.fit_mixture(
        input_df, model, mixing.temperature_weights(1), total_tokens=2 * 200_050
    )
    assert values(mixture.rates, "doc_id", "n_rows", "n_tokens") == [
        *[(1, 1, 200_000), (1, 2, 10)],
        *[(2, 1, 0), (3, 1, 0), (None, 1, 30)],
    ]
    assert values(mixing.resample(input_df, mixture)) == values(
        input_df.union(input_df)
    )


def test_resample_with_empty_model_returns_input_unchanged(spark):
    input_df = documents(spark, [generate_text(1, 5), None])
    model = domains.train(create_dataframe(spark, [], LABELLED_SCHEMA))
    mixture = mixing.fit_mixture(input_df, model, mixing.temperature_weights(0.5))
    assert values(mixing.resample(input_df, mixture)) == values(input_df)
