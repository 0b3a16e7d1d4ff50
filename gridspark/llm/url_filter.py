"""URL filtering with explicit allow/block rules and a logistic regression fallback.

The features are hashed character n-grams of the host and the path, each mapped to its own half of
the weight vector. The model is fitted on a bounded sample of a labelled table and broadcast, so
classifying a table of any size takes one scan and no shuffle.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import broadcast, utf8_text, with_arrow_columns
from gridspark.llm.frames import bounded_sample
from gridspark.llm.logistic import SparseRows, fit_logistic, sigmoid
from gridspark.llm.ngrams import code_points, hashed_ngrams

ALLOW, BLOCK = "allow", "block"

_HASH_BITS = 16
_NGRAM_LENGTHS = (3, 4, 5)
_BIAS_INDEX = 2 << _HASH_BITS


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights, ordered as host buckets, path buckets, then the bias."""

    weights: np.ndarray

    def block_probability(self, addresses: pa.Array) -> np.ndarray:
        """Return the block probability of each address (a host followed by its path)."""
        return sigmoid(_build_features(addresses).times(self.weights))


def extract_host(url: Column) -> Column:
    """Extract the host after the first `://` up to `/`, `?` or `#`, lowercasing A-Z; empty if absent."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the matching `rule` and its `verdict`.

    A rule is a host and a path prefix, such as `example.com/en/`, mapped to allow or block. It
    matches that host and its subdomains. The longest rule takes precedence, with ties going to the
    longer host. If none matches, `rule` and `verdict` are null. A null url has an empty host and path.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            "each rule needs a host, a path and the verdict allow or block"
        )
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule), -rule.index("/"), rule))

    def matches_rule(rule: str) -> Column:
        host, path_prefix = rule.split("/", 1)
        dotted_host = F.concat(F.lit("."), "host")
        return dotted_host.endswith(f".{host}") & F.col("path").startswith(
            f"/{path_prefix}"
        )

    def get_first_match(value_fn) -> Column:
        cases = (F.when(matches_rule(rule), value_fn(rule)) for rule in sorted_rules)
        return F.coalesce(*cases, F.lit(None).cast("string"))

    parsed = pages.withColumns(
        {"host": extract_host(utf8_text("url")), "path": extract_path(utf8_text("url"))}
    )
    return parsed.withColumns(
        {"rule": get_first_match(str), "verdict": get_first_match(rules.get)}
    )


def train(
    labelled_df: DataFrame, max_examples: int = 20_000, penalty: float = 1e-4
) -> UrlModel:
    """Fit on at most `max_examples` distinct rows of `url` and `verdict`, with an L2 `penalty`.

    Rows with a null url or a verdict other than allow or block are ignored. With no training rows,
    the model predicts 0.5 for every input.
    """
    url = utf8_text("url")
    examples = (
        labelled_df.filter(
            F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
        )
        .select(
            F.concat(extract_host(url), extract_path(url)), F.col("verdict") == BLOCK
        )
        .toDF("address", "blocked")
    )
    addresses, labels = (
        bounded_sample(examples.distinct(), max_examples).toArrow().columns
    )
    if len(addresses) == 0:
        return UrlModel(np.zeros(_BIAS_INDEX + 1))
    features = _build_features(addresses.combine_chunks())
    return UrlModel(fit_logistic(features, labels.to_numpy(), penalty))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run `apply_rules`, add the model's `block_probability`, and fill in every missing `verdict`.

    Rows with no matching rule are blocked if the probability exceeds `threshold`, otherwise allowed.
    """
    broadcast_model = broadcast(pages, model)
    scored = with_arrow_columns(
        apply_rules(pages, rules or {}),
        F.concat("host", "path"),
        lambda addresses: [broadcast_model.value.block_probability(addresses)],
        "block_probability double",
    )
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _build_features(addresses: pa.Array) -> SparseRows:
    """Build hashed n-gram features, scaled by 1/sqrt(count) so long paths don't outweigh the host."""
    row_indices = np.arange(len(addresses))
    entries = [
        (row_indices, np.full(len(addresses), _BIAS_INDEX), np.ones(len(addresses)))
    ]
    parts = pc.extract_regex(addresses, "(?s)(?P<host>[^/]*)(?P<path>.*)").flatten()
    for part_index, texts in enumerate(parts):
        for offsets, buckets in hashed_ngrams(
            *code_points(texts, "#"), _NGRAM_LENGTHS, _HASH_BITS
        ):
            counts = np.diff(offsets)
            rows = np.repeat(row_indices, counts)
            entries.append(
                (rows, buckets + (part_index << _HASH_BITS), counts[rows] ** -0.5)
            )
    return SparseRows(
        *map(np.concatenate, zip(*entries)), (len(addresses), _BIAS_INDEX + 1)
    )
