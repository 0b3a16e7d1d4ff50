"""Soft domain classification using naive Bayes over hashed words, trained on a labelled table.

Training and prediction use only DataFrame functions, so rows never leave the JVM.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.frames import WORD_PATTERN, bounded_sample, storing_only_result
from gridspark.storage.scratch import materialize

# Together these limit the broadcast weights to 32 MB.
MAX_DOMAINS = 64
_BUCKETS = 1 << 16
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainModel:
    """Sorted domains, their log priors, and an array of log `likelihoods` per word `bucket`."""

    domains: tuple[str | None, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


def train(labelled_df: DataFrame, max_examples: int = 10_000) -> DomainModel:
    """Fit a model on at most `max_examples` rows with a non-null `text` and `domain`.

    If there are no such rows, the model has the single domain None. Raises ValueError if the
    sample has more than `MAX_DOMAINS` domains.
    """
    examples = labelled_df.select("text", F.col("domain").cast("string")).dropna()
    bucket_counts = _word_counts(examples, max_examples)
    totals = (
        bucket_counts.groupBy("domain").agg(F.sum("texts"), F.sum("words")).collect()
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"a model can hold {MAX_DOMAINS} domains at most")
    domains, doc_counts, word_counts = zip(*sorted(totals) or [(None, 1, 0)])

    def log_likelihood(domain: str | None, total_words: int) -> Column:
        count = F.sum(F.when(F.col("domain") == domain, F.col("words")).otherwise(0))
        return F.log((count + _SMOOTHING) / (total_words + _SMOOTHING * _BUCKETS))

    log_likelihoods = F.array(*map(log_likelihood, domains, word_counts)).alias(
        "likelihoods"
    )
    weights = materialize(bucket_counts.groupBy("bucket").agg(log_likelihoods))
    return DomainModel(
        domains, tuple(math.log(n / sum(doc_counts)) for n in doc_counts), weights
    )


def predict_memberships(
    documents: DataFrame, model: DomainModel, max_effective_words: int = 8
) -> DataFrame:
    """Return the domain `posteriors` and word count (`n_tokens`) for each distinct document.

    Documents are keyed by the nullable `doc_id` and the text hash `edition`; `n_rows` is the row
    count per key. Words are not independent, so naive Bayes would be overconfident even on a text
    split evenly between two domains. To compensate, a text's mean log likelihood is scaled by its
    word count capped at `max_effective_words`. A text with no words gets the priors.
    """
    indices = range(len(model.domains))
    totals = (
        _words(documents.select("doc_id", edition().alias("edition"), "text"))
        .join(F.broadcast(model.weights), "bucket", "left")
        .groupBy("doc_id", "edition")
        .agg(
            F.count_if("is_first").alias("n_rows"),
            F.count("bucket").alias("words"),
            F.array(
                *(F.zeroifnull(F.sum(F.col("likelihoods")[i])) for i in indices)
            ).alias("logs"),
        )
    )
    n_tokens = F.expr("words div n_rows")
    scale = F.least(n_tokens, F.lit(max_effective_words)) / F.greatest(
        "words", F.lit(1)
    )
    logits = F.array(*(model.log_priors[i] + scale * F.col("logs")[i] for i in indices))
    odds = F.array(
        *(F.exp(F.col("logits")[i] - F.array_max("logits")) for i in indices)
    )
    normalizer = reduce(add, (F.col("odds")[i] for i in indices))
    return (
        totals.withColumn("logits", logits)
        .withColumn("odds", odds)
        .withColumn("whole", normalizer)
        .select(
            "doc_id",
            "edition",
            "n_rows",
            n_tokens.alias("n_tokens"),
            F.array(*(F.col("odds")[i] / F.col("whole") for i in indices)).alias(
                "posteriors"
            ),
        )
    )


def edition() -> Column:
    """Return a hash of `text`, used to distinguish rows with the same id."""
    return F.xxhash64("text")


@storing_only_result
def _word_counts(examples: DataFrame, max_examples: int) -> DataFrame:
    """Sample the examples and count `words` and `texts` per domain and bucket.

    Each text is counted in the bucket of its first word.
    """
    sample = bounded_sample(examples, max_examples).repartition(F.xxhash64("text"))
    agg_exprs = [
        F.count("bucket").alias("words"),
        F.count_if("is_first").alias("texts"),
    ]
    return _words(sample).groupBy("domain", "bucket").agg(*agg_exprs)


def _words(df: DataFrame) -> DataFrame:
    """Explode `text` into hashed words. A text with no words yields one row with a null bucket."""
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    other_cols = [name for name in df.columns if name != "text"]
    return df.select(
        *other_cols, F.posexplode_outer(words).alias("place", "word")
    ).select(
        *other_cols,
        (F.coalesce("place", F.lit(0)) == 0).alias("is_first"),
        F.when(F.col("word").isNotNull(), F.pmod(F.hash("word"), _BUCKETS)).alias(
            "bucket"
        ),
    )
