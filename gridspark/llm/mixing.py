"""Resample a corpus to match target domain weights, given soft domain memberships.

A document with t tokens, posteriors p and sampling rate r contributes an expected r * t * p tokens
to the domains. Rates are fitted by projected-gradient least squares so that these totals match the
targets: each step moves every rate against the gradient and clips it at zero. The rates are stored
in a column, and each step is one aggregation that returns a few numbers per domain.

All row-level processing uses DataFrame functions.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.domains import DomainModel, edition, predict_memberships
from gridspark.llm.frames import deterministic_uniform, temp_column_name
from gridspark.storage.scratch import materialize

log = logging.getLogger(__name__)

Shares = Mapping[str | None, float]

# Weight of zero-rate documents in a step's preconditioner. With 1, the step can never overshoot.
_DAMPINGS = (1, 0.1, 0.01, 0.0001)
_CHECKPOINT_INTERVAL = 5
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain.

    `rates` has the columns returned by `predict_memberships`, plus the sampling `rate` and the
    sampled integer number of `copies`.
    """

    rates: DataFrame
    targets: Shares
    expected: Shares
    is_matched: bool


def temperature_weights(exponent: float) -> Callable[[Shares], Shares]:
    """Return a function that weights each domain by its token count raised to `exponent`.

    An exponent of 1 preserves the current mix, and 0 makes it uniform.
    """
    return lambda token_counts: {
        domain: total**exponent for domain, total in token_counts.items()
    }


def fit_mixture(
    documents: DataFrame,
    model: DomainModel,
    weights: Shares | Callable[[Shares], Shares],
    total_tokens: float | None = None,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates that split `total_tokens` words across domains according to `weights`.

    `weights` may be a function of the per-domain token counts. Omitted domains get a weight of
    zero, and `total_tokens` defaults to the corpus total. Rates start uniform and change as little
    as possible. If no rates bring every domain within `tolerance` (a fraction of the total) of its
    target, the least-squares fit is returned with a warning and `is_matched` set to False. Null and
    empty texts do not contribute to any total.
    """
    memberships = materialize(predict_memberships(documents, model))
    overlap = _overlap_matrix(memberships, len(model.domains))
    available = overlap.sum(axis=1)
    if callable(weights):
        weights = weights(dict(zip(model.domains, available.tolist())))
    shares = np.array([weights.get(domain, 0) for domain in model.domains], float)
    if (
        set(weights) - set(model.domains)
        or shares.min() < 0
        or (available.any() > shares.any())
    ):
        raise ValueError(
            f"weights must be for {model.domains}, not negative and not all zero"
        )

    if available.any():
        token_budget = available.sum() if total_tokens is None else total_tokens
        targets = token_budget * shares / shares.sum()
        rates_df, expected = _optimize_rates(memberships, overlap, targets, tolerance)
    else:
        rates_df = memberships.withColumn("rate", F.lit(1.0))
        targets = available
        expected = available
    is_matched = _has_converged(expected, targets, tolerance)
    if not is_matched:
        log.warning(
            "the targets %s are out of reach; the nearest mix is %s", targets, expected
        )

    n_copies = F.floor(
        F.col("rate") + deterministic_uniform(F.lit(seed), "doc_id", "edition")
    )
    return Mixture(
        rates_df.withColumn("copies", n_copies),
        dict(zip(model.domains, targets.tolist())),
        dict(zip(model.domains, expected.tolist())),
        is_matched,
    )


def resample(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of the fitted documents, unchanged, `copies` times (possibly zero).

    Sampling depends only on the seed, id and text, so reruns return the same rows and duplicate
    rows get the same number of copies. The join on `doc_id` is null-safe.
    """
    sample_col = temp_column_name()
    copy_col = temp_column_name()
    sampled = mixture.rates.filter("copies > 0")
    copy_counts = sampled.select(
        F.struct("doc_id", "edition", "copies").alias(sample_col)
    )
    sample = F.col(sample_col)
    join_cond = F.col("doc_id").eqNullSafe(sample["doc_id"]) & (
        edition() == sample["edition"]
    )
    copy_index = F.explode(F.sequence(F.lit(1), sample["copies"]))
    return (
        documents.join(copy_counts, join_cond)
        .withColumn(copy_col, copy_index)
        .drop(sample_col, copy_col)
    )


def _optimize_rates(
    memberships: DataFrame, overlap: np.ndarray, targets: np.ndarray, tolerance: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the memberships with a fitted `rate` column, and the expected tokens per domain.

    Residuals are weighted by the inverse overlap matrix, and rate changes by token count. A single
    step then solves the problem unless some rates are clipped at zero. Those cannot decrease
    further, so later steps also try preconditioners suited to the remaining documents and pick the
    one with the lowest loss.
    """

    def loss(totals: np.ndarray) -> float:
        return (totals - targets) @ _pseudo_inverse(overlap) @ (totals - targets)

    def apply_projected_step(direction: np.ndarray) -> Column:
        terms = (
            F.col("posteriors")[i] * coef for i, coef in enumerate(direction.tolist())
        )
        return F.greatest(F.col("rate") - reduce(add, terms), F.lit(0.0))

    base_rate = float(targets.sum() / overlap.sum())
    rates_df, expected = memberships.withColumn(
        "rate", F.lit(base_rate)
    ), base_rate * overlap.sum(axis=1)
    for step in count(1):
        if _has_converged(expected, targets, tolerance):
            break
        free_overlap = (
            _overlap_matrix(rates_df.filter("rate > 0"), len(targets))
            if step > 1
            else overlap
        )
        preconditioners = (
            _pseudo_inverse(free_overlap + damping * (overlap - free_overlap))
            for damping in _DAMPINGS
        )
        trial_rates = [
            apply_projected_step(precond @ (expected - targets))
            for precond in preconditioners
        ]
        trial_totals = _weighted_totals(rates_df, trial_rates, len(targets)).T
        best = np.argmin([loss(totals) for totals in trial_totals])
        if loss(trial_totals[best]) >= (1 - _MIN_IMPROVEMENT) * loss(expected):
            break
        rates_df, expected = (
            rates_df.withColumn("rate", trial_rates[best]),
            trial_totals[best],
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            rates_df = materialize(rates_df)
    return rates_df, expected


def _pseudo_inverse(overlap: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(overlap, rcond=1e-10, hermitian=True)


def _has_converged(expected: np.ndarray, targets: np.ndarray, tolerance: float) -> bool:
    return bool(np.abs(expected - targets).max() <= tolerance * targets.sum())


def _overlap_matrix(memberships: DataFrame, n_domains: int) -> np.ndarray:
    """Compute the token-weighted sum of posterior products for each pair of domains."""
    return _weighted_totals(
        memberships, [F.col("posteriors")[i] for i in range(n_domains)], n_domains
    )


def _weighted_totals(
    memberships: DataFrame, factors: Sequence[Column], n_domains: int
) -> np.ndarray:
    """Sum expected tokens weighted by each factor, returning a domain-by-factor matrix."""
    tokens = F.col("n_rows") * F.col("n_tokens") * F.col("posterior")
    exploded = memberships.select(
        "*", F.posexplode("posteriors").alias("domain", "posterior")
    )
    sums = exploded.groupBy("domain").agg(
        F.array(*(F.sum(tokens * factor) for factor in factors))
    )
    totals = np.zeros((n_domains, len(factors)))
    for domain_index, domain_totals in sums.collect():
        totals[domain_index] = domain_totals
    return totals
