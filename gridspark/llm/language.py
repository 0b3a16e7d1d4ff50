"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating within each task so that only
the totals are collected. The model is a matrix of log probabilities with one row per language and
one column per hash bucket. It is broadcast, and each batch of texts is scored by multiplying its
sparse n-gram matrix by the model matrix.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrays import lengths_to_offsets, row_sums
from gridspark.llm.batches import (
    Batches,
    broadcast,
    map_batches,
    slice_batches,
    utf8_text,
    with_arrow_columns,
)
from gridspark.llm.frames import temp_column_name
from gridspark.llm.ngrams import code_points, hashed_ngrams

UNDETERMINED = "und"
# With 2**17 four-byte buckets per language, this limits the model to 128 MB.
MAX_LANGUAGES = 256

_HASH_BITS = 17
_NGRAM_LENGTHS = (1, 2, 3)
_SPACE = ord(" ")
# Cap on the effective n-gram count used for scoring. Overlapping n-grams are highly correlated, so
# long texts would otherwise get overconfident scores. The predicted language is unaffected.
_EVIDENCE = 30


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log priors, and log likelihoods per language and n-gram bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its confidence score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        offsets, chars = _normalize_texts(texts)
        logits = np.tile(self.log_priors[:, None], len(texts))
        ngram_counts = np.zeros(len(texts))
        for row_offsets, buckets in hashed_ngrams(
            offsets, chars, _NGRAM_LENGTHS, _HASH_BITS
        ):
            logits += [
                row_sums(weights.take(buckets), row_offsets)
                for weights in self.log_likelihoods
            ]
            ngram_counts += np.diff(row_offsets)
        odds = np.exp(
            (logits - logits.max(axis=0)) * np.minimum(1, _EVIDENCE / ngram_counts)
        )
        has_letter = np.logical_or.reduceat(_letter_mask()[chars], offsets[:-1])
        predictions = np.array(self.languages, object)[logits.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), has_letter / odds.sum(
            axis=0
        )


def train(labelled_df: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on all rows with a non-null `text` and `lang`, including duplicates.

    Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels, because the model must
    be small enough to broadcast.
    """
    examples = labelled_df.filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    ).select(utf8_text().alias("text"), utf8_text("lang").alias("lang"))
    doc_counts = Counter(dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can hold {MAX_LANGUAGES} languages at most")
    languages = tuple(sorted(doc_counts))

    def count_ngrams(batches: Batches) -> Iterator[tuple]:
        totals = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
        for batch in slice_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, buckets in hashed_ngrams(
                    *_normalize_texts(texts), _NGRAM_LENGTHS, _HASH_BITS
                ):
                    np.add.at(totals[languages.index(language.as_py())], buckets, 1)
        for lang_index, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            yield (lang_index << _HASH_BITS) + nonzero_buckets, counts[nonzero_buckets]

    cells = (
        map_batches(examples, count_ngrams, "cell int, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((len(languages), 1 << _HASH_BITS), smoothing, np.float32)
    counts.ravel()[cells[0].to_numpy()] += cells[1].to_numpy()
    return LanguageModel(
        languages,
        np.log([doc_counts[language] / doc_counts.total() for language in languages]),
        np.log(counts / counts.sum(axis=1, keepdims=True)),
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` in [0, 1], based only on `text`.

    Texts that are null or have no letters get `und` and a score of 0, as do all texts if the model
    was trained on no rows. Ties go to the language that sorts first.
    """
    return _with_prediction(documents, model, "lang_pred", "score")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that `identify` assigns to one of `languages` with a score of at least `min_score`.

    Rows are returned unchanged. All languages are allowed by default, but `und` is always rejected.
    If `languages` is None and the model was trained on no rows, it has no basis for filtering, so
    every text that contains a letter is kept.
    """
    if languages is None and not model.languages:
        return documents.filter(utf8_text().rlike(r"\p{L}"))
    lang_col = temp_column_name()
    score_col = temp_column_name()
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return (
        _with_prediction(documents, model, lang_col, score_col)
        .filter(
            F.col(lang_col).isin(sorted(allowed_languages))
            & (F.col(score_col) >= min_score)
        )
        .drop(lang_col, score_col)
    )


def _with_prediction(
    df: DataFrame, model: LanguageModel, lang_col: str, score_col: str
) -> DataFrame:
    model_bc = broadcast(df, model)
    schema = f"{lang_col} string, {score_col} double"
    return with_arrow_columns(
        df, utf8_text(), lambda texts: model_bc.value.predict(texts), schema
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad the texts, collapsing each run of ASCII non-letters to one space."""
    offsets, chars = code_points(pc.utf8_lower(texts), " ")
    is_separator = (chars < ord("a")) | ((chars > ord("z")) & (chars < 0x80))
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[offsets[:-1]] = True
    normalized = np.where(is_separator, np.uint32(_SPACE), chars)
    return (
        lengths_to_offsets(row_sums(keep_mask, offsets, np.int64)),
        normalized[keep_mask],
    )


@cache
def _letter_mask() -> np.ndarray:
    """Return a lookup table of whether each Unicode code point is a letter."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
