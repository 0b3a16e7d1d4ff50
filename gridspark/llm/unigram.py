"""A word unigram model with additive smoothing, used as a baseline for other language models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.count_models import (
    MAX_BROADCAST_ITEMS,
    CountModel,
    count_items,
    most_frequent,
)
from gridspark.llm.words import split_words

# Uppercase, so it cannot collide with a lowercased word.
_END_TOKEN = "END"
# Longer words are never broadcast, which bounds the broadcast size in bytes as well as in words.
_MAX_BROADCAST_TOKEN_LENGTH = 40


def train(
    documents: DataFrame,
    smoothing: float = 0.5,
    broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> CountModel:
    """Train a unigram model. A text's tokens are its words with A-Z lowercased, plus an end token.

    A token seen c times among N tokens, with vocabulary size V, has probability
    (c + smoothing) / (N + smoothing * (V + 1)). A null or empty text produces only the end token.
    """
    counts = count_items(documents, _tokens, "binary")
    total_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("n")), F.count("*")
    ).first()
    log_p = F.log10(
        (F.zeroifnull("n") + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
    )

    def lookup_log_probs(items: DataFrame) -> DataFrame:
        joined_df = items.join(counts, "item", "left")
        return joined_df.withColumns(
            {"log_p": log_p, "known": F.col("n").isNotNull()}
        ).drop("n")

    short_tokens = counts.filter(F.octet_length("item") <= _MAX_BROADCAST_TOKEN_LENGTH)
    frequent_tokens = most_frequent(short_tokens, broadcast_items).withColumn(
        "log_p", log_p
    )
    return CountModel(_tokens, counts, frequent_tokens, lookup_log_probs)


def _tokens(texts: pa.Array) -> pa.ListArray:
    end_token = pa.scalar(_END_TOKEN, texts.type)
    separator = pa.scalar(" ", texts.type)
    return split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), end_token, separator)
    )
