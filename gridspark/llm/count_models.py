"""Training and scoring for count-based language models that are too large to broadcast.

A model splits text into *items*, such as words or bytes with their context, and sums their log
probabilities to score the text. The full counts stay in a materialized table. Only a bounded number
of the most frequent items is broadcast, which scores most of each text map-side and keeps hot keys
out of the shuffle. The remaining items are joined to the full table, so scores do not depend on
the broadcast limit.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.arrays import list_array, lengths_to_offsets, row_sums
from gridspark.llm.batches import (
    Batches,
    broadcast,
    map_batches,
    slice_batches,
    utf8_text,
)
from gridspark.storage.scratch import materialize

MAX_BROADCAST_ITEMS = 500_000

# Larger than the default so that each slice contains more repeats of each item.
_SLICE_BYTES = 2 * 1024 * 1024
# A task merges its buffered partial counts once they exceed this many rows.
_MAX_BUFFERED_COUNTS = 1_000_000

Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class CountModel:
    """A count-based language model.

    `split` tokenizes texts into items, and `counts` is the training output of `count_items`.
    `frequent` contains each `item` to broadcast and its `log_p`. `look_up` takes a DataFrame with
    an `item` column and adds `log_p` and `known` (whether the item was seen in training).
    """

    split: Splitter
    counts: DataFrame
    frequent: DataFrame
    look_up: Callable[[DataFrame], DataFrame]

    @property
    def training_items(self) -> int:
        """Total number of items in the training corpus."""
        return self.counts.agg(F.sum("n")).first()[0] or 0


def count_items(documents: DataFrame, split: Splitter, item_type: str) -> DataFrame:
    """Return a materialized DataFrame of each distinct `item` and its count `n`."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_item = pa.concat_tables(tables).group_by("values", use_threads=False)
        return by_item.aggregate([("counts", "sum")]).rename_columns(
            ["values", "counts"]
        )

    def count_partition(batches: Batches) -> Iterator[pa.Table]:
        buffer: list[pa.Table] = []
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            buffer.append(
                pa.Table.from_struct_array(split(batch["text"]).values.value_counts())
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield buffer.pop()
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_batches(
        documents.select(utf8_text().alias("text")),
        lambda batches: (
            batch.columns
            for table in count_partition(batches)
            for batch in table.to_batches()
        ),
        f"item {item_type}, n long",
    )
    return materialize(partial_counts.groupBy("item").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `n`, using a log-scale histogram cutoff."""
    bucket = F.floor(4 * F.log2("n"))
    total_rows = 0
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        total_rows += row_count
        if total_rows > limit:
            return counts.where(bucket > bucket_id)
    return counts


def score_documents(
    documents: DataFrame, models: Mapping[str, CountModel]
) -> DataFrame:
    """Return `doc_id` and a struct of `n_items`, `n_known` and `log_p` named after each model.

    `log_p` is the base-10 log probability of the whole text. The texts are scanned once for all
    models. Rows with null or duplicate ids are scored separately.
    """
    lookups_bc = broadcast(
        documents, [_FrequentItems(model) for model in models.values()]
    )
    ddl_fields = ["doc_id long"] + [
        f"settled_{i} long, log_p_{i} double, rare_{i} array<{dict(model.frequent.dtypes)['item']}>"
        for i, model in enumerate(models.values())
    ]

    def score_frequent_items(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            arrays = (
                array
                for lookup in lookups_bc.value
                for array in lookup.settle(batch["text"])
            )
            yield [batch["doc_id"], *arrays]

    texts = documents.select(F.col("doc_id").cast("long"), utf8_text().alias("text"))
    partial_scores = map_batches(texts, score_frequent_items, ", ".join(ddl_fields))
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    def score_rare_items(i: int, model: CountModel) -> DataFrame:
        items = model.look_up(
            partial_scores.select("row", F.explode(f"rare_{i}").alias("item"))
        )
        totals = F.struct(
            F.count("*").alias("items"),
            F.count_if("known").alias("known"),
            F.sum("log_p").alias("log_p"),
        )
        return items.groupBy("row").agg(totals.alias(f"rest_{i}"))

    def combine_scores(i: int) -> Column:
        frequent_count = F.col(f"settled_{i}")
        rare_totals = F.col(f"rest_{i}")
        return F.struct(
            (frequent_count + F.zeroifnull(rare_totals["items"])).alias("n_items"),
            (frequent_count + F.zeroifnull(rare_totals["known"])).alias("n_known"),
            (F.col(f"log_p_{i}") + F.zeroifnull(rare_totals["log_p"])).alias("log_p"),
        )

    rare_scores = (
        score_rare_items(i, model) for i, model in enumerate(models.values())
    )
    joined = reduce(
        lambda acc, df: acc.join(df, "row", "left"), rare_scores, partial_scores
    )
    return joined.select(
        "doc_id", *(combine_scores(i).alias(name) for i, name in enumerate(models))
    )


class _FrequentItems:
    """Broadcast lookup table of a model's frequent items and their log probabilities."""

    def __init__(self, model: CountModel):
        items, log_p = model.frequent.select("item", "log_p").toArrow().columns
        self._split = model.split
        self._items = pd.Index(items.to_numpy())
        # Lookup misses have index -1, so they select this trailing zero.
        self._log_p = np.append(log_p.to_numpy(), 0)

    def settle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's frequent-item count and log probability, plus its rare items."""
        items = self._split(texts)
        offsets = items.offsets.to_numpy()
        encoded = items.values.dictionary_encode()
        lookup_indices = self._items.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        codes = encoded.indices.to_numpy().astype(np.intp)
        is_rare = (lookup_indices < 0)[codes]
        rare_counts = row_sums(is_rare, offsets, np.int64)
        return (
            np.diff(offsets) - rare_counts,
            row_sums(self._log_p[lookup_indices][codes], offsets),
            list_array(
                lengths_to_offsets(rare_counts),
                items.values.take(np.flatnonzero(is_rare)),
            ),
        )
