"""A pretrained byte-level model using prediction by partial matching (Cleary and Witten, 1984).

Each byte is predicted from the longest context seen in training, up to `order` bytes. If the byte
never followed that context, the model escapes to the next shorter one, and finally to all 256
bytes. The escape count is the context's number of distinct successors (Moffat's method C). Bytes
predicted by a longer context are excluded from shorter ones, so the probabilities sum to one.

The context trie grows with the corpus, so it is stored as two tables, without pruning:

- `edges`: the count `n`, keyed by `depth` and `path` (a context plus the next byte).
- `nodes`: keyed by `depth` and `context`. Holds the `total` edge count, the number of distinct
  successors (`kinds`), and those bytes' count in the next shorter context, which is `excluded`
  after an escape.

Byte sequences are packed as little-endian integers, so an 8-bit right shift drops the oldest byte.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.arrays import (
    list_array,
    unaligned_view,
    offsets_and_bytes,
    concat_ranges,
)
from gridspark.llm.count_models import (
    MAX_BROADCAST_ITEMS,
    CountModel,
    count_items,
    most_frequent,
)
from gridspark.llm.words import split_words
from gridspark.storage.scratch import materialize

MAX_ORDER = 6

_ALPHABET_SIZE = 256
# Marks the end of a text and pads its initial context. Never occurs in the space-joined words.
_END_MARKER = b"\n"


def train(
    documents: DataFrame, order: int = 4, broadcast_items: int = MAX_BROADCAST_ITEMS
) -> CountModel:
    """Train a PPM model on each text's ASCII-lowercased, space-joined words plus an end marker.

    A null or empty text contributes only the end marker. With no training data, every byte has
    probability 1/256. A text's code length in bits is its `log_p` divided by -log10(2).
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    split = partial(_bytes_in_context, order=order)
    counts = count_items(documents, split, "long")
    edges = materialize(
        _explode_context_paths(counts, order)
        .groupBy("depth", "path")
        .agg(F.sum("n").alias("n"))
    )
    suffix_counts = edges.selectExpr(
        "depth + 1 AS depth", "path AS suffix", "n AS suffix_n"
    )
    nodes = materialize(
        edges.withColumn("suffix", F.shiftright("path", 8))
        .join(suffix_counts, ["depth", "suffix"], "left")
        .groupBy("depth", _context().alias("context"))
        .agg(
            F.sum("n").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("suffix_n").alias("excluded"),
        )
    )
    # Items seen in training match their longest context, so they need no escape.
    seen = materialize(
        counts.withColumns({"depth": F.lit(order), "path": F.col("item")})
        .withColumn("context", _context())
        .join(nodes, ["depth", "context"])
        .selectExpr("item", "n", "log10(n / (total + kinds)) AS log_p")
    )

    def look_up(items: DataFrame) -> DataFrame:
        unseen = items.select("item").distinct().join(seen, "item", "left_anti")
        unseen_log_probs = materialize(_with_escapes(unseen, edges, nodes, order))
        log_probs = seen.unionByName(unseen_log_probs, allowMissingColumns=True)
        return items.join(
            log_probs.selectExpr("item", "log_p", "n IS NOT NULL AS known"), "item"
        )

    return CountModel(split, counts, most_frequent(seen, broadcast_items), look_up)


def _bytes_in_context(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each byte of each text, including the end marker, with the preceding `order` bytes."""
    padding, space, end, empty = pa.array(
        [_END_MARKER * order, b" ", _END_MARKER, b""], pa.large_binary()
    )
    joined = pc.binary_join(split_words(pc.ascii_lower(texts)), space)
    offsets, data = offsets_and_bytes(
        pc.binary_join_element_wise(padding, joined, end, empty)
    )
    ngrams = unaligned_view(data, "<i8") & ((1 << 8 * (order + 1)) - 1)
    out_of_bounds = concat_ranges(offsets[1:] - order, np.full(len(texts), order))
    return list_array(
        offsets - order * np.arange(len(offsets)), np.delete(ngrams, out_of_bounds)
    )


def _explode_context_paths(items: DataFrame, order: int) -> DataFrame:
    """Explode each item into one row per context `depth`, with its `path` at that depth."""
    depths = items.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return depths.withColumn("path", F.expr(f"shiftright(item, 8 * ({order} - depth))"))


def _context() -> Column:
    return F.expr("path & (shiftleft(1L, 8 * depth) - 1)")


def _with_escapes(
    items: DataFrame, edges: DataFrame, nodes: DataFrame, order: int
) -> DataFrame:
    """Compute each distinct item's `log_p` by backing off until a context predicts its byte.

    Any successor of a context is also a successor of its suffixes, so the bytes excluded at each
    depth are exactly the successors of the next longer context.
    """
    longest_first = Window.partitionBy("item").orderBy(F.desc("depth"))

    def from_longer_context(name: str) -> Column:
        return F.lag(name, 1, 0).over(longest_first)

    n = F.col("n")
    escape_count = F.col("kinds") - from_longer_context("kinds")
    denominator = F.col("total") - from_longer_context("excluded") + escape_count
    step_prob = (
        F.when((from_longer_context("n") > 0) | (escape_count == 0), 1.0)
        .when(n > 0, n / denominator)
        .otherwise(escape_count / denominator)
    )
    n_unseen = F.when(
        (F.col("depth") == 0) & (n == 0), _ALPHABET_SIZE - F.col("kinds")
    ).otherwise(1)
    return (
        _explode_context_paths(items, order)
        .withColumn("context", _context())
        .join(edges, ["depth", "path"], "left")
        .join(nodes, ["depth", "context"], "left")
        .fillna(0)
        .withColumn("log_p", F.log10(step_prob / n_unseen))
        .groupBy("item")
        .agg(F.sum("log_p").alias("log_p"))
    )
