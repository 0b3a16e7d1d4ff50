"""Exact substring deduplication across documents using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the word shingle with the smallest hash as
each window's anchor, so identical windows share an anchor and few anchors are needed.

1. Join each anchor to its earliest occurrence in the corpus. This gives one seed per occurrence,
   regardless of how many documents share a passage.
2. Extend seeds word by word in both directions. Matches at least a window long are duplicates.
3. A window that differs from the anchor's earliest occurrence may still match a later one. Match
   these few remaining windows by digest, which makes the result exact.
4. Merge overlapping or adjacent duplicates into maximal spans.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.arrays import concat_ranges
from gridspark.llm.batches import (
    Batches,
    rows_to_column_batches,
    iter_rows,
    map_batches,
    slice_batches,
    utf8_text,
)
from gridspark.llm.frames import (
    WORD_PATTERN,
    split_by_ids,
    storing_only_result,
    temp_column_name,
)
from gridspark.llm.words import rolling_reduce, hash_shingles, hash_words
from gridspark.storage.scratch import materialize

# Target seeds per cell. Cells are salt buckets that spread a source document's seeds across tasks.
_SEEDS_PER_CELL = 256
# `edition` is a hash of the text that distinguishes rows with the same id.
_DOC_KEY = ["doc_id", "edition"]
# Matches the start of a word after whitespace, so splitting keeps each word's trailing whitespace.
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


@storing_only_result
def repeated_spans(
    documents: DataFrame, window: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Find maximal word spans covered by windows that also occur in a document with a smaller id.

    Returns one row per span: `doc_id`, `edition` (a hash of the text), the zero-based word
    positions `start` and `stop` (exclusive), and `source_id`, an earlier document containing part
    of the span. Duplicates within the same id and rows with a null id or text are ignored.
    """
    if not 0 < anchor_words <= window:
        raise ValueError("an anchor needs at least one word and must fit in the window")
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        _text_hash().alias("edition"),
        utf8_text().cast("binary").alias("text"),
    )
    seeds = _find_seed_matches(texts, window, anchor_words)
    contexts = map_batches(
        split_by_ids(texts, seeds)[0].dropDuplicates(_DOC_KEY).join(seeds, _DOC_KEY),
        lambda batches: rows_to_column_batches(_emit_seed_contexts(batches)),
        "source_id long, source_edition int, cell int, doc_id long, edition int, "
        "start int, text binary, seeds array<array<int>>",
    )
    partition_key = ["source_id", "source_edition", "cell"]
    extended = map_batches(
        contexts.repartition(*partition_key).sortWithinPartitions(
            *partition_key, F.size("seeds")
        ),
        lambda batches: rows_to_column_batches(_extend_seeds(batches, window)),
        "doc_id long, edition int, start int, stop int, source_id long, digest binary",
    )
    extended = materialize(extended)

    unmatched = extended.filter(F.col("digest").isNotNull()).drop("source_id")
    digest_sources = unmatched.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    digest_sources = materialize(
        digest_sources.filter("source_id < last_id").drop("last_id")
    )
    digest_matches = unmatched.join(digest_sources, "digest").filter(
        "source_id < doc_id"
    )
    return _merge_spans(
        extended.filter(F.col("digest").isNull()).unionByName(digest_matches)
    )


def remove_repeats(
    documents: DataFrame, window: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove `repeated_spans` from each row's `text` and add `n_removed`, the removed word count.

    Windows are matched against the original input. Each word is removed with its trailing
    whitespace and everything else is preserved; a text may become empty. Null texts stay null and
    rows with a null id are unchanged. Duplicate rows are all kept, with the same spans removed.
    """
    return _remove_spans(
        documents, repeated_spans(documents, window, anchor_words), "n_removed"
    )


def drop_repeats(
    documents: DataFrame,
    window: int = 50,
    anchor_words: int = 20,
    length_column: str | None = None,
) -> DataFrame:
    """Like `remove_repeats`, but add no column and drop rows whose words were all removed.

    If `length_column` is present, update it with the new character count for modified rows.
    """
    count_column = temp_column_name()
    df = _remove_spans(
        documents, repeated_spans(documents, window, anchor_words), count_column
    )
    is_unchanged = F.col(count_column) == 0
    if length_column in documents.columns:
        length = F.when(is_unchanged, F.col(length_column)).otherwise(F.length("text"))
        df = df.withColumn(length_column, length)
    return df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)).drop(
        count_column
    )


def _remove_spans(
    documents: DataFrame, spans: DataFrame, count_column: str
) -> DataFrame:
    spans_column = temp_column_name()
    candidate_df, unchanged_df = split_by_ids(documents, spans)
    spans_by_doc = (
        spans.groupBy(*_DOC_KEY)
        .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
        .select(F.struct("*").alias(spans_column))
    )
    doc_spans = F.col(spans_column)
    join_condition = (F.col("doc_id") == doc_spans["doc_id"]) & (
        _text_hash() == doc_spans["edition"]
    )
    n_removed = F.aggregate(
        doc_spans["spans"], F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    deduplicated_df = candidate_df.join(
        spans_by_doc, join_condition, "left"
    ).withColumns(
        {
            "text": F.when(doc_spans.isNull(), F.col("text")).otherwise(
                _text_without_spans(doc_spans["spans"])
            ),
            count_column: F.coalesce(n_removed, F.lit(0)).cast("long"),
        }
    )
    return unchanged_df.withColumn(count_column, F.lit(0)).unionByName(
        deduplicated_df.drop(spans_column)
    )


def _text_hash() -> Column:
    return F.hash(utf8_text())


def _text_without_spans(spans: Column) -> Column:
    """Return the text with the words in `spans` removed. The spans must be sorted."""
    # Prepend a space so that token 0 is the leading whitespace and token n + 1 is word n.
    tokens = F.split(F.concat(F.lit(" "), utf8_text()), _WORD_START_PATTERN)
    starts = F.array_prepend(spans["stop"], -1)

    def filter_words(words: Column) -> Column:
        stops = F.array_append(spans["start"], F.size(words))
        return F.flatten(
            F.zip_with(starts, stops, lambda a, b: F.slice(words, a + 2, b - a))
        )

    # Pass the tokens through `transform` so that the text is split once, not once per span.
    return F.substr(
        F.array_join(F.transform(F.array(tokens), filter_words)[0], ""), F.lit(2)
    )


def _find_seed_matches(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Collect the anchors each document shares with others, paired with their first occurrence."""
    anchors = map_batches(
        texts,
        lambda batches: (
            _winnow(batch, window, anchor_words) for batch in slice_batches(batches)
        ),
        "doc_id long, edition int, anchor long, at int, start int, stop int",
    )
    anchors = materialize(anchors)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_seeds = F.sum("uses").over(Window.partitionBy("source.doc_id", "source.edition"))
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.min(F.struct(*_DOC_KEY, "at")).alias("source"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("uses"),
        )
        .filter("source.doc_id < last_id")
        .withColumn(
            "cells", F.least(F.ceil(n_seeds / _SEEDS_PER_CELL), F.lit(n_partitions))
        )
    )
    seed = F.array(
        "source.doc_id", "source.edition", "cells", "start", "stop", "at", "source.at"
    )
    return materialize(
        anchors.join(
            materialize(shared_anchors.select("anchor", "source", "cells")), "anchor"
        )
        .groupBy(*_DOC_KEY)
        .agg(F.collect_set(seed).alias("seeds"))
    )


def _winnow(batch: pa.RecordBatch, window: int, anchor_words: int) -> tuple:
    """Return each anchor's hash, position, and the word range of the windows that selected it."""
    offsets, word_hashes = hash_words(batch["text"])
    shingles = hash_shingles(word_hashes, anchor_words)
    # Pack the position into the low 32 bits so that ties resolve to the leftmost shingle.
    sort_keys = (shingles >> 32 << 32) | np.arange(len(shingles), dtype=np.uint64)
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    min_keys = rolling_reduce(sort_keys, window - anchor_words + 1, np.minimum)[starts]
    anchor_positions = (min_keys & 0xFFFFFFFF).view(np.int64)
    first = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    last = np.flatnonzero(np.diff(anchor_positions, append=-1))
    row_indices = np.searchsorted(offsets, anchor_positions[first], "right") - 1
    return (
        batch["doc_id"].take(row_indices),
        batch["edition"].take(row_indices),
        shingles[anchor_positions[first]].view(np.int64),
        anchor_positions[first] - offsets[row_indices],
        starts[first] - offsets[row_indices],
        starts[last] + window - offsets[row_indices],
    )


def _emit_seed_contexts(batches: Batches) -> Iterator[tuple]:
    """Emit the words around each seed to one of its source's cells, and replicate sources to all
    their cells. A long text with many sources is shuffled about once, not once per source.
    """
    for doc_id, edition, text, seeds in iter_rows(batches):
        words = text.split()
        for (*source_key, n_cells), group in groupby(
            sorted(seeds), itemgetter(0, 1, 2)
        ):
            matches = [seed[3:] for seed in group]
            if source_key == [doc_id, edition]:
                yield from (
                    (*source_key, cell, *source_key, 0, text, [])
                    for cell in range(n_cells)
                )
                matches = [seed for seed in matches if seed[2] != seed[3]]
            cell = hash((doc_id, edition)) % n_cells
            breaks = [
                i
                for i in range(len(matches))
                if i == 0 or matches[i][0] > matches[i - 1][1]
            ]
            for first, end in zip(breaks, [*breaks[1:], len(matches)]):
                start = matches[first][0]
                stop = matches[end - 1][1]
                context = b" ".join(words[start:stop])
                yield *source_key, cell, doc_id, edition, start, context, matches[
                    first:end
                ]


def _extend_seeds(batches: Batches, window: int) -> Iterator[tuple]:
    """Extend seeds, yielding duplicate spans and a digest for each seed window left uncovered."""
    source_words: list[bytes] = []
    for source_id, _, _, doc_id, edition, offset, text, seeds in iter_rows(batches):
        words = text.split()
        if not seeds:
            source_words = words
        match_start = match_stop = 0
        for start, stop, anchor_pos, source_pos in seeds:
            if match_start <= start and stop <= match_stop:
                continue
            if source_id < doc_id:
                before, after = _match_lengths(
                    words, anchor_pos - offset, source_words, source_pos
                )
                if before + after >= window:
                    match_start = anchor_pos - before
                    match_stop = anchor_pos + after
                    yield doc_id, edition, match_start, match_stop, source_id, None
            for window_start in range(start, stop - window + 1):
                if not match_start <= window_start <= match_stop - window:
                    content = b" ".join(
                        words[window_start - offset : window_start - offset + window]
                    )
                    digest = blake2b(content, digest_size=16).digest()
                    yield doc_id, edition, window_start, window_start + window, None, digest


def _match_lengths(
    left: list, left_pos: int, right: list, right_pos: int
) -> tuple[int, int]:
    """Count the consecutive matching words before the two positions, and those starting at them."""
    before, limit = 0, min(left_pos, right_pos)
    while (
        before < limit and left[left_pos - before - 1] == right[right_pos - before - 1]
    ):
        before += 1
    after = 0
    limit = min(len(left) - left_pos, len(right) - right_pos)
    while after < limit and left[left_pos + after] == right[right_pos + after]:
        after += 1
    return before, after


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*_DOC_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_aggs = [F.max("stop").alias("stop"), F.min("source_id").alias("source_id")]
    return (
        spans.groupBy(*_DOC_KEY, "start")
        .agg(*span_aggs)
        .withColumn("is_first", F.coalesce(F.col("start") > prev_max_stop, F.lit(True)))
        .withColumn("span", F.count_if("is_first").over(doc_window))
        .groupBy(*_DOC_KEY, "span")
        .agg(F.min("start").alias("start"), *span_aggs)
        .drop("span")
    )
