"""Near-duplicate document detection using b-bit MinHash.

Documents with a matching LSH band share a bucket. A bit count over their packed signatures prunes
most candidate pairs, and the rest are verified against their full shingle sets. Groups of
duplicates are never expanded into all pairs:

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents the group.
2. Each document is compared with the most central document in its buckets. This connects almost an
   entire group of near duplicates with one comparison per document.
3. Documents that still share a bucket but not a component are compared in tiles, so no link that
   could change a component is skipped. Each tile emits a spanning forest instead of all its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.arrays import lengths_to_offsets, row_sums
from gridspark.llm.batches import (
    Batches,
    rows_to_column_batches,
    map_batches,
    slice_batches,
    utf8_text,
    with_arrow_columns,
)
from gridspark.llm.components import local_connected_components, connected_components
from gridspark.llm.frames import (
    quoted,
    split_by_ids,
    storing_only_result,
    temp_column_name,
)
from gridspark.llm.signatures import SIGNATURE_COLUMNS, MinHash
from gridspark.llm.tiles import (
    partition_by_tile_pair,
    pairs_from_mask,
    iter_tile_pairs,
    with_tile_pairs,
)
from gridspark.storage.scratch import materialize

# A tile is full when it reaches either the document limit or the shingle limit.
_TILE_DOCUMENTS = 256
_TILE_SHINGLES = 500_000
# `edition` is a hash of the text, used to distinguish rows with the same id.
_DOC_KEY = ["doc_id", "edition"]
_DOC_COLUMNS = [*_DOC_KEY, "n_shingles", "signature"]


@storing_only_result
def near_duplicate_classes(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    The component id is the smallest id in the connected component, and that document is kept. Texts
    that are null or have no words are never linked. Neither are rows with a null id, which are kept
    with a null component id. Rows that share an id are treated as one document, which can be linked
    through any of its texts.
    """
    texts = documents.select(F.col("doc_id").cast("long"), utf8_text().alias("text"))
    texts = texts.withColumn("edition", F.hash("text"))
    signatures = with_arrow_columns(
        texts, F.col("text"), minhash.sign, SIGNATURE_COLUMNS
    )
    signatures = materialize(signatures.drop("text"))

    valid_df = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    row_num = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
    unique_docs = materialize(valid_df.withColumn("place", row_num).filter("place = 1"))
    exact_matches = valid_df.join(
        unique_docs.selectExpr("digest", "doc_id AS original"), "digest"
    )

    members = _find_bucket_members(unique_docs)
    edges = _confirmed(_tile_by_centre(members, minhash), texts, minhash)
    roots = connected_components(
        exact_matches.select("doc_id", "original").union(edges)
    )
    edges = _confirmed(
        _filter_candidates(_tile_unresolved_buckets(members, roots), minhash),
        texts,
        minhash,
    )
    clustered = _with_component(signatures, "doc_id", roots)
    return _with_component(
        clustered, "component_id", connected_components(edges)
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the kept document of each `near_duplicate_classes` component, with all its columns.

    Rows that share a kept id are deduplicated, using a row hash as the tiebreaker. All rows with a
    null id are retained.
    """
    clusters = near_duplicate_classes(documents, minhash)
    duplicate_ids = materialize(
        clusters.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept")
    )
    candidate_docs, unique_docs = split_by_ids(documents, duplicate_ids)
    row_num_col = temp_column_name()
    row_hash = F.xxhash64(F.to_json(F.struct(*map(quoted, documents.columns))))
    deduped = (
        candidate_docs.withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(row_hash)),
        )
        .filter(F.col(row_num_col) == 1)
        .join(duplicate_ids.filter("NOT kept").select("doc_id"), "doc_id", "left_anti")
    )
    return unique_docs.unionByName(deduped.drop(row_num_col))


def _with_component(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component_id", F.coalesce("root", node_col)).drop("root")


def _find_bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return documents with shared `buckets`, and those buckets' total size as `centrality`."""
    entries = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    return materialize(
        entries.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.collect_set("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
        .join(unique_docs.select(*_DOC_COLUMNS), "doc_id")
    )


def _tile_by_centre(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Build tiles that pair each document with its highest-centrality bucket centre.

    Only centres whose estimated similarity to the document meets the cutoff are considered.
    """
    entries = members.withColumn("bucket", F.explode("buckets"))
    doc_struct = F.struct("centrality", *_DOC_COLUMNS)
    centres = materialize(
        entries.groupBy("bucket").agg(F.max(doc_struct).alias("centre"))
    )
    assignments = (
        entries.join(centres, "bucket")
        .filter(F.col("doc_id") != F.col("centre.doc_id"))
        .filter(
            minhash.estimate(F.col("signature"), F.col("centre.signature"))
            >= minhash.cutoff
        )
        .groupBy(doc_struct.alias("member"))
        .agg(F.max("centre").alias("centre"))
    )
    unpivot_expr = "stack(2, true, member, false, centre) AS (is_inner, document)"
    groups = assignments.selectExpr("centre.doc_id AS group", unpivot_expr).distinct()
    groups = groups.selectExpr(
        "group", "is_inner", "document.*", "document.doc_id AS component_id"
    )
    return _tile_groups(groups)


def _tile_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles for buckets that span multiple components.

    Buckets with the same largest component form one group, so near duplicates are compared once
    rather than once per band. Members of that component need no comparison with each other.
    """
    clustered = materialize(_with_component(members, "doc_id", roots))
    entries = clustered.withColumn("bucket", F.explode("buckets"))
    largest_component = F.max(F.struct("count", "component_id"))["component_id"]
    unresolved_buckets = (
        entries.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("group"), F.count("*").alias("components"))
        .filter("components > 1")
    )
    groups = (
        entries.join(materialize(unresolved_buckets), "bucket")
        .select("group", "component_id", *_DOC_COLUMNS)
        .distinct()
        .withColumn("is_inner", F.col("component_id") == F.col("group"))
    )
    return _tile_groups(groups)


def _tile_groups(groups: DataFrame) -> DataFrame:
    tile_fraction = F.greatest(
        F.lit(1 / _TILE_DOCUMENTS), F.col("n_shingles") / _TILE_SHINGLES
    )
    return with_tile_pairs(materialize(groups), "doc_id", tile_fraction)


def _filter_candidates(tiled: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep rows with a candidate match in their tile pair, so that only their texts are fetched."""

    def filter_batches(batches: Batches) -> Iterator[list]:
        for batch, left_tile, right_tile in iter_tile_pairs(batches):
            candidates = np.unique(
                _find_candidate_pairs(batch, left_tile, right_tile, minhash)
            )
            if len(candidates):
                yield batch.take(candidates).columns

    return materialize(
        map_batches(
            partition_by_tile_pair(tiled),
            filter_batches,
            tiled.schema.toNullable().toDDL(),
        )
    )


def _confirmed(tiled: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return edges joining their components."""

    def verify_pairs(batches: Batches) -> Iterator[tuple[int, int]]:
        for batch, left_tile, right_tile in iter_tile_pairs(batches):
            src, dst = _find_candidate_pairs(batch, left_tile, right_tile, minhash)
            shingle_sets = [
                s
                for chunk in slice_batches([batch])
                for s in minhash.shingle_sets(chunk["text"])
            ]
            is_similar = minhash.reaches_threshold(
                *_intersection_union_sizes(shingle_sets, src, dst)
            )
            ids = batch["component_id"].to_numpy()
            roots = ids[
                local_connected_components(len(ids), src[is_similar], dst[is_similar])
            ]
            yield from zip(ids[ids != roots].tolist(), roots[ids != roots].tolist())

    candidate_texts = split_by_ids(texts, tiled)[0].dropDuplicates(_DOC_KEY)
    with_texts = partition_by_tile_pair(tiled.join(candidate_texts, _DOC_KEY))
    edges = map_batches(
        with_texts,
        lambda batches: rows_to_column_batches(verify_pairs(batches)),
        "a long, b long",
    )
    return materialize(edges)


def _find_candidate_pairs(
    batch: pa.RecordBatch,
    left_tile: np.ndarray,
    right_tile: np.ndarray,
    minhash: MinHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs from different components whose estimated similarity meets the cutoff."""
    signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
    components = batch["component_id"].to_numpy()
    is_candidate = (
        minhash.estimates(signatures[left_tile], signatures[right_tile])
        >= minhash.cutoff
    )
    return pairs_from_mask(
        is_candidate & (components[left_tile, None] != components[right_tile]),
        left_tile,
        right_tile,
    )


def _intersection_union_sizes(
    sets: list[np.ndarray], one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return intersection and union sizes for the pairs of sets indexed by `one` and `other`."""
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    codes = (
        pa.array(np.concatenate(sets))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    intersections = np.empty(len(one), np.int64)
    for set_index in np.unique(one):
        in_set = np.zeros(len(codes), bool)
        in_set[codes[offsets[set_index] : offsets[set_index + 1]]] = True
        pairs = slice(*np.searchsorted(one, [set_index, set_index + 1]))
        intersections[pairs] = row_sums(in_set.take(codes), offsets, np.int32)[
            other[pairs]
        ]
    return intersections, sizes[one] + sizes[other] - intersections
