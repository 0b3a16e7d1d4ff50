"""Binary token files for training: token ids ranked by frequency and encoded with Stream VByte.

The 256 most frequent tokens take one data byte and the next 65,280 take two. A folder contains:

- `ranks.bin`: the token id of each rank, as little-endian unsigned 32-bit integers.
- `part-*.svb`: documents sorted by ascending id, across the files in name order. Each file contains
  `_MAGIC`, an eight-byte document count, one `_ENTRY_DTYPE` record per document, all control bytes,
  then all data bytes.
- `manifest`: Parquet listing each `file` and its `start`, the number of tokens before it. It is
  written last, so a folder without it is incomplete.

Executors access the files through PyArrow, which must support the folder's URI scheme.
"""

import math
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridspark.llm import varbyte
from gridspark.llm.arrays import (
    binary_array,
    chunk_rows,
    list_array,
    offsets_and_bytes,
    lengths_to_offsets,
)
from gridspark.llm.batches import (
    Batches,
    broadcast,
    map_batches,
    slice_batches,
    utf8_text,
)
from gridspark.llm.tokenizing import TOKENIZING_SLICE_BYTES, BatchTokenizer
from gridspark.storage import files
from gridspark.storage.scratch import materialize, scratch_scope

FILE_BYTES = 32 * 1024 * 1024

_MAGIC = b"SVBYTE01"
_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
_MANIFEST_SCHEMA = "file string, start long, n_tokens long"
_SORT_KEY = ["doc_id", "row"]
_TOKENS_PER_BATCH = 1 << 18


def write_token_files(
    documents: DataFrame,
    tokenizer: BatchTokenizer,
    folder: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text once, append `end_id`, and write files of about `file_bytes` to a new folder.

    A null or empty text produces only `end_id`. Every row is written: null ids sort first, and rows
    with duplicate ids have a fixed order. Ties in token frequency are broken by token id.
    """
    spark = documents.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    vocab_size = max(end_id + 1, tokenizer.vocabulary_size)
    with scratch_scope():
        encoded_df, token_counts = _encode_documents(
            documents, tokenizer, end_id, vocab_size
        )
        rank_to_id = np.argsort(-token_counts, kind="stable").astype("<u4")
        files.write_bytes_atomic(spark, f"{folder}/ranks.bin", rank_to_id.tobytes())

        num_partitions = max(1, math.ceil(2 * token_counts.sum() / file_bytes))
        sorted_df = encoded_df.repartitionByRange(
            num_partitions, *_SORT_KEY
        ).sortWithinPartitions(*_SORT_KEY)
        id_to_rank = broadcast(encoded_df, np.argsort(rank_to_id).astype(np.uint32))
        folder_uri = files.to_uri(spark, folder)
        file_stats = map_batches(
            sorted_df,
            lambda batches: _write_files(
                _pack_token_ranks(batches, id_to_rank.value), folder_uri, file_bytes
            ),
            "task int, file string, n_tokens long",
        )
        _with_start_offsets(materialize(file_stats)).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    With `as_bytes`, `token_ids` is a single binary value of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    rank_bytes = files.read_bytes(spark, f"{folder}/ranks.bin")
    rank_to_id = broadcast(manifest, np.frombuffer(rank_bytes, "<u4"))
    folder_uri = files.to_uri(spark, folder)

    def read_partition(batches: Batches) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(folder_uri)
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(f"{root}/{manifest_row['file']}") as stream:
                content = stream.read()
            start = manifest_row["start"]
            for entries, ranks in decode_file(content):
                offsets = lengths_to_offsets(entries["n_tokens"])
                ids = rank_to_id.value.take(ranks)
                doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
                token_ids = (binary_array if as_bytes else list_array)(offsets, ids)
                yield doc_ids, start + offsets[:-1], np.diff(offsets), token_ids
                start += offsets[-1]

    token_ids_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        manifest.repartition(max(1, manifest.count())),
        read_partition,
        f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}",
    )


def decode_file(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index entries and token ranks of a file, one chunk of documents at a time."""
    if not content.startswith(_MAGIC):
        raise ValueError("not a token file")
    header_size = len(_MAGIC) + 8
    num_documents = int.from_bytes(content[len(_MAGIC) : header_size], "little")
    entries = np.frombuffer(content, _ENTRY_DTYPE, num_documents, header_size)
    counts = entries["n_tokens"].astype(np.int64)
    body = np.frombuffer(content, np.uint8, offset=header_size + entries.nbytes)
    control_offsets = varbyte.group_offsets(counts)
    data_offsets = control_offsets[-1] + lengths_to_offsets(entries["n_bytes"])
    if data_offsets[-1] != len(body):
        raise ValueError("the token file is not as long as its entries say")
    for chunk in chunk_rows(lengths_to_offsets(counts), _TOKENS_PER_BATCH):
        control, data = (
            body[pos[chunk.start] : pos[chunk.stop]]
            for pos in (control_offsets, data_offsets)
        )
        yield entries[chunk], varbyte.decode(counts[chunk], control, data)


def _encode_documents(
    documents: DataFrame, tokenizer: BatchTokenizer, end_id: int, vocab_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized `ids` and tie-breaking `row` number per document, and token counts.

    Each task emits its partial counts as extra rows, which avoids a second pass over the ids.
    """
    broadcast_tokenizer = broadcast(documents, tokenizer)

    def encode_partition(batches: Batches) -> Iterator[tuple]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, size=TOKENIZING_SLICE_BYTES):
            offsets, ids = broadcast_tokenizer.value.encode(batch["text"])
            terminated_ids = np.insert(
                ids.astype(np.min_scalar_type(vocab_size)), offsets[1:], end_id
            )
            np.add.at(partial_counts, terminated_ids, 1)
            packed_ids = binary_array(offsets + np.arange(len(offsets)), terminated_ids)
            yield batch["doc_id"], packed_ids, pa.nulls(len(packed_ids)), pa.nulls(
                len(packed_ids)
            )
        seen_ids = np.flatnonzero(partial_counts)
        yield pa.nulls(len(seen_ids)), pa.nulls(
            len(seen_ids)
        ), seen_ids, partial_counts[seen_ids]

    texts = documents.select(F.col("doc_id").cast("long"), utf8_text().alias("text"))
    encoded_df = map_batches(
        texts, encode_partition, "doc_id long, ids binary, token int, n long"
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id()), "zstd"
    )
    token_ids, totals = (
        encoded_df.filter("token IS NOT NULL")
        .groupBy("token")
        .sum("n")
        .toArrow()
        .columns
    )
    token_counts = np.zeros(vocab_size, np.int64)
    token_counts[token_ids.to_numpy()] = totals.to_numpy()
    return encoded_df.filter("token IS NULL").select(*_SORT_KEY, "ids"), token_counts


def _pack_token_ranks(batches: Batches, id_to_rank: np.ndarray) -> Batches:
    """Map token ids to ranks and yield each document's `n_tokens`, `control` and `data` bytes."""
    id_dtype = np.min_scalar_type(len(id_to_rank))
    for batch in slice_batches(batches, "ids"):
        offsets, id_bytes = offsets_and_bytes(batch["ids"])
        offsets //= id_dtype.itemsize
        encoded = varbyte.encode(offsets, id_to_rank.take(id_bytes.view(id_dtype)))
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            *(binary_array(*part) for part in encoded),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "control", "data"])


def _write_files(batches: Batches, folder_uri: str, file_bytes: int) -> Iterator[tuple]:
    """Write a sorted partition. Task retries are idempotent: they overwrite the same files."""
    fs, root = FileSystem.from_uri(folder_uri)
    partition_id = TaskContext.get().partitionId()
    for file_index, documents in enumerate(_batch_by_file_size(batches, file_bytes)):
        file_name = f"part-{partition_id:07}-{file_index:05}.svb"
        temp_path = f"{root}/_{uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            stream.writelines(_serialize_file_parts(documents))
        fs.move(temp_path, f"{root}/{file_name}")
        yield [partition_id], [file_name], [documents["n_tokens"].sum().as_py()]


def _serialize_file_parts(documents: pa.RecordBatch) -> tuple:
    _, control = offsets_and_bytes(documents["control"])
    data_offsets, data = offsets_and_bytes(documents["data"])
    entries = np.empty(len(documents), _ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0)
    entries["has_id"] = documents["doc_id"].is_valid()
    entries["n_tokens"] = documents["n_tokens"]
    entries["n_bytes"] = np.diff(data_offsets)
    return _MAGIC, len(entries).to_bytes(8, "little"), entries.tobytes(), control, data


def _batch_by_file_size(batches: Batches, file_bytes: int) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "data", file_bytes // 8):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= file_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _with_start_offsets(file_stats: DataFrame) -> DataFrame:
    """Add each file's `start` offset as a running total, first across tasks, then within each task."""

    def preceding_token_count(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    task_totals = file_stats.groupBy("task").agg(F.sum("n_tokens").alias("n_tokens"))
    task_offsets = task_totals.select(
        "task", preceding_token_count(Window.orderBy("task")).alias("earlier")
    )
    start = F.col("earlier") + preceding_token_count(
        Window.partitionBy("task").orderBy("file")
    )
    return file_stats.join(task_offsets, "task").select(
        "file", start.alias("start"), "n_tokens"
    )
