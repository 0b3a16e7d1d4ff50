"""Test the predefined queries against sample and empty tables."""

import hashlib
import zlib
from inspect import getmembers, isfunction
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridspark.llm import queries
from gridspark.llm.tokenizing import tokenizer_file
from gridspark.plain_sql import load_plain_sql
from tests.compare import assert_same_rows
from tests.llm.test_byte_bpe import tiktoken_encoding
from tests.rows import values

TABLES = ("documents", "embeddings", "pages")
QUERIES = [
    name
    for name, function in getmembers(queries, isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def documents(source):
    return pq.read_table(f"{source}/documents.parquet").sort_by("doc_id").to_pylist()


def run_sql(query_name, source_dir, **extra_tables):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{source_dir}/{table_name}.parquet").create_view(
                table_name
            )
        for table_name, table in extra_tables.items():
            connection.register(table_name, table)
        return connection.sql(load_plain_sql(query_name)).to_arrow_table()


def get_fold_doc_ids(documents, fold, n_folds):
    return [
        d["doc_id"]
        for d in documents
        if zlib.crc32(b"%d" % d["doc_id"]) % n_folds == fold
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["minhash_near_duplicates", "embedding_near_duplicates", "substring_dedup"]
)
def test_exact_queries_match_reference_sql(spark, source, name):
    assert_same_rows(getattr(queries, name)(spark, source), run_sql(name, source))


def test_nearest_neighbours_meet_recall_target(spark, source):
    expected_pdf = run_sql("exact_neighbours", source).to_pandas()
    actual_pdf = queries.nearest_neighbours(spark, source).toPandas()
    matched_pdf = expected_pdf.merge(actual_pdf, on=["query_id", "vec_id"])
    assert (
        len(actual_pdf) == len(expected_pdf)
        and len(matched_pdf) >= 0.9 * len(expected_pdf) > 0
    )
    np.testing.assert_allclose(matched_pdf.score_x, matched_pdf.score_y, rtol=1e-12)


def test_all_pages_are_classified_and_model_agrees_with_rules(spark, source):
    rows = queries.url_verdicts(spark, source).collect()
    assert len(rows) == pq.read_table(f"{source}/pages.parquet").num_rows
    assert {row.verdict for row in rows} == {"allow", "block"}
    rule_matches = [row for row in rows if row.rule]
    assert all(row.verdict == queries.URL_RULES[row.rule] for row in rule_matches)
    assert (
        np.mean(
            [
                (r.block_probability > 0.5) == (r.verdict == "block")
                for r in rule_matches
            ]
        )
        > 0.95
    )


def test_mixing_preserves_total_tokens_and_applies_square_root_weights(spark, source):
    posteriors_df = queries.domain_mixing(spark, source).select(
        "*", F.explode("posteriors")
    )
    domain_tokens = F.col("n_tokens") * F.col("value")
    totals_df = (
        posteriors_df.groupBy("key")
        .agg(F.sum(domain_tokens), F.sum(domain_tokens * F.col("rate")))
        .drop("key")
    )
    before, after = np.array(totals_df.collect()).T
    np.testing.assert_allclose(
        after, before.sum() * before**0.5 / (before**0.5).sum(), rtol=1e-3
    )


def test_byte_bpe_digests(spark, source, documents):
    encoding, expected = tiktoken_encoding(), []
    for document in documents:
        text = document["text"] or ""
        token_ids = encoding.encode_ordinary(text)
        digests = sha256(" ".join(map(str, token_ids))), sha256(text)
        expected.append((document["doc_id"], len(token_ids), *digests))
    assert values(queries.byte_bpe_round_trip(spark, source)) == expected


def test_language_id_accuracy_on_held_out_documents(spark, source, documents):
    labels = {document["doc_id"]: document["lang"] for document in documents}
    held_out = values(
        queries.language_id(spark, source).where("held_out"), "doc_id", "lang_pred"
    )
    assert [doc_id for doc_id, _ in held_out] == get_fold_doc_ids(documents, 2, 4)
    assert (
        np.mean(
            [labels[doc_id] == predicted_lang for doc_id, predicted_lang in held_out]
        )
        > 0.97
    )


def test_unigram_baseline_matches_sql_and_ppm_compresses_held_out_text(
    spark, source, documents
):
    held_out = pa.table({"doc_id": get_fold_doc_ids(documents, 1, 5)})
    expected = run_sql("unigram_baseline", source, held_out=held_out)
    scores = queries.ppm_scores(spark, source).toArrow()
    assert_same_rows(scores.select(expected.column_names), expected)
    assert 0 < np.median(scores.filter(scores["held_out"])["bits_per_byte"]) < 3


def test_token_file_checksums(spark, source, documents):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(
        [d["text"] or "" for d in documents], add_special_tokens=False
    )
    sequences = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    assert values(queries.token_file_round_trip(spark, source)) == [
        (document["doc_id"], start, len(sequence), zlib.crc32(sequence))
        for document, start, sequence in zip(
            documents, accumulate(map(len, sequences), initial=0), sequences
        )
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_empty_results(spark, source, tmp_path, name):
    for table_name in TABLES:
        schema = pq.read_table(f"{source}/{table_name}.parquet").schema
        pq.write_table(schema.empty_table(), tmp_path / f"{table_name}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
