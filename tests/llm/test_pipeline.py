import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.rows import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_documents_and_preserves_columns(spark, tmp_path):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 100_000)
    rows = [(n, generate_text(n, 120, "bb"), "bb") for n in range(10)]
    rows += [(n, generate_text(n, 120), "aa") for n in range(10, 60)]
    rows += [
        (100, None, "aa"),
        (101, "", None),
        (102, "1 2 3", "aa"),
        (103, generate_text(11, 120), "aa"),
        (104, f"{generate_text(12, 120)} kalo", "aa"),
        (105, f"{generate_text(105, 100)} {passage}", None),
        (106, f"{generate_text(106, 100)}\n{passage}", "aa"),
        *[(107, long_text, "aa")] * 2,
        (None, generate_text(108, 100), "aa"),
    ]
    input_df = documents(spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    input_df = corpus.with_conflicting_columns(
        input_df, "score", "lang_pred", "n_removed", "domain", "n_tokens"
    )
    docs_df, stage_outputs = input_df, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = stage_outputs[name] = spark.read.parquet(f"{tmp_path}/{name}")

    ids_by_stage = {name: values(df, "doc_id") for name, df in stage_outputs.items()}
    assert ids_by_stage["language_id"] == [
        *range(60),
        103,
        104,
        105,
        106,
        107,
        107,
        None,
    ]
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["substring_dedup"]
        == [*range(60), 105, 106, 107, None]
    )
    changed_df = stage_outputs["substring_dedup"].exceptAll(stage_outputs["near_dedup"])
    expected_text = f"{generate_text(106, 100)}\n"
    assert values(changed_df, "doc_id", "text", "n_chars") == [
        (106, expected_text, len(expected_text))
    ]
    assert all(ids_by_stage["mixing"].count(n) > 1 for n in range(10))
    assert 0 < sum(n in ids_by_stage["mixing"] for n in range(10, 60)) < 50
    assert ids_by_stage["byte_bpe"] == ids_by_stage["mixing"]
    tokenized_rows = docs_df.collect()
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )
    corpus.assert_conflicting_columns_preserved(tokenized_rows)


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.isEmpty()
