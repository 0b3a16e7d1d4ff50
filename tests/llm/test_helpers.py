import random
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridspark.llm import frames
from gridspark.llm.batches import iter_sorted_groups, utf8_text, with_arrow_columns
from gridspark.llm.components import connected_components
from gridspark.llm.words import hash_words, split_words
from gridspark.storage.scratch import materialize
from tests.llm.corpus import reference_connected_components
from tests.rows import create_dataframe, plan_of, values


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé\x00\x08\x0e\x1c\x85 \t\n\x0b\x0c\r", max_size=30), max_size=6)
)
def test_words_are_split_on_ascii_whitespace_and_hashed_without_collisions(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    expected = [text.encode().split() for text in texts]
    assert split_words(sliced).to_pylist() == expected
    offsets, hashes = hash_words(sliced)
    all_words = [word for text in expected for word in text]
    assert offsets[-1] == len(hashes) == len(all_words)
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_groups_are_merged_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(k, "int64")})
        for k in ([1, 2], [], [2], [2, 3])
    ]
    sizes = [(key, len(rows)) for key, rows in iter_sorted_groups(batches, ["key"])]
    assert sizes == [((1,), 1), ((2,), 3), ((3,), 1)]


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 160)),
        (70, 70),
        (81, 80),
    ]
    rng.shuffle(edges)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = connected_components(
        create_dataframe(spark, edges, "a long, b long"), links_per_task=10
    )
    assert values(roots) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_saturated_id_filter_drops_no_documents(spark, monkeypatch):
    df = create_dataframe(spark, [(None,), *((n,) for n in range(300))], "doc_id int")
    ids = spark.range(0, 300, 10).toDF("doc_id")
    assert values(frames.split_by_ids(df, ids)[0]) == values(ids)
    monkeypatch.setattr(frames, "_FILTER_WORDS", 1)
    candidate_df, unmatched_df = frames.split_by_ids(df, ids)
    assert set(values(ids)) < set(values(candidate_df))
    assert values(candidate_df.union(unmatched_df)) == values(df)


def test_bounded_sample_is_uniform_and_independent_of_partitioning(spark):
    samples = [
        values(frames.bounded_sample(spark.range(0, 5000, 1, n), 200), "id")
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 200
    assert 2000 < samples[0][100] < 3000
    assert frames.bounded_sample(spark.range(200), 200).count() == 200


def test_operator_cleans_up_intermediate_scratch_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("gridspark-step-*"))
    result_df = frames.storing_only_result(lambda df: materialize(materialize(df)))(
        spark.range(3)
    )
    assert len(set(checkpoint_dir.glob("gridspark-step-*")) - existing_paths) == 1
    assert values(result_df, "id") == [0, 1, 2]


def test_arrow_udf_is_evaluated_once_and_receives_valid_utf8(spark):
    # The bytes are deliberately invalid UTF-8.
    df = spark.range(2).select(
        F.concat(F.unhex(F.lit("FF")).cast("string"), "id").alias("text")
    )
    result_df = with_arrow_columns(
        df, utf8_text(), lambda texts: [texts], "seen string"
    ).filter("seen > ''")
    assert plan_of(result_df).count("ArrowEvalPython") == 1
    assert values(result_df, "seen") == ["\ufffd0", "\ufffd1"]
