from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridspark.operators.joins import null_safe_join
from gridspark.storage import table as table_module
from gridspark.storage.release import StagedRelease, read_release
from gridspark.storage.scratch import materialize, scratch_folder, scratch_scope
from gridspark.storage.table import Table, by_day, by_month, read_table_or_parquet
from tests.rows import create_dataframe, plan_of, values

SCHEMA = "day date, value int"
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


@pytest.fixture
def open_table(spark, folder):
    return lambda: Table(spark, folder, SCHEMA, by_month("day"))


@pytest.fixture
def table(spark, open_table):
    table = open_table()
    table.overwrite(
        create_dataframe(spark, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)], SCHEMA),
        source="first",
    )
    return table


def test_unwritten_table_is_empty(open_table):
    assert not open_table().exists
    assert open_table().read().dtypes == [("day", "date"), ("value", "int")]
    assert open_table().read().isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_with_empty_table_is_optimized_away(spark, open_table, how):
    df = create_dataframe(spark, [(JANUARY,)], "day date")
    empty_df = open_table().read()
    assert "Join" not in plan_of(null_safe_join(df, empty_df, ["day"], how))
    assert "Join" not in plan_of(null_safe_join(empty_df, df, ["day"], how))


def test_rows_and_metadata_persist_after_reopening(table, open_table):
    assert values(open_table().read(), "value") == [1, 2, 3]
    assert values(open_table().read({"2024-02", "2030-01"}), "value") == [2]
    assert open_table().notes == {"source": "first"}


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    january_files = table.read({"2024-01"}).inputFiles()
    updates_df = create_dataframe(spark, [(FEBRUARY, 20), (JANUARY, 10)], SCHEMA)
    table.replace_partitions(updates_df, {"2024-02", "undated"})
    assert values(table.read(), "value") == [1, 20]
    assert table.read({"2024-01"}).inputFiles() == january_files


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.col("value") * 10))
    assert values(snapshot_df, "value") == [1, 2, 3]
    assert values(table.read(), "value") == [10, 20, 30]
    version_path, commit_path = table.folder.superseded()
    assert all(version_path in file for file in snapshot_df.inputFiles())
    assert commit_path.endswith("_commits/000000000001.json")


def test_crash_before_commit_leaves_table_unchanged(spark, table, open_table, stopping):
    with stopping():
        table.overwrite(create_dataframe(spark, [(JANUARY, 9)], SCHEMA))
    assert values(open_table().read(), "value") == [1, 2, 3]


def test_stale_writer_fails_on_commit_conflict(spark, table, open_table):
    open_table().append(create_dataframe(spark, [(JANUARY, 4)], SCHEMA))
    with pytest.raises(FileExistsError):
        table.append(create_dataframe(spark, [(JANUARY, 5)], SCHEMA))
    assert values(open_table().read(), "value") == [1, 2, 3, 4]


def test_rejects_creating_table_over_plain_parquet_files(spark, folder, open_table):
    df = create_dataframe(spark, [(JANUARY, 1)], SCHEMA)
    df.write.parquet(folder)
    with pytest.raises(FileExistsError, match="holds other files"):
        open_table().overwrite(df)
    with pytest.raises(FileExistsError, match="holds other files"):
        open_table().note(runs=1)
    assert values(read_table_or_parquet(spark, folder, SCHEMA)) == [(JANUARY, 1)]


def test_partition_is_compacted_after_max_appends(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_APPENDS", 2)
    for value in (4, 5):
        assert table.append(create_dataframe(spark, [(JANUARY, value)], SCHEMA)) == {
            "2024-01"
        }
    assert values(table.read(), "value") == [1, 2, 3, 4, 5]
    assert len(table.read({"2024-01"}).inputFiles()) == 1


def test_staged_release_is_not_visible_until_published(spark, folder):
    staged = StagedRelease(spark, folder)
    staged.write(
        "one", create_dataframe(spark, [(JANUARY, 1)], SCHEMA), partition_by="day"
    )
    staged.write("two", create_dataframe(spark, [], SCHEMA))
    with pytest.raises(FileNotFoundError):
        read_release(spark, folder)
    staged.publish()
    published = {name: values(df) for name, df in read_release(spark, folder).items()}
    assert published == {"one": [(JANUARY, 1)], "two": []}


def test_version_pinned_by_another_catalog_is_not_superseded(spark, table):
    table.folder.pin("`elsewhere`.`days`")
    pinned_files = table.read().inputFiles()
    for value in (4, 5):
        table.overwrite(create_dataframe(spark, [(JANUARY, value)], SCHEMA))
    version_path, commit_path = table.folder.superseded()
    assert commit_path.endswith("2.json") and not any(
        version_path in file for file in pinned_files
    )


def test_latest_release_is_readable_by_table_name(spark, folder):
    for rows in ([(JANUARY, 1)], [(FEBRUARY, 2), (None, 3)]):
        staged = StagedRelease(spark, folder)
        staged.write("days", create_dataframe(spark, rows, SCHEMA), partition_by="day")
        staged.publish(schema="named_release")
        assert values(spark.table("named_release.days")) == rows


def test_rejects_opening_table_with_different_partitioning(spark, folder, table):
    with pytest.raises(ValueError, match="not partitioned by day"):
        Table(spark, folder, SCHEMA, by_day("day"))


def test_scratch_space_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch_folder(spark, "test")).parent == Path(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_dirs(spark):
    before_dir = Path(scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_dir = Path(scratch_folder(spark, "test"))
        assert scoped_dir.exists()
    after_dir = Path(scratch_folder(spark, "test"))
    assert [path.exists() for path in (before_dir, scoped_dir, after_dir)] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_context), "test")
