"""A partitioned Parquet table with atomic commits."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.sources.literals import create_empty_df
from gridspark.storage import external, files
from gridspark.storage.partitioned import write_unsorted
from gridspark.storage.versions import VersionedFolder

# A partition is compacted into one folder once appends take it past this many folders.
MAX_APPENDS = 32
_UNPARTITIONED_LABEL = "all"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec mapping rows to `name=label` folders. The source column stays in the files.

    With `gather`, rows are shuffled by partition value before writing, large partitions are split,
    and each file is sorted by the table's first two columns. Without it, each task writes its own
    rows, which avoids a shuffle when the input is already clustered by source file.
    """

    name: str
    label: Column
    gather: bool = True

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column, then rebalance and sort if `gather` is set."""
        df = df.withColumn(self.name, self.label)
        if not self.gather:
            return df
        return df.hint("rebalance", self.name).sortWithinPartitions(
            self.name, *df.columns[:2]
        )

    def write(self, df: DataFrame, path: str, folder_count: int = 0) -> None:
        """Write `df` as partitioned Parquet under `path`. See `write_unsorted`."""
        if self.gather:
            self.arrange(df).write.parquet(path, partitionBy=self.name)
        else:
            write_unsorted(self.arrange(df), path, self.name, folder_count)


def by_month(column: str) -> Partitioning:
    """Partition by the calendar month of a date or timestamp column."""
    return Partitioning("month", _date_label(column, len("yyyy-mm")))


def by_day(column: str) -> Partitioning:
    """Partition by the calendar date of a date or timestamp column."""
    return Partitioning("day", _date_label(column, len("yyyy-mm-dd")))


def by_hour(column: str) -> Partitioning:
    """Partition by the hour of a `timestamp_ntz` column. Values are prefixed with the date."""
    date_hour = F.substring(F.col(column).cast("string"), 1, len("yyyy-mm-dd hh"))
    return Partitioning(
        "hour", F.coalesce(F.translate(date_hour, " ", "-"), F.lit("undated"))
    )


def by_source_month(gather: bool = False) -> Partitioning:
    """Partition by `source_month`. Values that are not six digits are hashed to be path-safe."""
    month = F.col("source_month")
    label = F.when(month.rlike(r"\A\d{6}\z"), month).otherwise(F.sha2(month, 256))
    return Partitioning("month", label, gather)


def _date_label(column: str, length: int) -> Column:
    return F.coalesce(
        F.substring(F.to_date(column).cast("string"), 1, length), F.lit("undated")
    )


class Table:
    """A Parquet table backed by a `VersionedFolder`.

    `read` returns a snapshot of the current files, so it is safe to overwrite a table with data
    derived from it. Extra keyword arguments to the write methods are stored as metadata in the
    same commit as the data and exposed through `notes`. Catalog tables registered for this table
    have their location updated after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning
        self.folder = VersionedFolder(spark, root)
        if partitioning and any(
            f"/{partitioning.name}=" not in f for f in self._folders(None)
        ):
            raise ValueError(
                f"the table at {root} is not partitioned by {partitioning.name}"
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.folder.current.number > 0

    @property
    def notes(self) -> dict[str, object]:
        """The commit metadata stored by writers."""
        return self.folder.current.notes

    @property
    def partitions(self) -> set[str]:
        """The partition values in the current commit."""
        return set(self.folder.current.parts)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {
            label
            for (label,) in df.select(self.partitioning.label).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, all others are pruned before file listing."""
        paths = [self.folder.path(folder) for folder in self._folders(partitions)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def location(self) -> str:
        """Return a folder path, or a glob if needed, that covers exactly the current files."""
        by_version = groupby(
            sorted(self._folders(None)), lambda folder: folder.split("/")[0]
        )
        patterns = [
            glob
            for name, group in by_version
            for glob in self._patterns(name, set(group))
        ]
        if not patterns:
            return self.folder.root
        return self.folder.path(
            patterns[0] if len(patterns) == 1 else f"{{{','.join(patterns)}}}"
        )

    def overwrite(self, df: DataFrame, folder_count: int = 0, **notes) -> None:
        """Overwrite the table. `folder_count` is the maximum expected partition count, if known."""
        self._commit(self._write(df, folder_count=folder_count), **notes)

    def overwrite_gathered(self, df: DataFrame, **notes) -> None:
        """Overwrite the table without a shuffle, for data already clustered by partition."""
        self._commit(self._write(df, replace(self.partitioning, gather=False)), **notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], **notes
    ) -> None:
        """Overwrite the given partitions with their rows from `df`, dropping any that have none.

        If `partitions` is empty, no data is written, but the table is created if it does not exist.
        """
        if not partitions:
            if not self.exists:
                self.note(**notes)
            return
        filtered_df = df.filter(self.partitioning.label.isin(*partitions))
        written = self._write(filtered_df, folder_count=len(partitions))
        existing = self.folder.current.parts
        unchanged = {
            label: existing[label] for label in existing if label not in partitions
        }
        self._commit({**unchanged, **written}, **notes)

    def replace_own_partitions(self, df: DataFrame) -> set[str]:
        """Dynamically overwrite the partitions present in `df` and return their values."""
        written = self._write(df)
        self._commit({**self.folder.current.parts, **written})
        return set(written)

    def append(self, df: DataFrame, **notes) -> set[str]:
        """Append rows, compact any fragmented partitions, and return the partitions appended to."""
        written = self._write(df)
        parts = dict(self.folder.current.parts)
        for label, folders in written.items():
            parts[label] = parts.get(label, []) + folders
        self._commit(parts, **notes)
        fragmented = [
            label for label, folders in parts.items() if len(folders) > MAX_APPENDS
        ]
        if fragmented:
            self._commit({**parts, **self._write(self.read(fragmented))})
        return set(written)

    def note(self, **notes) -> None:
        """Make a metadata-only commit, creating an empty table if none exists."""
        self._commit(self.folder.current.parts, **notes)

    def _commit(self, parts: dict[str, list[str]], **notes) -> None:
        self.folder.commit(parts, **notes)
        for name in self.folder.pins():
            if external.is_table_in_folder(self.spark, name, self.folder.root):
                external.set_table_location(self.spark, name, self.location())
                self.folder.pin(name)

    def _patterns(self, version: str, current: set[str]) -> list[str]:
        """Return short globs for a version's current folders, as catalogs limit location length."""
        written = [folder for (folder,) in self._contents(version).values()]
        if current.issuperset(written):
            return [version]
        patterns = []
        for prefix, group in groupby(written, lambda folder: folder.rpartition("-")[0]):
            group = set(group)
            can_use_wildcard = "/" in prefix and group <= current
            patterns += [f"{prefix}-*"] if can_use_wildcard else sorted(group & current)
        return patterns

    def _folders(self, partitions: Collection[str] | None) -> list[str]:
        existing = self.folder.current.parts
        labels = existing if partitions is None else partitions
        return [
            folder for label in sorted(labels) for folder in existing.get(label, [])
        ]

    def _write(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        folder_count: int = 0,
    ) -> dict[str, list[str]]:
        df = df.select(*self.schema.names)
        version = self.folder.new_version()
        if partitioning := partitioning or self.partitioning:
            partitioning.write(df, self.folder.path(version), folder_count)
        else:
            df.write.parquet(self.folder.path(version))
        return self._contents(version)

    def _contents(self, version: str) -> dict[str, list[str]]:
        if self.partitioning is None:
            return {_UNPARTITIONED_LABEL: [version]}
        prefix = f"{self.partitioning.name}="
        return {
            child.removeprefix(prefix): [f"{version}/{child}"]
            for child in files.list_child_names(self.spark, self.folder.path(version))
            if child.startswith(prefix)
        }


def save_table(
    df: DataFrame, root: str, partitioning: Partitioning | None = None
) -> Table:
    """Atomically overwrite the table at `root` with `df`."""
    table = Table(df.sparkSession, root, df.schema, partitioning)
    table.overwrite(df)
    return table


def read_table_or_parquet(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read the `Table` at `path` with the given schema, falling back to plain Parquet."""
    table = Table(spark, path, schema_ddl)
    return (
        table.read() if table.exists else spark.read.schema(table.schema).parquet(path)
    )
