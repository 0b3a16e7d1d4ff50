"""Atomic commits using immutable version folders and a commit log.

Spark's overwrite mode deletes old files before the new ones are in place, so a job that fails
mid-write loses data. This module never deletes or overwrites files. Each write goes to a new
folder under `_versions`, and a numbered commit file under `_commits` then lists the current
folders. Readers see either the state before a commit or the state after it.

Each folder supports one writer at a time. A stale writer fails rather than undoing a newer commit.
"""

import json
import re
from dataclasses import asdict, dataclass, field
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from gridspark.storage import files


@dataclass(frozen=True)
class Commit:
    """A commit log entry: the current folders of each partition or table, plus writer metadata."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


class VersionedFolder:
    """A folder snapshot taken when opened and advanced only by this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        latest = files.find_last_match(spark, f"{self.root}/_commits/*.json")
        self.current = (
            self._read_commit(int(latest.removesuffix(".json"))) if latest else Commit()
        )

    def new_version(self) -> str:
        """Return a unique version folder name. Readers do not see it until it is committed."""
        return f"{self.current.number + 1:08d}-{uuid4().hex[:12]}"

    def path(self, folder: str) -> str:
        """Return the full path of a version folder or one of its subfolders."""
        return f"{self.root}/_versions/{folder}"

    def commit(self, parts: dict[str, list[str]], **notes) -> None:
        """Commit `parts` as the full set of current folders and merge `notes` into the metadata."""
        if self.current.number == 0 and files.find_last_match(
            self.spark, f"{self.root}/[^_.]*"
        ):
            raise FileExistsError(
                f"{self.root} holds other files, which a table there would hide"
            )
        next_commit = Commit(
            self.current.number + 1, parts, {**self.current.notes, **notes}
        )
        commit_path = self._record(next_commit.number)
        files.write_text_atomic(
            self.spark, commit_path, json.dumps(asdict(next_commit), indent=1)
        )
        self.current = next_commit

    def pin(self, reader: str) -> None:
        """Pin a reader to the current commit, superseding its earlier pins."""
        marker_path = self._mark(reader, self.current.number)
        if not files.exists(self.spark, marker_path):
            files.write_text_atomic(self.spark, marker_path, "")

    def pins(self) -> dict[str, int]:
        """Return the commit number that each reader is pinned to."""
        markers = (name.split("@") for name in self._names("_readers"))
        return {
            unquote(reader): int(number)
            for reader, number in markers
            if number.isdigit()
        }

    def superseded(self) -> list[str]:
        """Return unreferenced version, commit and marker paths for a retention policy to expire."""
        pins = self.pins()
        active = [self.current, *map(self._read_commit, set(pins.values()))]
        folders = (
            folder
            for commit in active
            for part in commit.parts.values()
            for folder in part
        )
        in_use = {self.path(folder.split("/")[0]) for folder in folders}
        in_use |= {self._record(commit.number) for commit in active}
        in_use |= {self._mark(reader, number) for reader, number in pins.items()}
        # Skip entries numbered after the current commit: they belong to an in-progress write.
        candidates = [
            f"{self.root}/{subfolder}/{name}"
            for subfolder in ("_versions", "_commits", "_readers")
            for name in self._names(subfolder)
            if int(re.match(r"\d+", name.rpartition("@")[2])[0]) <= self.current.number
        ]
        return [path for path in candidates if path not in in_use]

    def _names(self, subfolder: str) -> list[str]:
        folder = f"{self.root}/{subfolder}"
        return (
            files.list_child_names(self.spark, folder)
            if files.exists(self.spark, folder)
            else []
        )

    def _mark(self, reader: str, number: int) -> str:
        return f"{self.root}/_readers/{quote(reader, safe='')}@{number:012d}"

    def _record(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    def _read_commit(self, number: int) -> Commit:
        return Commit(**json.loads(files.read_text(self.spark, self._record(number))))
