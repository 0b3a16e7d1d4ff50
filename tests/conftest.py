import os
from contextlib import contextmanager

import pytest

from gridspark.session import build_session
from gridspark.storage.versions import VersionedFolder
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "gridspark-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the folder containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Override Spark session configuration for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that fails a job between write and commit after N successful commits."""

    @contextmanager
    def inject_commit_failure(after_commits=0):
        original_commit = VersionedFolder.commit
        allowed_commits = iter([True] * after_commits)

        def failing_commit(*args, **kwargs):
            if not next(allowed_commits, False):
                raise InterruptedError("stopped before a commit")
            original_commit(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before"
        ):
            patch.setattr(VersionedFolder, "commit", failing_commit)
            yield

    return inject_commit_failure
