"""Temporary Spark session settings, scoped by a context manager."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it.

    Session config is shared across threads, so the value is reference-counted and unset only when
    the last block exits.
    """
    key = (spark, name)
    with _lock:
        is_managed = key in _ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _ref_counts[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _ref_counts[key] -= 1
                if not _ref_counts[key]:
                    del _ref_counts[key]
                    spark.conf.unset(name)
