"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI, as Arrow expects."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries."""
    fs, hadoop_path = _resolve(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last name matching a glob pattern, or None."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file. Fail if the path exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text atomically. See `write_bytes_atomic`."""
    write_bytes_atomic(spark, path, text.encode())
