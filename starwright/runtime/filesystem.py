"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

import hashlib

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving a relative path against the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of non-hidden direct subfolders; empty if `path` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern; cheaper than `glob_paths` when many do."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or []) > 0


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map non-hidden file names directly under `path` to sizes; empty if `path` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    entries = (entry for entry in fs.listStatus(hadoop_path) if entry.isFile())
    sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def fingerprint(spark: SparkSession, path: str, *details: str) -> str:
    """Hash `details` and the path, size and modification time of every file at or under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listFiles(hadoop_path, True)
    files = []
    while entries.hasNext():
        entry = entries.next()
        files.append(
            (entry.getPath().toString(), entry.getLen(), entry.getModificationTime())
        )
    return hashlib.sha256(repr((sorted(files), details)).encode()).hexdigest()


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a file within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, to)[1]):
        raise OSError(f"Could not move {path} to {to}")


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, creating its folder if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Read a small metadata file as text, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A new folder owned by this run. Pre-existing folders are rejected and never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")
        self._spark = spark
        self.path = path

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
