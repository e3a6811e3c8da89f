"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file and folder names directly under `folder`, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the paths that match the glob `pattern`, relative to `folder`."""
    file_system, hadoop_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    matches = (
        status.getPath().toString().split("/")
        for status in file_system.globStatus(hadoop_path)
    )
    return {"/".join(segments[-1 - pattern.count("/") :]) for segments in matches}


def to_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every executor."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Resolve an existing `path` to a local path, or return None if it is only accessible through Hadoop."""
    file_system, hadoop_path = _locate(spark, path)
    uri = file_system.resolvePath(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, which Spark's readers would otherwise expand."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def relative_path(spark: SparkSession, file_uri: Column | str, folder: str) -> Column:
    """Convert a file URI, as reported in ``_metadata.file_path``, to a decoded path relative to `folder`."""
    file_system, hadoop_path = _locate(spark, folder)
    depth = file_system.makeQualified(hadoop_path).depth()
    encoded_path = F.regexp_replace(
        file_uri, f"^[^/]*(//[^/]*)?/([^/]*/){{{depth}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _locate(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def concatenate(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate the non-empty files `parts` into a new file at `path`. The source files may be removed.

    HDFS relinks the blocks without copying. File systems without concat support fall back to a buffered stream copy.
    """
    file_system, target = _locate(spark, path)
    sources = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(parts)
    )
    for index, part in enumerate(parts):
        sources[index] = _locate(spark, part)[1]
    if file_system.hasPathCapability(target, "fs.capability.paths.concat"):
        file_system.create(target, False).close()
        file_system.concat(target, sources)
        return
    with closing(file_system.create(target, False)) as output_stream:
        for source in sources:
            with closing(file_system.open(source)) as input_stream:
                input_stream.transferTo(output_stream)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raises FileExistsError if `new_path` already exists."""
    file_system, target = _locate(spark, new_path)
    if file_system.exists(target):
        raise FileExistsError(new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(_locate(spark, path)[1], target):
        raise OSError(f"could not rename {path} to {new_path}")


class RunScopedName:
    """A random name unique to the current run."""

    def __init__(self):
        self.text = f"r{uuid.uuid4().hex}"


class RunScopedFolder:
    """A folder whose path ends in a `RunScopedName`. These are the only paths the library deletes."""

    def __init__(
        self, spark: SparkSession, prefix: str, name: RunScopedName | None = None
    ):
        self.path = prefix + (name or RunScopedName()).text
        self._file_system, self._location = _locate(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def keep_until_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
