"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Self

from pyspark.sql import SparkSession

_LABEL = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def join_path(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def parent(path: str) -> str:
    return path.rpartition("/")[0]


def validate_label(label: object) -> str:
    """Check that an id is safe to use in a file name and return it as a string."""
    text = str(label)
    if not _LABEL.fullmatch(text):
        raise ValueError(
            f"{text!r} cannot be used as an id: use letters and digits, then also '.', '_' and '-'"
        )
    return text


def unique_name(prefix: str) -> str:
    return f"{validate_label(prefix)}-{uuid.uuid4().hex}"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def paths_overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved = (_resolve(spark, path) for path in (one, other))
    outer, inner = sorted(
        f"{fs.makeQualified(hadoop_path).toString()}/" for fs, hadoop_path in resolved
    )
    return inner.startswith(outer)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, patterns: Sequence[str]) -> list[str]:
    """Return the paths matching one glob pattern per directory level, relative to ``folder``."""
    fs, hadoop_path = _resolve(spark, join_path(folder, *patterns))
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-len(patterns) :]) for path in paths)


def list_data_files(spark: SparkSession, folder: str) -> set[str]:
    """Recursively list the data files that Spark would read, relative to ``folder``."""
    files = set()
    for name in names_in(spark, folder):
        if not name.startswith(("_", ".")):
            path = join_path(folder, name)
            files |= (
                {name}
                if is_file(spark, path)
                else {join_path(name, child) for child in list_data_files(spark, path)}
            )
    return files


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. If a non-atomic directory rename was interrupted, move the remaining files."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.isDirectory(target_path):
        for path in sorted(
            list_data_files(spark, source) - list_data_files(spark, target)
        ):
            move(spark, join_path(source, path), join_path(target, path))
    elif not fs.exists(target_path) and not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_marker(spark: SparkSession, path: str, content: str = "") -> ManagedPath:
    """Atomically create a small marker file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    write_path = (
        _resolve(spark, join_path(parent(path), f".{unique_name('draft')}"))[1]
        if content
        else hadoop_path
    )
    with closing(fs.create(write_path, False)) as stream:
        stream.write(content.encode())
    if content and (fs.exists(hadoop_path) or not fs.rename(write_path, hadoop_path)):
        raise FileExistsError(path)
    return ManagedPath(fs, hadoop_path)


class ManagedPath:
    """A file or directory created by the current run. These are the only paths that the library deletes."""

    def __init__(self, fs, hadoop_path) -> None:
        self._file_system = fs
        self._location = hadoop_path

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


class ManagedDirectory(ManagedPath):
    """A new, uniquely named directory. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession, within: str, prefix: str) -> None:
        self.name = unique_name(prefix)
        self.path = join_path(within, self.name)
        super().__init__(*_resolve(spark, self.path))
        self._file_system.mkdirs(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
