"""Table metadata stored as versioned snapshots, so the cost of opening a table does not grow with its write count."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from liftwatch import files


class CommitLog:
    """Versioned JSON snapshots in ``<table_path>/<name>``. The latest holds the full ``state``, initially empty.

    A commit takes effect atomically when the next file appears, so a crash leaves either the old or the new state. The
    previous snapshot is kept for readers that have just listed it. Older ones are deleted if this instance wrote them
    and archived if an earlier run did, so the directory holds two files, or three after a crash.
    """

    def __init__(
        self, spark: SparkSession, table_path: str, name: str = "_commits"
    ) -> None:
        self._spark = spark
        self._table = table_path
        self._name = name
        self._own: dict[int, files.ManagedPath] = {}
        versions = self._serials()
        self.next_serial = max(versions, default=-1) + 1
        self.state = (
            json.loads(files.read_text(spark, self._path(max(versions))))
            if versions
            else {}
        )

    def commit(self, state: Mapping) -> None:
        """Commit ``state`` as the next snapshot. Raises ``RuntimeError`` if another writer has committed first."""
        version = self.next_serial
        versions = self._serials()
        if max(versions, default=-1) != version - 1:
            raise RuntimeError(
                f"{self._table} has been written by another job since this one opened it"
            )
        self._own[version] = files.create_marker(
            self._spark, self._path(version), json.dumps(state)
        )
        self.state, self.next_serial = state, version + 1
        for stale_version in versions[:-1]:
            if stale_version in self._own:
                self._own.pop(stale_version).remove()
            else:
                archive_paths(self._spark, self._table, [self._file(stale_version)])

    def _serials(self) -> list[int]:
        names = files.names_in(self._spark, files.join_path(self._table, self._name))
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _file(self, version: int) -> str:
        return files.join_path(self._name, f"{version:010d}.json")

    def _path(self, version: int) -> str:
        return files.join_path(self._table, self._file(version))


def archive_paths(spark: SparkSession, table_path: str, paths: Iterable[str]) -> None:
    """Move a table's obsolete paths to ``<table_path>/_replaced/<day>``, where no job lists or deletes them."""
    archive_dir = files.join_path(
        table_path, "_replaced", f"{datetime.now(UTC):%Y%m%d}"
    )
    for path in paths:
        files.move(
            spark, files.join_path(table_path, path), files.join_path(archive_dir, path)
        )
