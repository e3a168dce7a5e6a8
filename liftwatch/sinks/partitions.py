"""Partition-level writes to Parquet tables, without overwriting the whole table.

New partitions are fully staged in ``<table>/_pending`` and take effect when a commit marker is written. Only then are
they moved into place, where any Parquet reader can see them. Until the move completes, :func:`read_current` resolves
their files in either location. It therefore returns either the old or the new rows after a failure at any point, even
on storage without atomic directory renames.

Overwriting a partition is non-destructive: its previous contents are archived in ``_replaced``, next to the table, so
that a run with the wrong ID or input can be rolled back. A partition must have only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from liftwatch import files
from liftwatch.operators.frames import parameter_grid

_log = logging.getLogger(__name__)

# Strategy for committing staged files to a table: :func:`replacing` (overwrite) or :func:`adding` (append).
PathContextFactory = Callable[[SparkSession, str], AbstractContextManager[str]]

_PENDING = "_pending"

# Progress markers: the write is committed, the old partitions are moved out, and the new ones are in place.
_COMMITTED = "_committed"
_CLEARED = "_cleared"
_DONE = "_done"


@contextmanager
def replacing(spark: SparkSession, table: str, depth: int = 1) -> Iterator[str]:
    """Yield an empty staging directory. On success its partitions, ``depth`` levels deep, overwrite matching ones."""
    folder = files.ManagedDirectory(
        spark,
        files.join_path(table, _PENDING),
        f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{depth:d}",
    )
    try:
        yield folder.path
    except Exception:
        folder.remove()
        raise
    write = _PartitionWrite(spark, table, folder.name)
    partitions = write.partitions()
    for pending_write in _list_pending_writes(spark, table):
        if set(pending_write.partitions()) & set(partitions):
            pending_write.finish()
    files.create_marker(spark, files.join_path(folder.path, _COMMITTED))
    write.finish()
    folder.remove()
    _log.info("wrote %d partitions of %s", len(partitions), table)


@contextmanager
def adding(spark: SparkSession, table: str) -> Iterator[str]:
    """Like :func:`replacing`, but append the staged files one at a time and leave existing files untouched.

    A failure can leave a partial write, so use this only when a retry can identify the rows already written.
    """
    with staging_folder(spark, table) as folder:
        yield folder.path
        for path in sorted(files.list_data_files(spark, folder.path)):
            files.move(
                spark, files.join_path(folder.path, path), files.join_path(table, path)
            )


def staging_folder(spark: SparkSession, table: str) -> files.ManagedDirectory:
    """Return a staging directory on the table's file system that is hidden from its readers."""
    return files.ManagedDirectory(spark, files.join_path(table, _PENDING), "files")


def recover_pending_writes(spark: SparkSession, table: str, *prefixes: str) -> None:
    """Finish committed but interrupted writes that include a partition matching one of ``prefixes``."""
    for write in _list_pending_writes(spark, table):
        if any(partition.startswith(prefixes) for partition in write.partitions()):
            write.finish()


def write_partition(
    df: DataFrame,
    table: str,
    key: str,
    value: object,
    strategy: PathContextFactory = replacing,
) -> DataFrame:
    """Write ``df``, even if empty, to partition ``key=value`` and return the stored rows. Overwrites by default."""
    spark = df.sparkSession
    partition = f"{key}={files.validate_label(value)}"
    with strategy(spark, table) as folder:
        df.write.parquet(files.join_path(folder, partition))
    return spark.read.schema(df.schema).parquet(files.join_path(table, partition))


def upsert_summaries(
    df: DataFrame, table: str, *keys: str, emptied: Sequence[Sequence] = ()
) -> None:
    """Insert or overwrite the partitions present in ``df``. Each should be small, as it is written as one file.

    Partitions whose key values are listed in ``emptied`` are truncated in the same commit.
    """
    with replacing(df.sparkSession, table, len(keys)) as folder:
        write_summaries(df, folder, *keys)
        for values in emptied:
            partition = (
                f"{key}={quote(str(value), safe='')}"
                for key, value in zip(keys, values, strict=True)
            )
            files.create_marker(
                df.sparkSession, files.join_path(folder, *partition, "_emptied")
            )


def write_summaries(df: DataFrame, folder: str, *keys: str) -> None:
    """Write exactly one file per partition."""
    repartitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, xxhash64(*keys)
    )
    repartitioned_df.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        *keys
    ).parquet(folder)


def read_current(
    spark: SparkSession, table: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table, including committed writes that have not yet been moved into place."""

    def read_parquet(folder: str, *paths: str) -> DataFrame:
        reader = spark.read.schema(schema) if schema else spark.read
        if not paths:
            return reader.parquet(folder)
        return reader.option("basePath", folder).parquet(
            *(files.join_path(folder, path) for path in paths)
        )

    pending_writes = _list_pending_writes(spark, table)
    if not pending_writes:
        return read_parquet(table)
    paths_by_folder = {table: files.list_data_files(spark, table)}
    for write in pending_writes:
        paths_by_folder[write.folder] = _filter_paths_in_partitions(
            files.list_data_files(spark, write.folder), write.partitions()
        )
        if write.has(_CLEARED):
            paths_by_folder[write.folder] -= paths_by_folder[table]
        else:
            paths_by_folder[table] -= _filter_paths_in_partitions(
                paths_by_folder[table], write.partitions()
            )
    dfs = [
        read_parquet(folder, *paths)
        for folder, paths in paths_by_folder.items()
        if paths
    ] or [read_parquet(table).limit(0)]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        _cast_ids_to_string(dfs),
    )


def read_stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a table, or return an empty DataFrame if it does not exist yet."""
    empty_df = parameter_grid(spark, schema, [])
    return (
        read_current(spark, table, schema).select(*empty_df.columns)
        if files.exists(spark, table)
        else empty_df
    )


@dataclass(frozen=True)
class _PartitionWrite:
    """A staging directory of new partitions, named ``<time>-<depth>-<unique suffix>``."""

    spark: SparkSession
    table: str
    name: str

    @property
    def folder(self) -> str:
        return files.join_path(self.table, _PENDING, self.name)

    def has(self, marker: str) -> bool:
        return files.exists(self.spark, files.join_path(self.folder, marker))

    def partitions(self) -> list[str]:
        """List the staged partitions that have not been fully moved into the table."""
        return files.glob_paths(
            self.spark, self.folder, ["*=*"] * int(self.name.split("-")[1])
        )

    def finish(self) -> None:
        """Archive the old partitions and move the new ones into place, resuming any interrupted attempt."""
        spark, partitions = self.spark, self.partitions()
        if not self.has(_CLEARED):
            parent_path, _, table_name = self.table.rpartition("/")
            archive_path = files.join_path(
                parent_path,
                "_replaced",
                table_name,
                files.unique_name(self.name.split("-")[0]),
            )
            for partition in partitions:
                if files.exists(
                    spark, existing_path := files.join_path(self.table, partition)
                ):
                    files.move(
                        spark, existing_path, files.join_path(archive_path, partition)
                    )
            files.create_marker(spark, files.join_path(self.folder, _CLEARED))
        for partition in partitions:
            files.move(
                spark,
                files.join_path(self.folder, partition),
                files.join_path(self.table, partition),
            )
        files.create_marker(spark, files.join_path(self.folder, _DONE))


def _list_pending_writes(spark: SparkSession, table: str) -> list[_PartitionWrite]:
    markers = files.glob_paths(
        spark, files.join_path(table, _PENDING), ["*", _COMMITTED]
    )
    writes = (_PartitionWrite(spark, table, files.parent(marker)) for marker in markers)
    return [write for write in writes if not write.has(_DONE) and write.partitions()]


def _filter_paths_in_partitions(paths: set[str], partitions: Sequence[str]) -> set[str]:
    prefixes = tuple(f"{partition}/" for partition in partitions)
    return {path for path in paths if path.startswith(prefixes)}


def _cast_ids_to_string(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast columns with conflicting types to string.

    Spark infers partition column types separately for each read, so an ID may be numeric in only some DataFrames.
    """
    columns = [name for name, _ in {column for df in dfs for column in df.dtypes}]
    string_casts = {
        name: col(name).cast("string") for name in columns if columns.count(name) > 1
    }
    return [df.withColumns(string_casts) for df in dfs]
