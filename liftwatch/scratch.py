"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import itertools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from liftwatch.files import ManagedDirectory, join_path

Materializer = Callable[[DataFrame], DataFrame]

# Directories of the scratch tables created outside any scope and in the current scope, respectively.
_unscoped_folders: list[ManagedDirectory] = []
_scoped_folders: ContextVar[list[ManagedDirectory]] = ContextVar("scratch scope")


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="liftwatch-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream steps can reuse it without recomputation."""
    scratch_root(frame.sparkSession)
    # toDF assigns new expression IDs to the columns. Without them, a join back to the source DataFrame can fail.
    return frame.toDF(*frame.columns).checkpoint()


def stored(frame: DataFrame, name: str = "table") -> DataFrame:
    """Like :func:`materialize`, but use Parquet for compact storage, column pruning and accurate join size estimates."""
    directory = ManagedDirectory(
        frame.sparkSession, scratch_root(frame.sparkSession), name
    )
    _scoped_folders.get(_unscoped_folders).append(directory)
    return _written(frame, join_path(directory.path, "rows"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that this thread created with :func:`stored` inside the block.

    An operator's result may depend on these tables, so write or collect it inside the block. Tables created outside
    any scope are kept until the program exits.
    """
    token = _scoped_folders.set(directories := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for directory in directories:
            directory.remove()


@atexit.register
def _remove_unscoped_tables() -> None:
    """Delete unscoped tables. If the Spark JVM has already exited, leave them to the storage retention policy."""
    with suppress(Py4JError, OSError):
        for directory in _unscoped_folders:
            directory.remove()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to Parquet and reads it back. The tables are deleted on exit.

    Use this instead of :func:`materialize` in loops that join their own output. A checkpoint inherits its plan's size
    estimate, which grows without bound in such loops, whereas files give an accurate size for choosing a join strategy.
    """
    table_ids = itertools.count()
    with ManagedDirectory(spark, scratch_root(spark), "loop") as directory:
        yield lambda frame: _written(
            frame, join_path(directory.path, str(next(table_ids)))
        )


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
