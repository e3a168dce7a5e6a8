"""Output locations for the tables written by a job run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from liftwatch import files
from liftwatch.scratch import scratch_root
from liftwatch.sinks.partitions import write_partition

LATEST = "latest"

_log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path in the shared scratch space."""
    folder = (
        str(output)
        if output
        else files.join_path(scratch_root(spark), files.unique_name("output"))
    )
    _log.info("writing to %s", folder)
    return folder


class RunOutput:
    """The result tables of one run, stored at ``<folder>/<table>/run_id=<run_id>``."""

    def __init__(
        self, spark: SparkSession, output: str | None, run_id: str = LATEST
    ) -> None:
        self.run_id = files.validate_label(run_id)
        self.folder = resolve_output_folder(spark, output)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Write this run's partition of a table and return the stored rows."""
        return write_partition(
            df, files.join_path(self.folder, table), "run_id", self.run_id
        )
