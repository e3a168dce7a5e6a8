"""Streaming appends and compaction for tables with one partition directory per day.

Each micro-batch appends files to its day's partition. Once the stream advances to a later day, the partition is
compacted: its rows are rewritten into as few files as the target file size allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftwatch import files
from liftwatch.sinks.commits import CommitLog
from liftwatch.sinks.partitions import (
    recover_pending_writes,
    replacing,
    staging_folder,
    write_summaries,
)

_COMPACTION_PROGRESS = "_compacted"
_TARGET_FILE_BYTES = 256 << 20


def append_summaries(
    df: DataFrame, table_path: str, partition_col: str, batch_id: int
) -> None:
    """Append a small DataFrame as one file per partition. Retrying a batch adds only the missing files."""
    spark = df.sparkSession
    with staging_folder(spark, table_path) as staging:
        write_summaries(df, staging.path, partition_col)
        for staged_file in files.glob_paths(spark, staging.path, ["*=*", "*.parquet"]):
            target_path = files.join_path(
                table_path, files.parent(staged_file), f"batch-{batch_id:010d}.parquet"
            )
            if not files.exists(spark, target_path):
                files.move(
                    spark, files.join_path(staging.path, staged_file), target_path
                )


def compact_daily_partitions(
    spark: SparkSession,
    table_path: str,
    prefix: str,
    cutoff: date,
    subpartition_cols: Sequence[str] = (),
) -> None:
    """Compact the ``<prefix><day>`` partitions dated before ``cutoff``. They must not receive further writes.

    Partitioning by ``subpartition_cols`` is preserved. Progress is committed, so the table is listed only once a day.
    After a crash, readers still see each row exactly once, and the next call resumes the compaction.
    """
    progress = CommitLog(
        spark,
        table_path,
        files.join_path(_COMPACTION_PROGRESS, prefix.replace("=", "-").rstrip("-")),
    )
    lower_bound = progress.state.get("before", prefix)
    upper_bound = f"{prefix}{cutoff}"
    if upper_bound <= lower_bound:
        return
    recover_pending_writes(spark, table_path, prefix)
    for partition in (
        name
        for name in files.names_in(spark, table_path)
        if lower_bound <= name < upper_bound
    ):
        partition_path = files.join_path(table_path, partition)
        data_files = files.glob_paths(
            spark, partition_path, [*("*=*" for _ in subpartition_cols), "*.parquet"]
        )
        target_file_count = files.size(spark, partition_path) // _TARGET_FILE_BYTES + 1
        if len(data_files) > target_file_count * len(
            set(map(files.parent, data_files))
        ):
            with replacing(spark, table_path) as staging:
                spark.read.parquet(partition_path).coalesce(
                    target_file_count
                ).write.partitionBy(*subpartition_cols).parquet(
                    files.join_path(staging, partition)
                )
    progress.commit({"before": upper_bound})


def is_compacted(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table uses compaction, in which case a streaming reader would see rewritten rows twice."""
    return files.exists(spark, files.join_path(table_path, _COMPACTION_PROGRESS))
