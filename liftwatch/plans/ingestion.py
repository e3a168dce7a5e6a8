"""Log ingestion, data quality checks and incremental upserts into derived tables.

The upserts split a log by arrival time into numbered batches (deliveries), with a cutoff at midnight on each date in
``cuts``. Each run processes the rows received since the previous run, so the table always matches a full rebuild.
If ``open_end`` is false, rows after the last cutoff are deferred until the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from liftwatch import files
from liftwatch.operators import quality
from liftwatch.operators.events import with_ctr
from liftwatch.operators.registry import ExperimentRegistry, unusable_experiments
from liftwatch.periods import Period
from liftwatch.plans.defaults import AS_OF, DELIVERY_CUTOFFS
from liftwatch.sinks.deliveries import find_pending_batches
from liftwatch.sinks.incremental import DailyKpiTable, FirstEntries
from liftwatch.sinks.logs import LogStore
from liftwatch.sinks.registered import RegisteredUnits
from liftwatch.sinks.runs import LATEST, RunOutput, resolve_output_folder
from liftwatch.sources.database import JdbcConnection, Split, read_query
from liftwatch.sources.tables import TABLES, Warehouse, read_table


def load_feed(
    spark: SparkSession,
    data: str,
    *,
    source: str | None = None,
    query: str | None = None,
    split: Split | None = None,
    columns: Mapping[str, str] | None = None,
    output: str | None = None,
    load_id: str = "full",
) -> DataFrame:
    """Write the feed log partitioned by date, quarantine invalid rows and return a daily summary of both outputs.

    Reads the table in ``data`` by default. Pass ``source`` to read another table or directory, or ``query`` to read
    from the JDBC database configured in the environment, partitioned by ``split``. ``columns`` maps schema column
    names to source column names.
    """
    store = LogStore(spark, resolve_output_folder(spark, output))
    source_df = _read_source_log(
        store, "feed_actions", data, source, query, split, columns
    )
    return quality.summarize_load(*store.store_log("feed_actions", source_df, load_id))


def load_messages(
    spark: SparkSession,
    data: str,
    *,
    source: str | None = None,
    query: str | None = None,
    split: Split | None = None,
    columns: Mapping[str, str] | None = None,
    output: str | None = None,
    load_id: str = "full",
) -> DataFrame:
    """Write the message log partitioned by date, quarantine invalid rows and return the loaded messages.

    Source options match :func:`load_feed`. The recipient column may be spelled ``receiver_id`` or ``reciever_id``.
    """
    store = LogStore(spark, resolve_output_folder(spark, output))
    source_df = _read_source_log(
        store, "message_actions", data, source, query, split, columns
    )
    loaded_df, _ = store.store_log("message_actions", source_df, load_id)
    return loaded_df


def ingest_action_lines(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Parse and deduplicate exported JSON lines into the feed and message logs, quarantining malformed lines.

    Previously loaded lines are skipped, so exports may overlap or grow. The default ``load_id`` is derived from the
    line IDs, so only a rerun overwrites a load. Returns the status and parsed fields of every exported line.
    """
    lines_df = Warehouse(spark, data).table("action_lines")
    if load_id is None:
        checksum_expr = "hex(sum(shiftrightunsigned(xxhash64(line_id), 42)))"
        (load_id,) = lines_df.selectExpr(
            f"concat_ws('_', 'lines', min(line_id), max(line_id), {checksum_expr})"
        ).first()
    return (
        LogStore(spark, resolve_output_folder(spark, output))
        .store_lines(lines_df, load_id)
        .drop("received_at", "payload")
    )


def log_quality_audit(
    spark: SparkSession, data: str, *, output: str | None = None, run_id: str = LATEST
) -> DataFrame:
    """Write and return daily counts of data quality issues in both logs, as a check before reporting."""
    logs = map(Warehouse(spark, data).table, ["feed_actions", "message_actions"])
    return RunOutput(spark, output, run_id).save("log_audit", quality.audit_logs(*logs))


def daily_kpi_upsert(
    spark: SparkSession,
    data: str,
    *,
    cuts: Sequence[date] = DELIVERY_CUTOFFS,
    open_end: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Upsert daily feed KPIs from each pending batch and return the updated table."""
    feed_df = Warehouse(spark, data).feed("action", "received_at")
    table = DailyKpiTable(spark, resolve_output_folder(spark, output), tidy=False)
    for batch in find_pending_batches(table, [feed_df], cuts, open_end):
        table.apply(feed_df.filter(batch.arrived), batch.delivery, batch.label)
    return table.read().drop("last_received")


def first_entry_upsert(
    spark: SparkSession,
    data: str,
    *,
    as_of: datetime = AS_OF,
    cuts: Sequence[date] = DELIVERY_CUTOFFS,
    open_end: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Upsert users' first and last active dates from each pending batch and return the updated table."""
    logs = Warehouse(spark, data).logs("received_at")
    path = files.join_path(resolve_output_folder(spark, output), "first_entries")
    table = FirstEntries(spark, path, Period.until(as_of), tidy=False)
    for batch in find_pending_batches(table, logs, cuts, open_end):
        table.apply(
            *(log_df.filter(batch.arrived) for log_df in logs),
            batch.delivery,
            batch.label,
        )
    return table.read()


def experiment_units_upsert(
    spark: SparkSession,
    data: str,
    *,
    cuts: Sequence[date] = DELIVERY_CUTOFFS,
    open_end: bool = True,
    allow_expired: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Upsert per-user counts for all experiments from each pending batch and return the updated table.

    Experiments added, edited or removed since the last run are reconciled first. This fails if it needs rows that
    have expired from the log, unless ``allow_expired`` is set. Also writes the invalid registry entries, and records
    in ``restatements`` how much each edit changed its experiment's metrics.
    """
    warehouse = Warehouse(spark, data)
    run = RunOutput(spark, output)
    feed_df = warehouse.feed("action", "exp_group", "received_at")
    experiments_df = warehouse.table("experiments")
    run.save("unusable_experiments", unusable_experiments(experiments_df))
    table = RegisteredUnits(spark, files.join_path(run.folder, "experiment_units"))
    table.catch_up(
        feed_df, ExperimentRegistry.of(experiments_df), cuts, open_end, allow_expired
    )
    table.publish_restatements(files.join_path(run.folder, "restatements"))
    return with_ctr(table.read())


def _read_source_log(
    store: LogStore,
    table_name: str,
    data: str,
    source: str | None,
    query: str | None,
    split: Split | None,
    columns: Mapping[str, str] | None,
) -> DataFrame:
    spark = store.spark
    if source and query:
        raise ValueError("give a source or a query, not both")
    if query:
        return read_query(
            spark,
            query,
            JdbcConnection.from_environment(),
            TABLES[table_name],
            split,
            columns,
        )
    source = source or Warehouse(spark, data).source(table_name)
    if files.paths_overlap(spark, source, files.join_path(store.folder, table_name)):
        raise ValueError(f"the load would replace its own source, {source}")
    return read_table(spark, source, TABLES[table_name], columns)
