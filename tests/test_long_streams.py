"""Check that stream storage and file listings scale with days rather than batches, and that compaction is crash-safe."""

import itertools
import json
import os
import shutil
from collections import Counter
from datetime import date
from unittest import mock

import pytest

from liftwatch import files
from liftwatch.periods import as_utc
from liftwatch.plans import streams, streams_sql
from liftwatch.sinks.commits import CommitLog
from liftwatch.sinks.daily import append_summaries, compact_daily_partitions
from liftwatch.sinks.line_index import LineIndex
from liftwatch.sinks.logs import LogStore
from liftwatch.sinks.merged import MergedTable
from liftwatch.sinks.outbox import Outbox
from liftwatch.sinks.partitions import read_stored
from tests.support import (
    Stopped,
    arrow_table,
    assert_same_rows,
    message,
    run_sql,
    stopping,
    collect_tuples,
    write_tables,
)


class CommitOnlyStore(MergedTable):
    """Stub that commits merges without writing rows, so a thousand merges run in seconds."""

    def _write(self, changes, to_compact, folder):
        pass


def names(folder, pattern="[!.]*"):
    return sorted(str(path.relative_to(folder)) for path in folder.glob(pattern))


def files_per_folder(table_path, pattern="*=*/*.parquet"):
    return Counter(files.parent(name) for name in names(table_path, pattern))


def test_opening_table_after_1000_batches_lists_two_commit_files(spark, tmp_path):
    for first_batch_id in range(0, 1000, 40):
        table = CommitOnlyStore(spark, str(tmp_path)).resumed()
        for batch_id in range(first_batch_id, first_batch_id + 40):
            table.merge(None, batch_id)
    with mock.patch.object(files, "names_in", wraps=files.names_in) as names_in_spy:
        table = CommitOnlyStore(spark, str(tmp_path))
    names_in_spy.assert_called_once_with(spark, str(tmp_path / "_commits"))
    assert names(tmp_path / "_commits") == ["0000000998.json", "0000000999.json"]
    assert (tmp_path / "_commits" / "0000000999.json").stat().st_size < 2500
    assert all(map(table.has, range(1000))) and not table.has(1000)
    table.resumed()
    # 999 is 1747 in base 8 (digit sum 19), so 19 folders were active before the last merge wrote one more.
    assert len(names(tmp_path, "0*")) == 20


def test_interrupted_commit_is_atomic(spark, tmp_path):
    for number in range(2):
        CommitLog(spark, str(tmp_path)).commit({"number": number})
    for step, expected_number in (("create_marker", 1), ("move", 2)):
        with stopping(files, step, at_call=1), pytest.raises(Stopped):
            CommitLog(spark, str(tmp_path)).commit({"number": 2})
        assert CommitLog(spark, str(tmp_path)).state == {"number": expected_number}
    CommitLog(spark, str(tmp_path)).commit({"number": 3})
    assert (
        len(names(tmp_path / "_commits"))
        == len(names(tmp_path, "_replaced/*/_commits/[!.]*"))
        == 2
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    active_writer, stale_writer = (
        CommitOnlyStore(spark, str(tmp_path)) for _ in range(2)
    )
    for batch_id in range(4):
        active_writer.merge(None, batch_id)
    with pytest.raises(RuntimeError, match="another job"):
        stale_writer.merge(None, 0)


def append(spark, table_path, batch_id, *days):
    df = spark.createDataFrame(
        [(batch_id, date(2023, 1, day)) for day in days], "batch int, date date"
    )
    append_summaries(df, str(table_path), "date", batch_id)


def read_batches(spark, table_path):
    return [
        (batch, day.day)
        for batch, day in collect_tuples(
            read_stored(spark, str(table_path), "batch int, date date")
        )
    ]


def test_retried_batch_appends_only_missing_partition(spark, tmp_path):
    with stopping(files, "move", at_call=2), pytest.raises(Stopped):
        append(spark, tmp_path, 0, 1, 2)
    assert read_batches(spark, tmp_path) == [(0, 1)]
    append(spark, tmp_path, 0, 1, 2)
    assert read_batches(spark, tmp_path) == [(0, 1), (0, 2)]


@pytest.mark.parametrize("step", ["move", "create_marker"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, step):
    for batch_id, days in enumerate([[1], [1, 2], [2, 3], [3]]):
        append(spark, tmp_path / "bins", batch_id, *days)
    expected = read_batches(spark, tmp_path / "bins")
    for failing_call in itertools.count(1):
        table_path = shutil.copytree(
            tmp_path / "bins", tmp_path / str(failing_call) / "bins"
        )
        try:
            with stopping(files, step, at_call=failing_call):
                compact_daily_partitions(
                    spark, str(table_path), "date=", date(2023, 1, 3)
                )
            break
        except Stopped:
            assert read_batches(spark, table_path) == expected
        compact_daily_partitions(spark, str(table_path), "date=", date(2023, 1, 3))
        assert read_batches(spark, table_path) == expected
        assert files_per_folder(table_path) == {
            "date=2023-01-01": 1,
            "date=2023-01-02": 1,
            "date=2023-01-03": 2,
        }
    assert failing_call > 4


def test_alert_stream_compacts_each_completed_day_to_one_file(spark, tmp_path):
    for day, hour in itertools.product([13, 14, 15], [9, 21]):
        messages = [
            message(user, 9, f"2023-01-{day} {hour:02d}:{20 * user:02d}")
            for user in range(3)
        ]
        data = write_tables(tmp_path / "data", message_actions=messages * hour)
        os.utime(
            max(tmp_path.glob("data/message_actions/*")),
            (0, messages[0][-1].timestamp()),
        )
    verdicts_df = streams.stream_alerts(spark, data, output=str(tmp_path), max_files=1)
    assert_same_rows(verdicts_df, run_sql(data, streams_sql.STREAM_ALERTS))
    alerts_df = Outbox(spark, str(tmp_path)).read("alerts", verdicts_df.schema.toDDL())
    assert_same_rows(alerts_df.drop("run_id"), verdicts_df.filter("reason != 'ok'"))
    assert list(files_per_folder(tmp_path / "message_verdicts").values()) == [1, 1, 2]
    assert files_per_folder(tmp_path / "outbox")["run_id=alert-message-2023-01-13"] == 1
    assert len(names(tmp_path / "outbox", "*=*")) <= 3


def lines(day, line_ids):
    """Build synthetic log lines routed round-robin to feed, messenger and quarantine. Odd IDs arrive a day late."""
    event_times = (f"2023-01-{day - line_id % 2} 08:00:00" for line_id in line_ids)
    payloads = (
        json.dumps({"user_id": line_id, "time": time, "action": "view"})
        for line_id, time in zip(line_ids, event_times)
    )
    services = ["feed", "message", "other"]
    received_at = as_utc(f"2023-01-{day} 09:00")
    return [
        (line_id, services[line_id % 3], received_at, payload)
        for line_id, payload in zip(line_ids, payloads)
    ]


def append_lines(store, rows, **options):
    store.append_lines(
        store.spark.createDataFrame(arrow_table("action_lines", rows)), **options
    )


def read_line_ids(store):
    return [
        line_id for (line_id,) in collect_tuples(store.stored_lines().select("line_id"))
    ]


def test_stream_counts_lines_exactly_once_after_interrupted_ingest(spark, tmp_path):
    def compute_total_views():
        kpis_df = streams.stream_daily_kpis(
            spark, store.folder, output=str(tmp_path / "kpis")
        )
        return kpis_df.selectExpr("sum(views)").first()[0]

    store = LogStore(spark, str(tmp_path / "logs"))
    batch = lines(16, range(0, 30, 3))
    with stopping(files, "move", at_call=3), pytest.raises(Stopped):
        append_lines(store, batch)
    assert compute_total_views() == 5
    append_lines(store, batch)
    assert compute_total_views() == 10 and read_line_ids(store) == list(range(0, 30, 3))


def test_deduplication_scans_only_loads_with_overlapping_id_ranges(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    for day in (11, 12, 13):
        append_lines(store, lines(day, range(1000 * day, 1000 * day + 3)))
    with mock.patch.object(
        LogStore, "_ids_in", autospec=True, side_effect=LogStore._ids_in
    ) as ids_in_spy:
        append_lines(store, lines(11, [11_001]) + lines(14, [14_000]))
    ids_in_spy.assert_called_once_with(store, ["stream-2023-01-11"])
    assert LineIndex(spark, str(tmp_path)).loads_near([(11_001, 11_001)]) == [
        "stream-2023-01-11"
    ]
    assert len(read_line_ids(store)) == 10


def test_store_rebuilds_missing_index(spark, tmp_path):
    append_lines(LogStore(spark, str(tmp_path / "original")), lines(16, range(6)))
    copy_path = shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_line_ids"),
    )
    append_lines(LogStore(spark, str(copy_path)), lines(17, range(3, 9)))
    assert read_line_ids(LogStore(spark, str(copy_path))) == list(range(9))


def test_index_limits_ranges_per_load_and_excludes_largest_gaps(spark, tmp_path):
    id_ranges = [(10 * step, 10 * step + 5) for step in range(500)] + [
        (0, 2000),
        (2**62, 2**62),
        (-(2**62), -(2**62)),
    ]
    LineIndex(spark, str(tmp_path)).enter(("day", id_range) for id_range in id_ranges)
    index = LineIndex(spark, str(tmp_path))
    assert all(
        index.loads_near([(line_id, line_id)])
        for id_range in id_ranges
        for line_id in id_range
    )
    assert not index.loads_near([(5000, 2**61), (-(2**61), -1)])
    assert (tmp_path / "_line_ids" / "0000000000.json").stat().st_size < 300
