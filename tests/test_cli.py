"""Test the command-line interface."""

import pytest

from liftwatch import Period, cli
from liftwatch.plans import experiments
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in cli.JOBS)], ids=" ".join
)
def test_help_prints_usage(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert capsys.readouterr().out.startswith("usage: liftwatch")


def test_passes_options_to_job_and_saves_result(spark, awkward_data, tmp_path):
    options = [
        "--period",
        "2022-12-20..2022-12-28",
        "--pairs",
        "4,0",
        "4,1",
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["linearized_likes", awkward_data, *options])
    period = Period.days("2022-12-20", "2022-12-28")
    expected = experiments.linearized_likes(
        spark, awkward_data, period=period, pairs=[(4, 0), (4, 1)]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)


def test_scheduled_job_uses_as_of_time(awkward_data, tmp_path, capsys):
    cli.main(
        [
            "daily_feed_report",
            awkward_data,
            "--as-of",
            "2023-01-03T01:00+03:00",
            "--output",
            str(tmp_path),
        ]
    )
    assert "Feed on 2023-01-01" in capsys.readouterr().out
    assert (tmp_path / "outbox" / "run_id=feed_report-2023-01-02T220000").is_dir()


def test_rejects_invalid_option(awkward_data, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["user_ctr", awkward_data, "--period", "2023-01-07..2023-01-01"])
    assert "--period" in capsys.readouterr().err


def test_missing_table_error_includes_table_name(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["user_ctr", str(tmp_path)])
    assert "has no table feed_actions" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["stream_alerts", "daily_kpi_upsert"])
def test_resumable_job_requires_output_option(awkward_data, capsys, job):
    with pytest.raises(SystemExit, match="2"):
        cli.main([job, awkward_data])
    assert "required: --output" in capsys.readouterr().err
