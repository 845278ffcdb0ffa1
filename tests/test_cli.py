import uuid
from datetime import timedelta

import pytest

from ringlake import cli
from ringlake.catalog import discover_jobs
from ringlake.sources.files import export_path
from tests.support.frames import collect_sorted_tuples, values
from tests.support.rows import NOON, call, message, subscriber, tower, write_tables


@pytest.fixture
def ringlake(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: (cli.main(args), capsys.readouterr().out)


def test_help_lists_all_jobs(ringlake, capsys):
    with pytest.raises(SystemExit):
        ringlake("run", "--help")
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_cli_options(spark, ringlake, tmp_path, target):
    calls = [call(), call(NOON + timedelta(days=1))]
    data_dir = write_tables(
        tmp_path, hot_calls=calls, subscriber_log=[subscriber()], tower_log=[tower()]
    )
    assert ringlake(
        "run", "daily_warm_run", data_dir, "--run-date", "2025-03-19", "--save", target
    ) == (0, "")
    assert values(spark.read.parquet(target), "call_hour") == [NOON + timedelta(days=1)]


def test_cli_ingests_loads_validates_and_queries_lake(spark, ringlake, tmp_path, lake):
    record = {
        "call_id": str(uuid.UUID(int=1)),
        "subscribers_id": 1,
        "tower_id": 2,
        "call_start": NOON.isoformat(),
    }
    topics = {
        "call_topic": [message(record)],
        "subscriber_topic": [message({"ts_ms": 0, "after": {"subscriber_id": 1}})],
        "billing_topic": [
            message({"ts_ms": 0, "after": {"bill_date": 0, "amount": "/4U="}})
        ],
        "tower_topic": [
            message({"ts_ms": 0, "after": {"tower_id": 2, "region": "Harbour"}})
        ],
    }
    data_dir = write_tables(tmp_path, **topics)
    lake_args = ("--lake", lake.root)
    for feed in topics:
        ringlake("consume", feed, *lake_args, "--path", export_path(data_dir, feed))

    ringlake("daily", *lake_args, "--date", "2025-03-17")
    exit_code, report = ringlake("check", *lake_args)
    assert (exit_code, report.split()[:3]) == (
        1,
        ["call_date=2025-03-18", "bronze_rows=1", "silver_rows=0"],
    )
    assert ringlake("catch-up", *lake_args) == (0, "2025-03-18\n")
    assert ringlake("check", *lake_args) == (0, "")
    assert ringlake(
        "backfill", *lake_args, "--first-day", "2025-03-01", "--versions", "as-of"
    ) == (0, "2025-03-18\n")
    assert "Harbour" in ringlake("sql", *lake_args, "SELECT tower_region FROM gold")[1]
    assert (
        "Harbour"
        not in ringlake(
            "sql",
            *lake_args,
            "--first-day",
            "2025-03-19",
            "SELECT tower_region FROM gold",
        )[1]
    )
    assert (
        "Harbour"
        in ringlake(
            "sql", *lake_args, "SELECT tower_region FROM gold WHERE day = '2025-03-18'"
        )[1]
    )

    ringlake("replay", "billing_topic", *lake_args, "--binary-amounts")
    assert "-1.23" in ringlake("run", "billing_summary", lake.root)[1]
    assert f"{lake.root}/hot_calls/batch=" in ringlake("unused", *lake_args)[1]

    ringlake("run", "net_perf_daily", lake.root, "--save", str(tmp_path / "report"))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report")), "tower_region", "calls"
    ) == [("Harbour", 1)]
