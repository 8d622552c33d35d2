"""Tests for the command-line interface. Input records are synthetic."""

import json

import pytest

from tollbook import catalog, cli


@pytest.fixture
def tollbook(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args):
        return cli.main([str(arg) for arg in args]), capsys.readouterr().out

    return run


def test_warehouse_commands_run_end_to_end(tollbook, warehouse, tmp_path):
    warehouse_args = ("--warehouse", warehouse.root, "--database", warehouse.database)
    path = tmp_path / "usage.csv"
    path.write_text(
        "1,2024-01-05 08:00:00,VOICE,10,,,60,0.5,\n2,2024-08-05 08:00:00,SMS,10,,,1,0.1,\n"
    )

    exit_code, output = tollbook(
        "etl", path, *warehouse_args, "--as-of", "2024-08-31T12:00"
    )
    assert (exit_code, json.loads(output)["rows_inserted"]) == (0, 2)
    assert tollbook(
        "expire", *warehouse_args, "--as-of", "2024-08-31", "--archive"
    ) == (0, "")
    assert tollbook("cluster", *warehouse_args) == (0, "")
    assert tollbook("audit", *warehouse_args) == (0, "")
    _, report = tollbook("show", "analytics_usage_distribution", *warehouse_args)
    assert "SMS" in report and "VOICE" not in report
    assert tollbook("show", "no_such_table", *warehouse_args)[0] == 1
    assert (
        tollbook("etl", tmp_path / "absent.csv", *warehouse_args, "--on-error", "fail")[
            0
        ]
        == 1
    )


@pytest.mark.parametrize("command", ["catch-up", "watch"])
def test_directory_ingestion_does_not_expire_data_by_default(
    tollbook, warehouse, tmp_path, command
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for customer_id in (1, 2):
        (inbox / f"{customer_id}.csv").write_text(
            f"{customer_id},2001-01-05 08:00:00,VOICE,10,,,60,0.5,\n"
        )
        assert (
            tollbook(
                command,
                inbox,
                "--warehouse",
                warehouse.root,
                "--database",
                warehouse.database,
            )[0]
            == 0
        )
    assert warehouse.facts.read().count() == 2


def test_jobs_are_listed_with_descriptions_and_can_write_output(
    spark, tollbook, sample_dir, tmp_path
):
    assert all(job.__doc__ for job in catalog.jobs().values())
    assert len(tollbook("jobs")[1].splitlines()) == len(catalog.jobs())
    assert tollbook(
        "run", "future_events", sample_dir, "--output", tmp_path / "result"
    ) == (0, "")
    assert spark.read.parquet(str(tmp_path / "result")).columns == ["future_date_count"]
