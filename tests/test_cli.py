"""End-to-end CLI tests, from argument parsing to exit codes."""

import json

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    NOON,
    at,
    dump_file_name,
    manifest,
    quake,
    response,
    make_snapshot,
    write_dumps,
)
from tremorsight.cli import EXIT_NEEDS_ATTENTION, main
from tremorsight.registry import all_jobs
from tremorsight.sources.tables import get_or_create_raw_table


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the exit code and stdout."""
    monkeypatch.setattr("tremorsight.cli.build_session", lambda master: spark)
    return lambda *args: (main([str(arg) for arg in args]), capsys.readouterr().out)


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_manifest_dry_run_load_and_table_reset(command, warehouse, tmp_path):
    dumps_dir = write_dumps(
        tmp_path / "dumps",
        {dump_file_name(NOON): [b"de.pedia Beben 3 0", b"en.pedia Quake 9 0"]},
    )
    manifest_path = tmp_path / "quake.json"
    manifest_path.write_text(
        manifest("quake", [dump_file_name(NOON)], base_url=dumps_dir)["body"]
    )
    target_args = ["--warehouse", warehouse.root, "--table", "views"]

    exit_code, stdout = command(
        "load-dumps", "--manifest", manifest_path, *target_args, "--dry-run"
    )
    assert (exit_code, json.loads(stdout)["n_rows"], warehouse.tables()) == (0, 1, {})
    command(
        "load-dumps", "--manifest", manifest_path, *target_args, "--project", "en.pedia"
    )
    table = warehouse.table("raw", "views")
    assert [row.views for row in table.read().collect()] == [9]
    assert (
        command(
            "load-dumps",
            "--manifest",
            manifest_path,
            *target_args,
            "--folder",
            tmp_path,
        )[0]
        == EXIT_NEEDS_ATTENTION
    )

    old_location = table.location()
    command("table", "reset", *target_args, "--prefix", warehouse.prefix)
    assert table.is_empty()
    assert command("unused", "--warehouse", warehouse.root, "--keep-versions", 1) == (
        0,
        f"{old_location}\n",
    )


def test_register_reports_that_in_memory_catalog_is_not_persistent(command, warehouse):
    get_or_create_raw_table(warehouse, "dump_pageviews")
    assert command("compact", "--warehouse", warehouse.root) == (
        0,
        '{"compacted_days": []}\n',
    )
    exit_code, stdout = command(
        "register", "--warehouse", warehouse.root, "--prefix", warehouse.prefix
    )
    expected = {
        "names": [f"{warehouse.prefix}raw.dump_pageviews"],
        "outlive_this_command": False,
    }
    assert (exit_code, json.loads(stdout)) == (EXIT_NEEDS_ATTENTION, expected)


def test_load_feed_and_load_responses_write_to_target_tables(
    command, tables, warehouse
):
    data_dir = tables(
        feed_snapshots=[make_snapshot(1, NOON, [quake("a", NOON)])],
        api_responses=[
            response(1, "A", 0, [1, 2]),
            response(2, "A", 0, [], http_status=503),
        ],
    )
    path_args = ["--data", data_dir, "--warehouse", warehouse.root]
    assert command("load-feed", *path_args, "--table", "quakes")[0] == 0
    assert command("load-responses", *path_args)[0] == EXIT_NEEDS_ATTENTION
    assert {
        name: table.read().count() for (_, name), table in warehouse.tables().items()
    } == {
        "quakes": 1,
        "api_pageviews": 2,
    }
