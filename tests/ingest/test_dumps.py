"""Tests for loading dump files. The corrupted lines and manifests are synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.by_hand import reference_dump_rows, to_dump_row_counts
from tests.rows import (
    at,
    dump_file_name,
    make_dump_row,
    make_dataframe,
    manifest,
    quake,
    write_dumps,
)
from tests.stops import FailingWarehouse
from tests.support import get_physical_plan, collect_records
from tremorsight.plans.ingest.dumps import load_folder, load_manifests
from tremorsight.plans.ingest.lifecycle import create_table, drop_table, reset_table
from tremorsight.plans.ingest.manifests import manifests_for_events
from tremorsight.plans.ingest.quarantine import dump_line_quarantine
from tremorsight.sources.dumps import DumpFolder
from tremorsight.sources.manifests import read_manifest_files
from tremorsight.sources.tables import get_or_create_raw_table, read_table

FIRST, SECOND, THIRD = (dump_file_name(at(hour)) for hour in (0, 1, 24))
FILES = {
    FIRST: [
        b"de.pedia Beben 3 0",
        b"de.pedia Beben 3 0",
        b"en.pedia Quake 9 0",
        b"de.pedia Beben x 0",
        b"short",
    ],
    SECOND: [b"fr.pedia Seisme 4 0", b"enu.pedia Other 1 0"],
    THIRD: [b"de.pedia Beben 5 0"],
}


@pytest.fixture
def folder(tmp_path):
    return write_dumps(tmp_path / "dumps [new]", FILES)


def stored(warehouse):
    return collect_records(
        read_table(warehouse.spark, f"{warehouse.root}/raw", "dump_pageviews")
    )


def views(warehouse):
    return sorted(row["views"] for row in stored(warehouse))


def test_line_parsing_matches_reference_implementation(tmp_path, warehouse):
    lines = generate_edge_case_tables()["dump_lines"]
    fragments = [
        b" ",
        b" ",
        b"de",
        b"en",
        b"7",
        b"-",
        b"\t",
        b"\xc2",
        b"\xa0",
        b"\xe2\x80",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
    ]
    rng = random.Random(2)
    lines += [
        {"file_name": FIRST, "line": b"".join(rng.choices(fragments, k=6)) + b" 1"}
        for _ in range(3000)
    ]
    lines += [
        {"file_name": FIRST, "line": b"de Edge %d" % views}
        for views in (2**63 - 1, -(2**63), -(2**63) - 1)
    ]
    lines_by_file = defaultdict(list)
    for line in lines:
        lines_by_file[line["file_name"]].append(line["line"])

    report = load_folder(write_dumps(tmp_path / "dumps", lines_by_file), warehouse)
    expected = reference_dump_rows(lines, lambda project: not project.startswith("en"))
    assert to_dump_row_counts(stored(warehouse)) == expected
    assert report.n_rows == expected.total() > 100
    assert report.invalid_names == [
        "notes 100%.txt",
        "pageviews-20250230-010000.gz",
        "pageviews-20250315-240000.gz",
    ]


def test_preserves_byte_order_mark_in_first_line(tmp_path, warehouse):
    files = {
        FIRST: ["\ufeffen.pedia Quake 1 0".encode(), b"de.pedia Beben 2 0"],
        SECOND: [b"de.pedia Beben 3 0"],
    }
    load_folder(write_dumps(tmp_path / "dumps", files), warehouse)
    assert sorted(row["project"] for row in stored(warehouse)) == [
        "de.pedia",
        "de.pedia",
        "\ufeffen.pedia",
    ]


def test_in_progress_copy_is_reported_missing_and_not_marked_loaded(
    tmp_path, warehouse
):
    folder = write_dumps(
        tmp_path / "dumps", {f"{FIRST}._COPYING_": FILES[FIRST], THIRD: FILES[THIRD]}
    )
    for expected_loaded in ([THIRD], []):
        report = load_folder(folder, warehouse)
        assert (report.loaded_files, report.missing_files) == (
            expected_loaded,
            [f"{FIRST}._COPYING_"],
        )


def test_loads_manifest_files_once_and_reports_errors(spark, folder, warehouse):
    manifests = [
        manifest("one", [FIRST, FIRST, SECOND]),
        manifest("overlapping", [SECOND, dump_file_name(at(2))]),
        manifest("typo", [THIRD, "pageviews-2025031-120000.gz"]),
        manifest("no url", [THIRD], base_url=None),
        manifest("no files", THIRD),
        {"manifest_name": "cut off", "body": manifest("cut off", [THIRD])["body"][:-1]},
    ]
    report = load_manifests(
        make_dataframe(spark, "manifests", manifests), warehouse, folder=folder
    )
    assert views(warehouse) == [3, 3, 4]
    assert report.lines == {"kept": 3, "other_project": 2, "bad_views": 1, "short": 1}
    assert report.missing_files == [dump_file_name(at(2))]
    assert report.rejected_manifests == {
        "typo": "invalid_file_name",
        "no url": "no_base_url",
        "no files": "no_files",
        "cut off": "invalid_json",
    }


def test_dry_run_counts_rows_without_writing(spark, folder, warehouse):
    manifests_df = make_dataframe(
        spark, "manifests", [manifest("all", list(FILES), base_url=folder)]
    )
    assert load_manifests(manifests_df, warehouse, dry_run=True).n_rows == 4
    assert not Path(warehouse.root).exists()


def test_rerun_loads_only_new_files(folder, warehouse):
    load_folder(folder, warehouse, projects=["en.pedia"])
    write_dumps(Path(folder), {dump_file_name(at(2)): [b"en.pedia Quake 11 0"]})
    report = load_folder(folder, warehouse, projects=["en.pedia"])
    assert (report.already_loaded, report.loaded_files) == (
        list(FILES),
        [dump_file_name(at(2))],
    )
    assert views(warehouse) == [9, 11]
    with pytest.raises(ValueError, match="other projects"):
        load_folder(folder, warehouse)


@pytest.mark.parametrize("lines", [[], [b"en.pedia Quake 9 0"]])
def test_file_with_no_output_rows_is_marked_loaded(tmp_path, warehouse, lines):
    report = load_folder(write_dumps(tmp_path / "dumps", {FIRST: lines}), warehouse)
    assert (report.loaded_files, report.n_rows, report.lines["other_project"]) == (
        [FIRST],
        0,
        len(lines),
    )


def test_repartitions_oversized_file(spark, folder, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    rng = random.Random(1)
    write_dumps(
        Path(folder),
        {THIRD: [rng.randbytes(500).hex().encode() for _ in range(10_000)]},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    source = DumpFolder(session, folder)
    assert "Exchange" not in get_physical_plan(source.lines([FIRST, SECOND]))
    rows_per_partition = [
        n
        for _, n in source.lines(FILES)
        .groupBy(F.spark_partition_id())
        .agg(F.count("line"))
        .collect()
    ]
    assert sum(rows_per_partition) == 10_007 and max(rows_per_partition) < 5_000


def test_truncated_file_fails_load_without_partial_writes(folder, warehouse):
    path = Path(folder) / FIRST
    original_bytes = path.read_bytes()
    path.write_bytes(original_bytes[:-12])
    with pytest.raises(Exception, match=FIRST):
        load_folder(folder, warehouse)
    assert views(warehouse) == []
    path.write_bytes(original_bytes)
    assert load_folder(folder, warehouse).n_rows == 4


def test_rerun_recovers_partially_loaded_file(spark, folder, warehouse):
    partial_df = make_dataframe(
        spark, "dump_pageviews", [make_dump_row("de.pedia", "Beben", at(0), 3)]
    )
    get_or_create_raw_table(warehouse, "dump_pageviews").append(
        partial_df.withColumn("file_name", F.lit(FIRST))
    )
    load_folder(folder, warehouse)
    assert views(warehouse) == [3, 3, 4, 5]
    assert {row["ingested_at"] for row in stored(warehouse) if row["views"] == 3} == {
        at(2)
    }


def test_loads_rows_exactly_once_despite_failure_at_every_commit(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("tremorsight.plans.ingest.dumps.FILES_PER_COMMIT", 2)
    warehouse = FailingWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.finish(lambda: load_folder(folder, warehouse))
    assert len(warehouse.stops) >= 4
    assert views(warehouse) == [3, 3, 4, 5]


def test_create_is_idempotent_and_reset_clears_rows_and_load_history(
    spark, folder, warehouse
):
    drop_table(warehouse)
    create_table(warehouse)
    load_folder(folder, warehouse)
    create_table(warehouse)
    assert spark.table(warehouse.sql_name("raw", "dump_pageviews")).count() == 4
    reset_table(warehouse)
    assert views(warehouse) == []
    assert load_folder(folder, warehouse).n_rows == 4


def test_derived_manifests_can_be_loaded(spark, folder, tables, warehouse):
    data_dir = tables(
        seismic_events=[quake("a", at(6.5))],
        dump_pageviews=[make_dump_row("de", "A", at(1), 1)],
    )
    (derived_manifest,) = collect_records(
        manifests_for_events(spark, data_dir, warehouse, base_url=folder)
    )
    assert derived_manifest["files"] == [dump_file_name(at(hour)) for hour in range(31)]
    assert derived_manifest["files_to_load"] == [
        name for name in derived_manifest["files"] if name != SECOND
    ]

    (path,) = Path(warehouse.root, "stage").iterdir()
    report = load_manifests(
        read_manifest_files(spark, str(path), per_line=True), warehouse
    )
    assert (report.loaded_files, len(report.missing_files)) == (list(FILES), 28)


def test_quarantine_counts_malformed_lines_per_file_and_reason(
    spark, tables, warehouse
):
    files = {**FILES, SECOND: [b"", b""], "notes.txt": [b"de.pedia Beben 3 0"]}
    lines = [
        {"file_name": name, "line": line}
        for name, content in files.items()
        for line in content
    ]
    dump_line_quarantine(spark, tables(dump_lines=lines), warehouse)
    assert set(
        map(
            tuple,
            warehouse.table("raw", "dump_line_quarantine_counts").read().collect(),
        )
    ) == {
        (FIRST, "bad_views", 1),
        (FIRST, "too_few_fields", 1),
        (SECOND, "too_few_fields", 2),
        ("notes.txt", "bad_file_name", 1),
    }
