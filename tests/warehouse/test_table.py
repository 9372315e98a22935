"""Tests for table storage layout and write atomicity."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import at
from tremorsight.frames import create_local_dataframe
from tremorsight.session import unique_name
from tremorsight.warehouse import ConcurrentWriteError, Layout
from tremorsight.warehouse.incremental import merge

DAILY_LAYOUT = Layout("day", dated_by="moment", cluster_by=("name",))
SCHEMA = "name STRING, moment TIMESTAMP"
TODAY, TOMORROW = at(0).date(), at(24).date()


@pytest.fixture
def table(warehouse):
    return warehouse.table("stage", "things", DAILY_LAYOUT)


@pytest.fixture
def things(spark):
    return lambda **hours: create_local_dataframe(
        spark, [(name, at(hour)) for name, hour in hours.items()], SCHEMA
    )


def names(df):
    return sorted(row.name for row in df.collect())


def test_rows_are_partitioned_by_utc_day_and_sorted_within_files(spark, table, things):
    table.overwrite(
        things(c=11, a=0, b=-12, d=12).union(
            create_local_dataframe(spark, [("undated", None)], SCHEMA)
        )
    )
    names_by_partition = {
        path.parent.name: pq.read_table(path)["name"].to_pylist()
        for path in Path(table.path).rglob("*.parquet")
    }
    assert names_by_partition == {
        "day=2025-03-15": ["a", "b", "c"],
        "day=2025-03-16": ["d"],
        "day=1970-01-01": ["undated"],
    }


def test_missing_table_can_be_dropped_but_not_read(table):
    table.drop()
    assert not table.exists() and table.is_empty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_other_partitions_and_earlier_versions(table, things):
    table.overwrite(things(a=0, b=24, c=48), {"seen": 1})
    folders_before = table.partition_folders()
    table.replace({TODAY, TOMORROW}, things(z=1), {"run": 2})
    assert names(table.read()) == ["c", "z"]
    assert names(table.read(version=1)) == ["a", "b", "c"]
    assert table.partition_folders()[at(48).date()] == folders_before[at(48).date()]
    assert table.progress() == {"seen": 1, "run": 2}


def test_failed_write_preserves_previous_rows_and_progress(table, things):
    table.overwrite(things(a=0), {"run": 1})
    failing_df = (
        things(b=0)
        .repartition(2)
        .withColumn("name", F.raise_error("made to fail").cast("string"))
    )
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(failing_df, {"run": 2})
    assert (names(table.read()), table.progress()) == (["a"], {"run": 1})


def test_replace_rejects_rows_outside_target_partitions(table, things):
    table.overwrite(things(a=0, b=24))
    with pytest.raises(ValueError, match="outside"):
        table.replace({TODAY}, things(z=24))
    assert names(table.read()) == ["a", "b"]


def test_append_rejects_schema_mismatch(table, things):
    table.create(SCHEMA)
    with pytest.raises(ValueError, match="no column name int"):
        table.append(things(a=0).withColumn("name", F.lit(1)))


def test_append_does_not_commit_orphaned_task_files(table, things):
    table.append(things(a=0))
    (partition_dir,) = Path(table.location()).glob("day=*")
    shutil.copytree(
        partition_dir,
        Path(table.location()) / "_temporary/0/task_1_0001_m_000000/day=2025-03-20",
    )
    table.append(things(b=0))
    assert names(table.read()) == ["a", "b"]


def test_version_returns_latest_after_many_commits(table):
    for version in range(1, 12, 2):
        table.create(SCHEMA)
        assert table.version() == version
        table.drop()
        assert table.version() == version + 1


def test_unused_folders_excludes_those_referenced_by_retained_versions(table, things):
    table.overwrite(things(a=0))
    first_location = table.location()
    table.overwrite(things(a=0, b=24))
    table.replace({TODAY}, things(c=0))
    assert table.unused_folders(keep_versions=3) == []
    assert table.unused_folders(keep_versions=1) == [
        first_location,
        f"{table.location()}/day={TODAY}",
    ]


def test_second_concurrent_writer_fails_to_commit(table, things):
    def simulate_concurrent_write(df):
        table.replace({TOMORROW}, things(theirs=24))
        return df

    table.overwrite(things(a=0, b=24))
    with pytest.raises(ConcurrentWriteError):
        merge(table, things(ours=0), simulate_concurrent_write)
    assert names(table.read()) == ["a", "theirs"]


def test_registered_catalog_table_reflects_every_write(
    spark, warehouse, table, things, caplog
):
    def query_names():
        return names(spark.table(f"{warehouse.prefix}stage.things"))

    table.append(things(a=0))
    assert warehouse.register() == [
        f"{warehouse.prefix}stage.things"
    ] and query_names() == ["a"]
    assert "end with this session" in caplog.text
    table.append(things(b=0, c=24))
    assert query_names() == ["a", "b", "c"]
    table.replace({TODAY}, things(d=0))
    assert query_names() == ["c", "d"]
    table.replace({TOMORROW}, things())
    assert query_names() == ["d"]
    warehouse.table("stage", "things", DAILY_LAYOUT).overwrite(things(e=48))
    assert query_names() == ["e"]
    table.drop()
    assert not spark.catalog.tableExists(f"{warehouse.prefix}stage.things")
    table.create(SCHEMA)
    assert query_names() == []


def test_write_does_not_reclaim_reassigned_catalog_name(
    spark, warehouse, table, things
):
    name = unique_name("shared")
    other_table = warehouse.table("stage", "others", DAILY_LAYOUT)
    for target_table, df in ((table, things(a=0)), (other_table, things(b=0))):
        target_table.overwrite(df)
        target_table.register(name)
    table.overwrite(things(c=0))
    assert names(spark.table(name)) == ["b"]


def test_register_does_not_drop_managed_table_with_same_name(spark, table, things):
    name = unique_name("managed")
    things(theirs=0).write.saveAsTable(name)
    table.overwrite(things(ours=0))
    with pytest.raises(ValueError, match="not an external table"):
        table.register(name)
    assert names(spark.table(name)) == ["theirs"]


@pytest.mark.parametrize(
    ("layer", "name"), [("gold", "things"), ("raw", "../things"), ("raw", "a b")]
)
def test_rejects_unknown_layers_and_unsafe_table_names(warehouse, layer, name):
    with pytest.raises(ValueError):
        warehouse.table(layer, name)
