"""Tests for warehouse table storage and the scratch space shared by jobs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.made_up_feeds import frame
from tillbook.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tillbook.sources.warehouse import MissingTable, PartitionSpec, Warehouse

TABLE = "trial.numbers"
TENS_PARTITIONING = PartitionSpec("tens", "int(id DIV 10)")


def numbers(spark, *values):
    return frame(spark, "id bigint", [(value,) for value in values])


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
@pytest.mark.parametrize("by", [None, TENS_PARTITIONING], ids=["whole", "partitioned"])
def test_files_match_catalog_after_replace_append_and_compact(
    spark, tmp_path, prefix, by, file_format
):
    warehouse = Warehouse(spark, str(tmp_path), prefix, file_format)
    warehouse.replace(TABLE, numbers(spark, 1, 99), by)
    warehouse.replace(TABLE, numbers(spark, 2, 11), by)
    warehouse.append(TABLE, numbers(spark, 3), by)
    assert ids(warehouse.read(TABLE)) == ids(spark.table(prefix + TABLE)) == [2, 3, 11]
    warehouse.compact(TABLE)
    assert ids(warehouse.read(TABLE)) == ids(spark.table(prefix + TABLE)) == [2, 3, 11]
    active_files = warehouse.read(TABLE).inputFiles()
    superseded = [
        folder.partition("=")[2] for folder in warehouse.superseded_folders(TABLE)
    ]
    # In a partitioned table, one partition from the second write is retained and one is superseded.
    assert ["/" in folder for folder in superseded] == [False, bool(by), False]
    assert not any(folder in path for folder in superseded for path in active_files)


def test_failed_write_leaves_the_table_readable(spark, warehouse, prefix):
    warehouse.replace(TABLE, numbers(spark, 1), label="first")
    failing_df = spark.range(8, numPartitions=4).filter("assert_true(id < 7) IS NULL")
    with pytest.raises(PySparkException):
        warehouse.replace(TABLE, failing_df, label="second")
    assert ids(warehouse.read(TABLE)) == ids(spark.table(prefix + TABLE)) == [1]
    assert warehouse.label(TABLE) == "first"


def test_table_can_be_replaced_from_itself(spark, warehouse):
    warehouse.replace(TABLE, numbers(spark, 1, 2))
    warehouse.replace(TABLE, warehouse.read(TABLE).selectExpr("id * 10 AS id"))
    assert ids(warehouse.read(TABLE)) == [10, 20]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse, prefix):
    warehouse.replace(TABLE, numbers(spark, 1, 11, 21), TENS_PARTITIONING)
    original_files = warehouse.read(TABLE, [0]).inputFiles()
    warehouse.replace_partitions(
        TABLE, numbers(spark, 2, 12), TENS_PARTITIONING, [1, 2]
    )
    assert ids(warehouse.read(TABLE)) == ids(spark.table(prefix + TABLE)) == [1, 12]
    assert warehouse.read(TABLE, [0]).inputFiles() == original_files


def test_append_supports_schema_evolution(spark, warehouse):
    warehouse.append(TABLE, numbers(spark, 1))
    warehouse.append(TABLE, numbers(spark, 2).selectExpr("'x' AS note", "id"))
    assert dict(warehouse.read(TABLE).collect()) == {1: None, 2: "x"}


def test_warehouse_with_same_root_reads_latest_write(spark, warehouse):
    reader = Warehouse(spark, str(warehouse.root), schema_prefix="attached_")
    with pytest.raises(MissingTable):
        reader.read(TABLE)
    for value in (1, 2):
        warehouse.replace(TABLE, numbers(spark, value))
        assert ids(reader.read(TABLE)) == [value]
    reader.attach()
    assert ids(spark.table(f"attached_{TABLE}")) == [2]


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    spark.sql("CREATE SCHEMA taken_trial")
    numbers(spark, 7).write.saveAsTable(f"taken_{TABLE}")
    with pytest.raises(ValueError, match="schema prefix"):
        Warehouse(spark, str(tmp_path), schema_prefix="taken_").replace(
            TABLE, numbers(spark, 1)
        )
    assert ids(spark.table(f"taken_{TABLE}")) == [7]


def test_unrelated_external_table_is_not_overwritten(
    spark, warehouse, prefix, tmp_path
):
    spark.sql(f"CREATE SCHEMA {prefix}trial")
    numbers(spark, 7).write.saveAsTable(prefix + TABLE, path=str(tmp_path / "foreign"))
    for writer in (
        warehouse,
        Warehouse(spark, new_scratch_path(spark, "trial"), prefix),
    ):
        writer.replace(TABLE, numbers(spark, 1))
        assert (ids(writer.read(TABLE)), ids(spark.table(prefix + TABLE))) == ([1], [7])


def test_other_warehouses_replace_only_scratch_catalog_entries(
    spark, warehouse, prefix, tmp_path
):
    scratch_warehouse = Warehouse(spark, new_scratch_path(spark, "trial"), prefix)
    other_warehouse = Warehouse(spark, str(tmp_path / "other"), prefix)
    observed_ids = []
    for value, writer in enumerate(
        [scratch_warehouse, warehouse, scratch_warehouse, other_warehouse]
    ):
        writer.replace(TABLE, numbers(spark, value))
        observed_ids += ids(spark.table(prefix + TABLE))
    assert observed_ids == [0, 1, 1, 1]


@pytest.mark.parametrize("by", [None, TENS_PARTITIONING], ids=["whole", "partitioned"])
def test_replace_is_atomic_for_concurrent_readers(spark, warehouse, prefix, by):
    def replace_repeatedly():
        for value in range(6):
            warehouse.replace(TABLE, numbers(spark, value), by)

    warehouse.replace(TABLE, numbers(spark, 9), by)
    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(replace_repeatedly)
        while not write_future.done():
            assert len(ids(spark.table(prefix + TABLE))) == 1
    write_future.result()
    assert ids(spark.table(prefix + TABLE)) == [5]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_to_file(df):
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    outer_file = materialize_to_file(numbers(spark, 1))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(numbers(spark, 2))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get(CHECKPOINT_DIR_KEY)
        )
    assert outer_file.exists() and not scoped_file.exists()
