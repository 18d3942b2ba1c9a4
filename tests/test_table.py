import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rosterlake.sources.keyed_table import KeyedTable
from rosterlake.sources.table import Batch, ConcurrentWriteError
from tests.support import run_with_injected_crashes, frame, collect_sorted_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers", "n int")


@pytest.fixture
def by_parity(warehouse):
    return warehouse.table("numbers", "n int", F.col("n") % 2)


@pytest.fixture
def numbers(spark):
    return lambda *values: frame(spark, "n int", [(n,) for n in values])


def content(df):
    return [n for (n,) in collect_sorted_rows(df)]


def test_missing_table_reads_empty_but_unmanaged_files_raise(table, numbers):
    assert not table.exists()
    assert content(table.read()) == []
    numbers(1).write.parquet(table.path)
    with pytest.raises(OSError, match="not a table"):
        table.read()


def test_replace_accepts_dataframe_derived_from_same_table(table, numbers):
    table.replace(numbers(1, 2))
    snapshot_df = table.read()
    table.replace(snapshot_df.union(numbers(3)))
    assert content(table.read()) == [1, 2, 3]
    assert content(snapshot_df) == [1, 2]


def test_empty_replace_truncates_table_unless_keep_if_empty(table, numbers):
    table.replace(numbers(1))
    table.replace(numbers(), keep_if_empty=True)
    assert content(table.read()) == [1]
    table.replace(numbers())
    assert content(table.read()) == []


def test_failed_write_leaves_table_unchanged_and_backup_restorable(
    spark, table, numbers
):
    table.replace(numbers(1))
    table.replace(numbers(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('made up')) AS n")
        )
    assert content(table.read()) == [2]
    table.append(numbers(), Batch("writer", 1))
    table.restore()
    assert content(table.read()) == [1]


def test_batch_append_is_idempotent_across_crashes_and_replays(table, numbers):
    run_with_injected_crashes(lambda: table.append(numbers(1), Batch("one writer", 0)))
    table.append(numbers(2), Batch("another writer", 0))
    table.append(numbers(1), Batch("one writer", 0))
    assert content(table.read()) == [1, 2]


def test_concurrent_appends_all_commit(table, numbers):
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(table.append, [numbers(n) for n in range(12)]))
    assert content(table.read()) == list(range(12))


def test_update_preserves_concurrently_appended_rows(table, numbers):
    def double_with_concurrent_append(current_df):
        table.append(numbers(5))
        return current_df.selectExpr("2 * n AS n")

    table.replace(numbers(1))
    table.update(double_with_concurrent_append)
    assert content(table.read()) == [2, 5]


def test_update_raises_on_concurrent_replace(table, numbers):
    def simulate_concurrent_replace(current_df):
        table.replace(numbers(2))
        return current_df

    table.replace(numbers(1))
    with pytest.raises(ConcurrentWriteError):
        table.update(simulate_concurrent_replace)
    assert content(table.read()) == [2]


def test_clear_through_preserves_rows_from_later_versions(table, numbers):
    table.append(numbers(1))
    version = table.version().number
    table.append(numbers(2))
    table.clear_through(version)
    table.clear_through(version)
    assert content(table.read()) == [2]


def test_partitions_are_read_and_replaced_independently(by_parity, numbers):
    by_parity.replace(numbers(1, 2, 3))
    even_partitions = by_parity.partitions_of(numbers(0))
    odd_partitions = by_parity.partitions_of(numbers(5))
    even_files = by_parity.read(even_partitions).inputFiles()
    by_parity.replace(numbers(5), partitions=odd_partitions)
    assert content(by_parity.read()) == [2, 5]
    assert by_parity.read(even_partitions).inputFiles() == even_files


def test_adopted_data_is_read_in_place_and_never_modified(table, numbers, tmp_path):
    source_dir = tmp_path / "source"
    numbers(1).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    table.adopt(str(source_dir))
    table.replace(table.read().union(numbers(2)))
    assert content(table.read()) == [1, 2]
    assert sorted(source_dir.iterdir()) == original_files
    assert table.expired_folders(keep_versions=1) == []
    with pytest.raises(FileExistsError):
        table.adopt(str(source_dir))


def test_adopted_data_is_partitioned_before_partition_overwrite(
    by_parity, numbers, tmp_path
):
    numbers(1, 2).write.parquet(str(tmp_path / "source"))
    by_parity.adopt(str(tmp_path / "source"))
    by_parity.replace(numbers(3), partitions=by_parity.partitions_of(numbers(3)))
    assert content(by_parity.read()) == [2, 3]


def test_compaction_preserves_rows_and_lets_old_folders_expire(by_parity, numbers):
    for n in (2, 1, 3, 5):
        by_parity.append(numbers(n))
    by_parity.compact()
    assert by_parity.expired_folders(keep_versions=2) == []
    for folder in by_parity.expired_folders(keep_versions=1):
        shutil.rmtree(folder)
    assert len(list(Path(by_parity.path, "data").iterdir())) == 2
    with pytest.raises(FileNotFoundError):
        by_parity.restore()
    assert content(by_parity.read()) == [1, 2, 3, 5]


def test_upsert_keeps_latest_row_per_key_and_bounds_folder_count(spark, tmp_path):
    schema = "key int, value int"
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), schema, ["key"])
    expected = {}
    for batch_id in range(50):
        updates = {batch_id % 17: batch_id, batch_id % 5: -batch_id}
        updates_df = frame(spark, schema, updates.items()).withColumn(
            "not_stored", F.lit(0)
        )
        keyed_table.upsert(updates_df, Batch("stream", batch_id))
        expected |= updates
        assert len(keyed_table.changes.version().parts) < 15
        if batch_id in (1, 10, 11, 49):
            assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())
