"""Check that stored tables commit atomically and never delete data they did not write."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from platewise.schemas import REVIEWS_SCHEMA
from platewise.sources import scratch
from platewise.sources.inputs import get_or_create_log, read_input
from platewise.sources.parquet import conform_to_schema
from platewise.sources.tables import Batch, StoredTable, overwrite_table
from tests.support import assert_same_rows, review, collect_rows, write_tables


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable.create(spark, str(tmp_path / "numbers"), "id long")


def ids(df) -> list[int]:
    return sorted(row[0] for row in collect_rows(df))


def list_files(directory) -> set[Path]:
    return {path for path in Path(str(directory)).rglob("*") if path.is_file()}


def test_new_table_is_empty_and_create_is_idempotent(spark, table):
    assert table.read().dtypes == [("id", "bigint")] and ids(table.read()) == []
    table.append(spark.range(2))
    assert ids(StoredTable.create(spark, str(table.path), "id long").read()) == [0, 1]


def test_failed_write_is_rolled_back(spark, table):
    table.append(spark.range(1))
    original_files = list_files(table.path)
    fail_on_last_row = when(col("id") == 99, raise_error("disk on fire")).otherwise(
        col("id")
    )

    for write in (table.append, table.replace):
        with pytest.raises(SparkRuntimeException):
            write(
                spark.range(100, numPartitions=1).select(fail_on_last_row.alias("id"))
            )

    assert ids(table.read()) == [0]
    assert list_files(table.path) == original_files


def test_orphaned_staging_files_are_ignored(spark, table):
    spark.range(5).write.parquet(f"{table.path}/_staging/killed/rows")
    table.append(spark.range(1))
    assert ids(table.read()) == [0]


def test_replacing_table_from_itself_preserves_read_snapshot(spark, table):
    first_commit = table.append(spark.range(2))
    second_commit = table.append(spark.range(2, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") * 10))
    assert ids(table.read()) == [0, 10, 20]
    assert ids(snapshot_df) == [0, 1, 2]
    assert table.superseded() == [first_commit.location, second_commit.location]


def test_overwrite_replaces_existing_rows(spark, table):
    overwrite_table(spark.range(3), str(table.path))
    assert (
        ids(overwrite_table(spark.range(7, 8), str(table.path)))
        == ids(table.read())
        == [7]
    )


def test_append_is_idempotent_per_batch(spark, table):
    for batch in (Batch("a", 0), Batch("a", 0), Batch("b", 0)):
        table.append(spark.range(1), batch)
    assert ids(table.read()) == [0, 0]


def test_replaced_table_cannot_be_streamed(spark, table):
    for _ in range(2):
        table.replace(spark.range(1))
    with pytest.raises(ValueError, match="not append-only"):
        table.stream()


def test_create_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="another schema"):
        StoredTable.create(spark, str(table.path), "id string")


def test_create_rejects_directory_with_unmanaged_data(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="holds other data"):
        StoredTable.create(spark, str(tmp_path / "plain"), "id long")


def test_log_bootstraps_from_existing_files_without_modifying_them(spark, tmp_path):
    data_dir = write_tables(tmp_path, user_reviews_bronze=[review(1)])
    original_files = list_files(tmp_path / "user_reviews_bronze.parquet")

    log = get_or_create_log(
        spark, data_dir, data_dir, "user_reviews_bronze", REVIEWS_SCHEMA
    )
    log.append(spark.createDataFrame([review(2)], REVIEWS_SCHEMA))

    assert_same_rows(
        read_input(spark, data_dir, "user_reviews_bronze"), [review(1), review(2)]
    )
    append_commit = log.commits()[-1]
    log.replace(log.read())
    assert log.superseded() == [append_commit.location]
    assert list_files(tmp_path / "user_reviews_bronze.parquet") == original_files


def test_conform_to_schema_maps_columns_by_name_and_converts_timestamps_to_utc(spark):
    source_df = spark.sql(
        "SELECT 'aino' RESTAURANT_NAME, TIMESTAMP '2023-11-05 08:30:00.000001+02:00' created_at,"
        " 'ignored' extra, 'like' reaction_type, 3 message_id, 2 user_id, 1 id"
    )
    conformed_df = conform_to_schema(source_df, REVIEWS_SCHEMA)
    assert conformed_df.schema.simpleString() == REVIEWS_SCHEMA.simpleString()
    assert collect_rows(conformed_df) == [
        review(1, "2023-11-05 06:30:00.000001", user=2, message=3)
    ]
    with pytest.raises(AnalysisException):
        conform_to_schema(source_df.drop("user_id"), REVIEWS_SCHEMA)


def test_scratch_space_uses_shared_dir_and_deletes_only_its_own_files(spark):
    shared_dir = Path(scratch.get_shared_dir(spark).removeprefix("file:"))
    unrelated_df = scratch.materialize(spark.range(1))
    with scratch.ScratchSpace(spark) as scratch_space:
        assert ids(scratch_space.materialize(spark.range(2))) == [0, 1]
        scratch_dir = Path(str(scratch_space).removeprefix("file:"))
        assert scratch_dir.parent == shared_dir
    assert not scratch_dir.exists() and ids(unrelated_df) == [0]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(mock_spark)
