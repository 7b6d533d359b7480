"""Tests for bronze loads: merge semantics, catalog tables and JDBC extraction."""

import uuid
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from platewise.plans.ingest import MENU_LOAD, REVIEW_LOAD
from platewise.schemas import MENUS_SCHEMA, REVIEW_TIE_BREAK, REVIEWS_SCHEMA
from platewise.sources.catalog import read_table, stream_table
from platewise.sources.jdbc import Database, extract_table
from tests.support import assert_same_rows, menu, review

STORED_ROWS = [review(1), review(9, time=None)]
EDITED = review(1, reaction="dislike")
NEWER = review(1, "2023-06-01")
NEW = review(2)
SOURCE_ROWS = [EDITED, NEWER, NEW, NEW, review(9, time=None)]

# Dummy credentials used only in tests.
USER, PASSWORD = "loader", "not-a-real-password"


def run(spark, load, rows, target):
    spark.createDataFrame(rows, load.schema).createOrReplaceTempView("sent")
    load.run(spark, "sent", target)
    return read_table(spark, target, load.schema)


def create_source_database(rows) -> Database:
    """Create an embedded, in-memory database with ``rows`` in a table named ``source``."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    properties = {"user": USER, "password": PASSWORD}
    rows = rows.toDF(*map(str.upper, rows.columns))
    rows.write.jdbc(f"{url};create=true", "source", properties=properties)
    return Database(url, USER, PASSWORD)


@pytest.fixture(params=["path", "catalog"])
def target(request, tmp_path) -> str:
    return (
        str(tmp_path / "bronze")
        if request.param == "path"
        else f"bronze_{uuid.uuid4().hex}"
    )


def test_merge_is_insert_only_and_null_keys_never_match(spark, target, either_size):
    assert_same_rows(run(spark, REVIEW_LOAD, STORED_ROWS, target), STORED_ROWS)
    merged_rows = [*STORED_ROWS, NEWER, NEW, NEW, review(9, time=None)]
    assert_same_rows(run(spark, REVIEW_LOAD, SOURCE_ROWS, target), merged_rows)
    assert_same_rows(
        run(spark, REVIEW_LOAD, SOURCE_ROWS, target),
        [*merged_rows, review(9, time=None)],
    )


def test_null_safe_merge_with_deduplication_is_idempotent(spark, target):
    load = replace(REVIEW_LOAD, nulls_match=True, deduplicate_by=REVIEW_TIE_BREAK)
    run(spark, load, STORED_ROWS, target)
    for _ in range(2):
        assert_same_rows(
            run(spark, load, SOURCE_ROWS, target), [*STORED_ROWS, NEWER, NEW]
        )


def test_loads_into_existing_table_with_source_column_names_and_types(spark):
    table = f"bronze_{uuid.uuid4().hex}"
    columns = "id INT, date DATE, menu_raw STRING, restaurant_name STRING, timestamp TIMESTAMP"
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet")
    # This timestamp doesn't exist in the session time zone (DST gap).
    rows = [menu(time="2023-03-12 02:30:00.000001")]
    for _ in range(2):
        assert_same_rows(run(spark, MENU_LOAD, rows, table), rows)


def test_parquet_source_column_names_are_mapped_to_schema(spark, tmp_path):
    menus_df = spark.createDataFrame([menu()], MENUS_SCHEMA)
    menus_df = menus_df.withColumnsRenamed(
        {"menu_date": "date", "menu_timestamp": "timestamp"}
    )
    source = str(tmp_path / "adopted.parquet")
    menus_df.write.parquet(source)

    for target in (str(tmp_path / "bronze"), str(tmp_path / "adopted")):
        for _ in range(2):
            MENU_LOAD.run(spark, source, target)
            assert_same_rows(read_table(spark, target, MENUS_SCHEMA), [menu()])

    sink = (
        stream_table(spark, source, MENUS_SCHEMA)
        .writeStream.format("memory")
        .queryName("mapped")
    )
    sink.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(spark.table("mapped"), [menu()])


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_parquet_with_missing_column_raises(spark, tmp_path, read):
    spark.createDataFrame([menu()], MENUS_SCHEMA).drop("menu_date").write.parquet(
        f"{tmp_path}/menus"
    )
    with pytest.raises(AnalysisException, match="date"):
        read(spark, f"{tmp_path}/menus", MENUS_SCHEMA)


@pytest.mark.parametrize(
    "slicing",
    [
        {"slices": 1},
        {"slices": 5},
        {"slices": 3, "bounds": (10, 20)},
        {"slice_by": "message_id"},
    ],
)
def test_jdbc_extract_returns_all_rows_for_any_partitioning(spark, slicing):
    rows = [review(n, f"2023-03-12 02:30:00.{n:06}", message=n) for n in range(30)]
    rows += [
        review(None),
        review(None),
        review(-(2**62), None, None),
        review(2**62, reaction=""),
    ]
    rows += [review(3, reaction=" 👍 ", restaurant="Ätö  ")]
    database = create_source_database(spark.createDataFrame(rows, REVIEWS_SCHEMA))

    extracted_df = extract_table(
        spark, database, "source", REVIEWS_SCHEMA, view="extracted", **slicing
    )

    assert extracted_df.rdd.getNumPartitions() == slicing.get("slices", 8)
    assert_same_rows(spark.table("extracted"), rows)
    assert (
        PASSWORD not in repr(database) + extracted_df._jdf.queryExecution().toString()
    )


def test_partitioning_by_timestamp_avoids_id_skew(spark):
    rows = [review(1, f"2023-05-{day:02} 11:00:00.5") for day in range(1, 30)]
    database = create_source_database(spark.createDataFrame(rows, REVIEWS_SCHEMA))
    extracted_df = extract_table(
        spark, database, "source", REVIEWS_SCHEMA, slice_by="created_at", slices=4
    )
    assert_same_rows(extracted_df, rows)
    assert extracted_df.rdd.glom().map(len).collect() == [7, 7, 7, 8]


@pytest.mark.parametrize(
    "rows", [[], [menu(id=None)], [menu(id=1), menu(id=2, text=None)]]
)
def test_jdbc_menu_load_maps_source_column_names(spark, tmp_path, rows):
    source_df = spark.createDataFrame(rows, MENUS_SCHEMA).withColumnsRenamed(
        {"menu_date": "date", "menu_timestamp": "timestamp"}
    )
    database = create_source_database(source_df)
    target = str(tmp_path / "bronze")
    MENU_LOAD.run_from_database(spark, database, "source", target)
    assert_same_rows(read_table(spark, target, MENUS_SCHEMA), rows)


def test_postgres_url_excludes_credentials():
    database = Database.postgres("db.example", 5432, "lunch", USER, PASSWORD)
    assert database.url == "jdbc:postgresql://db.example:5432/lunch"
