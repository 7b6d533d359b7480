"""Tests for stored review tables across runs: publishing, no-op runs, repair, sync and erasure."""

import uuid
from pathlib import Path
from shutil import copytree, rmtree

import pytest

from platewise.cli import main
from platewise.operators.skew import HotKeys
from platewise.plans.word_report import publish_menu_report
from platewise.schemas import REVIEWS_SCHEMA
from platewise.settings import REWRITE_BYTES
from platewise.sources.scratch import ScratchSpace
from platewise.sources.tables import StoredTable
from platewise.streaming.maintenance import (
    erase_inactive_users,
    repair_quarantined_reviews,
    sync_reviews_with_source,
)
from platewise.streaming.review_tables import (
    publish_review_tables,
    refresh_review_tables,
    reviews_silver,
    reviews_source_to_gold,
    get_or_create_silver_table,
)
from tests.support import (
    add_rows,
    assert_matches_sql_definition,
    assert_same_rows,
    configured,
    menu,
    get_executed_plan,
    review,
    count_shuffled_rows,
    write_tables,
)

COLUMNS = (
    "id",
    "user_id",
    "message_id",
    "reaction_type",
    "created_at",
    "restaurant_name",
)


@pytest.fixture
def schema() -> str:
    return f"lunch_{uuid.uuid4().hex}"


def stored(spark, tables_dir, table_name):
    return StoredTable(spark, f"{tables_dir}/{table_name}").read().select(*COLUMNS)


def assert_current_reviews(spark, tables_dir, expected):
    assert_same_rows(
        get_or_create_silver_table(spark, f"{tables_dir}/reviews_silver").read(),
        expected,
    )
    assert_same_rows(stored(spark, tables_dir, "reviews_gold"), expected)


def test_all_eight_tables_are_queryable_after_each_refresh(spark, tmp_path, schema):
    original = review(1)
    updated = review(1, "2024-02-01", "dislike")
    data_dir = write_tables(
        tmp_path, user_reviews_bronze=[original], user_reactions=[review(2)]
    )
    with configured(spark, {REWRITE_BYTES.key: 0}):
        publish_review_tables(spark, data_dir, f"{schema}.log", schema)
        add_rows(data_dir, "user_reactions", [updated])
        totals_df = publish_review_tables(spark, data_dir, f"{schema}.log", schema)

    other_session = spark.newSession()
    assert_same_rows(
        other_session.table(f"{schema}.log"), [original, review(2), updated]
    )
    assert_same_rows(
        other_session.table(f"{schema}.reviews_silver"), [review(2), updated]
    )
    assert (
        totals_df.filter(
            "year = 2024 AND row_count = 1 AND negative_reviews = 1"
        ).count()
        == 8
    )


def test_published_word_report_is_queryable(spark, tmp_path, schema):
    menus = [
        menu("kala kala keitto"),
        menu("123", 2, restaurant="eino"),
        menu("SULJETTU", 3),
    ]
    data_dir = write_tables(tmp_path, menus=menus)
    report_df = publish_menu_report(spark, data_dir, f"{schema}.log", schema)
    assert_same_rows(
        report_df, [("aino", 1, 3, 2, ["kala", "keitto"]), ("eino", 1, 0, 0, [])]
    )
    assert_same_rows(spark.table(f"{schema}.log"), menus)
    top_words_df = spark.sql(
        f"SELECT word_rank, word, frequency FROM {schema}.menu_top_words"
    )
    assert_same_rows(top_words_df, [(1, "kala", 2), (2, "keitto", 1)])


def test_run_without_new_data_skips_silver_and_gold_writes(spark, tmp_path):
    rows = [review(1), review(None)]
    data_dir = write_tables(tmp_path, user_reviews_bronze=rows, user_reactions=rows)

    def run_and_list_write_dirs():
        assert reviews_source_to_gold(spark, data_dir, data_dir).count() == 1
        tables = ("reviews_silver", "reviews_gold", "stats_*")
        return {path for name in tables for path in tmp_path.glob(f"{name}/rows-*")}

    write_dirs = run_and_list_write_dirs()
    assert len(write_dirs) == 7 and run_and_list_write_dirs() == write_dirs

    main(
        [
            "sql",
            data_dir,
            "SELECT * FROM reviews_silver",
            "--save",
            f"{data_dir}/result",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{data_dir}/result"), [review(1)])


def test_stream_resumes_after_superseded_directories_are_removed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    for review_id in (1, 2):
        add_rows(data_dir, "user_reviews_bronze", [review(review_id)])
        reviews_silver(spark, data_dir, out_dir)
    (expired_dir,) = StoredTable(spark, f"{out_dir}/reviews_silver").superseded()
    vacuumed_dir = copytree(
        out_dir, tmp_path / "tidied", ignore=lambda *_: [Path(expired_dir).name]
    )
    add_rows(data_dir, "user_reviews_bronze", [review(3)])
    assert_same_rows(
        reviews_silver(spark, data_dir, str(vacuumed_dir)), map(review, (1, 2, 3))
    )


def test_quarantined_reviews_are_repaired_exactly_once(spark, tmp_path):
    valid = [review(1, restaurant="eino"), review(2), review(3, message=2)]
    malformed_reaction = review(2, "2023-06-01", " Dislike ")
    null_restaurant = review(4, restaurant=None)
    unrepairable = [review(5, reaction="Love"), review(6, restaurant=None, message=9)]
    data_dir = write_tables(
        tmp_path,
        user_reviews_bronze=[
            *valid,
            malformed_reaction,
            null_restaurant,
            *unrepairable,
        ],
    )
    updated = review(2, "2023-06-01", "dislike")

    changes_df = repair_quarantined_reviews(spark, data_dir, data_dir)
    assert_same_rows(
        changes_df, [(*updated, "update", "like"), (*review(4), "insert", None)]
    )
    assert repair_quarantined_reviews(spark, data_dir, data_dir).isEmpty()

    assert_same_rows(
        stored(spark, data_dir, "reviews_bronze_clean"), [*valid, updated, review(4)]
    )
    assert_same_rows(stored(spark, data_dir, "reviews_quarantine"), unrepairable)
    assert_current_reviews(spark, data_dir, [valid[0], updated, valid[2], review(4)])


def test_repair_preserves_duplicates_and_null_keys(spark, tmp_path, either_size):
    valid = [review(1, restaurant="eino")] * 3 + [review(2), review(3)]
    repairable = [review(4, reaction=" LIKE", restaurant=None)] * 60 + [
        review(2, reaction="Like")
    ]
    unrepairable = [
        review(None, restaurant=None),
        review(5, restaurant=None, message=None),
    ] * 2
    unrepairable += [
        review(6, reaction=None),
        review(7, reaction=""),
        (None,) * len(COLUMNS),
    ]
    data_dir = write_tables(
        tmp_path, user_reviews_bronze=valid + repairable + unrepairable
    )

    changes_df = repair_quarantined_reviews(spark, data_dir, data_dir)
    assert_same_rows(changes_df, [(*review(4), "insert", None)])
    repaired = [review(4)] * 60 + [review(2)]
    assert_same_rows(stored(spark, data_dir, "reviews_bronze_clean"), valid + repaired)
    assert_same_rows(stored(spark, data_dir, "reviews_quarantine"), unrepairable)
    repairs_df = StoredTable(spark, f"{data_dir}/review_repairs").read()
    assert_same_rows(repairs_df.select("original.*"), repairable)


def test_repair_does_not_shuffle_unrelated_reviews(spark, tmp_path, monkeypatch):
    valid = [review(n, message=n) for n in range(20_000)]
    unrepairable = [review(n, reaction="love", message=n) for n in range(10_000)]
    bronze_rows = [*valid, *unrepairable, review(-1, restaurant=None)]
    data_dir = write_tables(tmp_path, user_reviews_bronze=bronze_rows)
    shuffled_row_counts = []
    materialize = ScratchSpace.materialize

    def count_and_materialize(scratch, df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(scratch, df)

    monkeypatch.setattr(ScratchSpace, "materialize", count_and_materialize)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 5000}):
        changes_df = repair_quarantined_reviews(spark, data_dir, data_dir)
        assert count_shuffled_rows(changes_df) < 10
        assert sum(shuffled_row_counts) < len(unrepairable) + 10
        assert "FileScan" not in get_executed_plan(
            repair_quarantined_reviews(spark, data_dir, data_dir)
        )
    assert_same_rows(changes_df, [(*review(-1), "insert", None)])


def test_source_sync_overrides_silver_and_persists_after_refresh(spark, tmp_path):
    backdated = review(1, "2023-01-01", "neutral")
    invalid = review(3, reaction="removed")
    bronze_rows = map(review, (1, 2, 3, 4))
    source_rows = [backdated, invalid, review(4), review(5)]
    data_dir = write_tables(
        tmp_path, user_reviews_bronze=bronze_rows, user_reactions=source_rows
    )
    expected = [(*backdated, "update"), (*review(2), "delete"), (*review(5), "insert")]

    assert_same_rows(sync_reviews_with_source(spark, data_dir, data_dir), expected)
    refresh_review_tables(spark, data_dir, data_dir)
    assert sync_reviews_with_source(spark, data_dir, data_dir).isEmpty()

    assert_same_rows(StoredTable(spark, f"{data_dir}/review_sync_log").read(), expected)
    assert_current_reviews(
        spark, data_dir, [backdated, review(3), review(4), review(5)]
    )


def test_only_new_reviews_are_ingested_for_erased_users(spark, tmp_path):
    overwritten = review(1, "2022-01-05", user=1)
    anonymous = review(2, "2022-01-05", user=None)
    erased = [
        review(*row, user=7)
        for row in ((1, "2022-02-01"), (3, "2022-02-02"), (4, None))
    ]
    retained = [overwritten, review(5, "2023-01-01 00:00", user=1)]
    bronze_rows = [overwritten, anonymous, *erased]
    data_dir = write_tables(
        tmp_path, user_reviews_bronze=bronze_rows, user_reactions=retained + erased
    )

    monthly_df = erase_inactive_users(spark, data_dir, data_dir)
    expected = [(2022, 1, 0, 1), (2022, 2, 2, 0), (2023, 1, 0, 1)]
    assert_same_rows(
        monthly_df.select("year", "month", "reviews_before", "total_reviews"), expected
    )

    retained.append(review(6, "2024-03-01", user=7))
    add_rows(data_dir, "user_reactions", retained[-1:])
    reviews_source_to_gold(spark, data_dir, data_dir)
    assert_same_rows(
        stored(spark, data_dir, "user_reviews_bronze"), [*retained, anonymous]
    )
    for out_dir in (data_dir, f"{data_dir}/started_later"):
        refresh_review_tables(spark, data_dir, out_dir)
        assert_same_rows(stored(spark, out_dir, "reviews_bronze_clean"), retained)
        assert_current_reviews(spark, out_dir, retained)


def test_erasure_rebuilds_silver_in_single_scan(
    spark, tmp_path, monkeypatch, either_size
):
    overwritten = review(1, "2022-01-05")
    hot_key_rows = [review(n) for n in range(10, 70)]
    erased = [
        review(*row, user=7)
        for row in ((1, "2022-02-01"), (None, "2022-02-02"), (4, None))
    ]
    bronze_rows = [overwritten, review(2, user=None), *hot_key_rows, *erased] * 2
    data_dir = write_tables(
        tmp_path / "data", user_reviews_bronze=bronze_rows, user_reactions=bronze_rows
    )
    out_dir = str(tmp_path / "out")
    silver_plans = []
    user_skew_checks = set()
    original_replace = StoredTable.replace
    original_exist = HotKeys.exist

    def record_plan(table, df, batch=None):
        if str(table.path).endswith("reviews_silver") and not table.commit_of(batch):
            silver_plans.append(get_executed_plan(df))
        return original_replace(table, df, batch)

    def record_skew_check(hot_keys):
        if hot_keys.keys == ["user_id"]:
            user_skew_checks.add(hot_keys)
        return original_exist(hot_keys)

    monkeypatch.setattr(StoredTable, "replace", record_plan)
    monkeypatch.setattr(HotKeys, "exist", record_skew_check)
    assert_matches_sql_definition(
        erase_inactive_users(spark, data_dir, out_dir), "erase_inactive_users", data_dir
    )
    assert_current_reviews(spark, out_dir, [overwritten, *hot_key_rows])

    (plan,) = silver_plans
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    # One skew check for the stored tables and one for the source, unless the users are broadcast.
    assert len(user_skew_checks) <= 2 and all(map(original_exist, user_skew_checks))


def test_erasure_preserves_synced_changes_after_sync_version_expires(spark, tmp_path):
    overwritten = review(1, "2022-01-05")
    erased = review(1, "2022-02-01", user=7)
    backdated = review(2, "2023-01-01", "neutral")
    appended = review(4)
    bronze_rows = [overwritten, erased, backdated, review(2), review(3)]
    source_rows = [erased, backdated]
    data_dir = write_tables(
        tmp_path / "data", user_reviews_bronze=bronze_rows, user_reactions=source_rows
    )
    out_dir = str(tmp_path / "out")
    sync_reviews_with_source(spark, data_dir, out_dir)
    add_rows(data_dir, "user_reviews_bronze", [appended])
    refresh_review_tables(spark, data_dir, out_dir)
    for expired_dir in StoredTable(spark, f"{out_dir}/reviews_silver").superseded():
        rmtree(expired_dir)

    erase_inactive_users(spark, data_dir, out_dir)
    assert_current_reviews(spark, out_dir, [overwritten, backdated, appended])


def test_erasure_preserves_rows_upserted_directly_into_silver(spark, tmp_path):
    data_dir = write_tables(tmp_path, user_reviews_bronze=[review(1)])
    upserted = [review(2), review(3, "2022-02-01", user=7)]
    add_rows(data_dir, "user_reactions", upserted[1:])
    get_or_create_silver_table(spark, f"{data_dir}/reviews_silver").upsert(
        spark.createDataFrame(upserted, REVIEWS_SCHEMA)
    )

    erase_inactive_users(spark, data_dir, data_dir)
    assert_current_reviews(spark, data_dir, [review(1), review(2)])


def test_erasure_detects_pending_deletes_without_scanning_bronze(
    spark, tmp_path, monkeypatch
):
    rows = [review(1), review(2, user=None), *[review(None, None, user=7)] * 2]
    data_dir = write_tables(tmp_path, user_reviews_bronze=rows, user_reactions=rows)
    dataframe_cls = type(spark.range(0))
    scanned_files = []
    is_empty = dataframe_cls.isEmpty

    def record_input_files(df):
        scanned_files.extend(df.inputFiles())
        return is_empty(df)

    monkeypatch.setattr(dataframe_cls, "isEmpty", record_input_files)
    for _ in range(2):
        erase_inactive_users(spark, data_dir, data_dir)
        bronze = StoredTable(spark, f"{data_dir}/user_reviews_bronze")
        assert_same_rows(bronze.read(), rows[:2])
        assert bronze.last_replacement().number == 1
    assert not any("user_reviews_bronze" in file for file in scanned_files)
