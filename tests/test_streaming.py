"""Check that streams match batch results regardless of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit, sequence, year

from platewise.jobs import JOBS
from platewise.plans.ingest import REVIEW_LOAD
from platewise.plans.views import READ_GOLD
from platewise.schemas import REVIEWS_SCHEMA
from platewise.settings import REWRITE_BYTES
from platewise.sources.catalog import read_table, register_views
from platewise.sources.inputs import read_input
from platewise.sources.tables import Batch, StoredTable
from platewise.streaming.bursts import ReactionBursts, stream_reaction_bursts
from platewise.streaming.live_menus import stream_ingest_menus
from platewise.streaming.live_stats import stream_daily_windows, stream_stats_monthly
from platewise.streaming.review_tables import (
    refresh_review_tables,
    reviews_bronze_clean,
    reviews_silver,
    reviews_silver_with_deletes,
    reviews_source_to_gold,
    get_or_create_silver_table,
)
from tests import awkward
from tests.support import (
    add_rows,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    configured,
    review,
    collect_rows,
    write_tables,
)

LOG = "user_reviews_bronze"
STREAMED_TABLES = (LOG, "menus_bronze", "menus")
GOLD_TABLES = (
    "reviews_gold",
    "stats_daily",
    "stats_restaurant_monthly",
    "stats_restaurant_yearly",
    "stats_total_monthly",
    "stats_total_yearly",
)

parametrize_streaming_jobs = pytest.mark.parametrize(
    "job",
    [
        "reviews_bronze_clean",
        "reviews_silver",
        "reviews_silver_with_deletes",
        "refresh_review_tables",
        "stream_daily_windows",
        "stream_stats_monthly",
        "stream_word_counts",
        "stream_menu_reactions",
        "stream_reaction_bursts",
    ],
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    data_path = tmp_path / "data"
    add_rows(data_path, "word_forms", awkward.WORD_FORMS)
    add_rows(data_path, "stop_words", awkward.STOP_WORDS)
    add_rows(data_path, "user_reactions", [])
    return str(data_path)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def with_crashes(monkeypatch):
    """Inject a crash after each new batch commit and return a runner that retries the job."""
    original_rewrite = StoredTable.rewrite

    def rewrite_then_crash(table, latest_commits, df, batch=None):
        is_first_attempt = batch and not table.commit_of(batch)
        commit = original_rewrite(table, latest_commits, df, batch)
        if is_first_attempt:
            raise InterruptedError("stopped by the test")
        return commit

    def run_with_retries(job, *args):
        for _ in range(10):
            with suppress(StreamingQueryException, InterruptedError):
                return job(*args)
        return job(*args)

    monkeypatch.setattr(StoredTable, "rewrite", rewrite_then_crash)
    return run_with_retries


def append_in_batches(data_dir: str, num_batches: int):
    """Append edge-case rows to the streamed tables out of time order, yielding after each batch."""
    tables = awkward.tables()
    for batch_index in range(num_batches):
        for name in STREAMED_TABLES:
            add_rows(data_dir, name, tables[name][batch_index::num_batches])
        yield


@pytest.mark.parametrize("crashing", [False, True])
def test_rule_metrics_accumulate_across_batches(
    spark, data_dir, out_dir, request, crashing
):
    run_job = (
        request.getfixturevalue("with_crashes")
        if crashing
        else lambda job, *args: job(*args)
    )
    for _ in append_in_batches(data_dir, 2):
        run_job(reviews_bronze_clean, spark, data_dir, out_dir)
    metrics_df = StoredTable(spark, f"{out_dir}/rule_metrics").read()
    assert metrics_df.count() == 6
    totals_df = (
        metrics_df.groupBy("rule_name")
        .sum("passed", "failed")
        .toDF(*metrics_df.columns[1:])
    )
    assert_matches_sql_definition(totals_df, "expectation_metrics", data_dir)


def test_refresh_stores_all_gold_tables(spark, awkward_dir, out_dir):
    for _ in range(2):
        refresh_review_tables(spark, awkward_dir, out_dir)
    for name in ("reviews_bronze_clean", "reviews_silver", *GOLD_TABLES):
        assert_matches_sql_definition(
            StoredTable(spark, f"{out_dir}/{name}").read(), name, awkward_dir
        )


def test_jobs_can_read_from_refreshed_gold_table(spark, awkward_dir, out_dir):
    refresh_review_tables(spark, awkward_dir, out_dir)
    with configured(spark, {READ_GOLD: True}):
        assert_matches_sql_definition(
            JOBS["user_profiles"](spark, out_dir), "user_profiles", awkward_dir
        )


def test_gold_table_is_not_rebuilt_from_itself(spark, data_dir):
    with configured(spark, {READ_GOLD: True}):
        for n in (1, 2):
            add_rows(data_dir, LOG, [review(n)])
            assert JOBS["reviews_gold"](spark, data_dir, data_dir).count() == n


def test_source_to_gold_streams_only_newly_loaded_rows(spark, tmp_path, out_dir):
    original = review(1, "2023-01-31 12:00")
    updated = review(1, "2023-02-01 12:00", restaurant="eino")
    data_dir = write_tables(
        tmp_path, user_reviews_bronze=[original], user_reactions=[original, updated]
    )

    for _ in range(2):
        daily_df = reviews_source_to_gold(spark, data_dir, out_dir)
        assert collect_rows(daily_df.select("restaurant_name", "month")) == [
            ("eino", 2)
        ]
        assert daily_df.first().total_reviews == 1

    clean_table = StoredTable(spark, f"{out_dir}/reviews_bronze_clean")
    batches = [
        collect_rows(clean_table.read([commit])) for commit in clean_table.commits()
    ]
    assert [rows for rows in batches if rows] == [[original], [updated]]


def test_refresh_resumes_after_load_converts_log_to_stored_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_reviews_bronze=[review(1)], user_reactions=[review(2)]
    )
    reviews_bronze_clean(spark, data_dir, data_dir)
    REVIEW_LOAD.run(spark, f"{data_dir}/user_reactions.parquet", f"{data_dir}/{LOG}")
    assert_same_rows(read_input(spark, data_dir, LOG), [review(1), review(2)])
    assert_same_rows(
        reviews_bronze_clean(spark, data_dir, data_dir), [review(1), review(2)]
    )


def test_streamed_menus_are_ingested_exactly_once(
    spark, data_dir, out_dir, with_crashes, either_size
):
    tables = awkward.tables()
    add_rows(data_dir, "menus_bronze", tables["menus_bronze"])
    for batch_rows in (tables["menus"][::2], tables["menus"]):
        add_rows(data_dir, "menus", batch_rows)
        inserted_rows = collect_rows(
            with_crashes(stream_ingest_menus, spark, data_dir, out_dir)
        )

    def get_valid_keys(rows):
        return [
            (row[0], row[4])
            for row in rows
            if row[0] is not None and row[4] is not None
        ]

    new_keys = set(get_valid_keys(tables["menus"])) - set(
        get_valid_keys(tables["menus_bronze"])
    )
    assert sorted(get_valid_keys(inserted_rows)) == sorted(new_keys)
    assert len(get_valid_keys(inserted_rows)) == len(inserted_rows) and set(
        inserted_rows
    ) <= set(tables["menus"])
    bronze_df = StoredTable(spark, f"{out_dir}/menus_bronze").read()
    assert_same_rows(bronze_df, tables["menus_bronze"] + inserted_rows)
    null_key_rows = [
        row
        for row in tables["menus"][::2] + tables["menus"]
        if not get_valid_keys([row])
    ]
    assert_same_rows(
        StoredTable(spark, f"{out_dir}/menus_quarantine").read(), null_key_rows
    )


def test_delete_supersedes_only_older_changes(spark, data_dir, out_dir, either_size):
    def append_and_run(row):
        add_rows(data_dir, LOG, [row])
        return collect_rows(reviews_silver_with_deletes(spark, data_dir, out_dir))

    original = review(time="2023-05-01")
    reinserted = review(time="2023-05-04", reaction="neutral")
    assert append_and_run(original) == [original]
    assert append_and_run(review(time="2023-05-03", reaction="removed")) == []
    assert append_and_run(review(time="2023-05-02")) == []
    assert append_and_run(reinserted) == [reinserted]


def test_key_and_sequence_columns_are_configurable(spark, data_dir, out_dir):
    older = review(1, "2023-05-01", message=8)
    newer = review(2, "2023-05-02", message=7)
    add_rows(data_dir, LOG, [older, newer, review(3, user=2, reaction="spam")])
    options = {
        "key": "user_id",
        "sequence_by": "message_id",
        "delete_when": "user_id = 2",
    }
    assert collect_rows(
        reviews_silver_with_deletes(spark, data_dir, out_dir, **options)
    ) == [older]


def test_stream_cannot_resume_with_different_settings(spark, awkward_dir, out_dir):
    ReactionBursts(spark, out_dir, gap_seconds=300)
    with pytest.raises(ValueError, match="was made with"):
        stream_reaction_bursts(spark, awkward_dir, out_dir, gap_seconds=60)


def test_upsert_table_cannot_be_read_unmerged(spark, out_dir):
    get_or_create_silver_table(spark, f"{out_dir}/silver")
    assert register_views(spark, out_dir) == []
    with pytest.raises(ValueError, match="takes upserts"):
        read_table(spark, f"{out_dir}/silver", REVIEWS_SCHEMA)


def test_monthly_stats_drop_month_with_no_remaining_reviews(
    spark, data_dir, out_dir, either_size
):
    def append_and_run(row):
        add_rows(data_dir, LOG, [row])
        return collect_rows(stream_stats_monthly(spark, data_dir, out_dir))

    updated_stats = [("eino", 2023, 2, 0, 0, 1, 1, 0.0, 0.0, 100.0)]
    assert append_and_run(review(time="2023-01-31")) == [
        ("aino", 2023, 1, 1, 0, 0, 1, 100.0, 0.0, 0.0)
    ]
    assert (
        append_and_run(review(time="2023-02-01", reaction="dislike", restaurant="eino"))
        == updated_stats
    )
    assert append_and_run(review(time="2022-12-01")) == updated_stats


def test_late_event_merges_two_long_bursts(spark, data_dir, out_dir, either_size):
    def append_and_run(minutes):
        events = [
            review(n % 3, f"2023-05-02 {n // 60:02}:{n % 60:02}") for n in minutes
        ]
        add_rows(data_dir, LOG, events)
        return sorted(collect_rows(stream_reaction_bursts(spark, data_dir, out_dir)))

    def make_burst(start, end, event_count):
        return 1, at(f"2023-05-02 {start}"), at(f"2023-05-02 {end}"), event_count, 3

    minutes = [n for n in range(0, 650, 5) if n not in (300, 600)]
    assert append_and_run(minutes) == [
        make_burst("00:00", "04:55", 60),
        make_burst("05:05", "09:55", 59),
    ]
    assert append_and_run([300]) == [make_burst("00:00", "09:55", 120)]
    assert append_and_run([600]) == [make_burst("00:00", "10:45", 130)]
    assert append_and_run([0, 301]) == [make_burst("00:00", "10:45", 131)]


def test_file_with_old_modification_time_is_not_skipped(spark, data_dir, out_dir):
    add_rows(data_dir, LOG, [review(1)])
    reviews_silver(spark, data_dir, out_dir)
    existing_paths = set(Path(data_dir).rglob("*"))
    add_rows(data_dir, LOG, [review(2)])
    (late_file,) = set(Path(data_dir).rglob("*")) - existing_paths
    os.utime(late_file, (1e9, 1e9))
    assert_same_rows(reviews_silver(spark, data_dir, out_dir), [review(1), review(2)])


def test_running_stream_picks_up_new_files(spark, data_dir, out_dir):
    add_rows(data_dir, LOG, [review(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_windows, spark, data_dir, out_dir, every="200 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_rows(data_dir, LOG, [review(2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result().select("total_reviews")) == [(2,)]


def test_stream_rejects_table_with_missing_checkpoint(spark, awkward_dir, out_dir):
    table = get_or_create_silver_table(spark, f"{out_dir}/reviews_silver").table
    table.append(table.read(), Batch("bronze", 0))
    with pytest.raises(RuntimeError, match="is gone"):
        reviews_silver(spark, awkward_dir, out_dir)


def test_small_upserts_do_not_rewrite_base_commit(spark, out_dir):
    silver = get_or_create_silver_table(spark, out_dir)
    expected = {n: review(n, message=n**3) for n in range(20_000)}
    silver.upsert(spark.createDataFrame(expected.values(), REVIEWS_SCHEMA))
    (base_commit,) = silver.table.commits()

    with configured(spark, {REWRITE_BYTES.key: 0}):
        for n in range(19_996, 20_004):
            expected[n] = review(n, "2023-06-01")
            silver.upsert(
                spark.createDataFrame(
                    [expected[n], review(7, "2020-01-01")], REVIEWS_SCHEMA
                )
            )

    commits = silver.table.commits()
    assert commits[0] == base_commit and len(commits) <= 4
    assert_same_rows(silver.read(), expected.values())


def test_merging_large_upsert_does_not_shuffle_unaffected_id_ranges(spark, out_dir):
    def make_reviews(start_id, end_id, created_at):
        template_df = spark.createDataFrame([review(time=created_at)], REVIEWS_SCHEMA)
        return template_df.withColumn(
            "id", explode(sequence(lit(start_id), lit(end_id - 1)))
        )

    silver = get_or_create_silver_table(spark, out_dir)
    with configured(
        spark, {REWRITE_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": 5000}
    ):
        silver.upsert(make_reviews(0, 102_400, "2023-01-01"))
        silver.upsert(make_reviews(92_160, 130_000, "2024-01-01"))
        unaffected_df, _ = silver._part(
            *(silver.table.read([c]) for c in silver.table.commits())
        )
        yearly_counts_df = silver.read().groupBy(year("created_at")).count()
    assert unaffected_df.count() == 92_160
    assert_same_rows(yearly_counts_df, [(2023, 92_160), (2024, 37_840)])
