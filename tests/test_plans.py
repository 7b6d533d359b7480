"""Check the physical plan properties that jobs rely on at scale, and their ordering guarantees."""

import re

import pytest

from platewise.jobs import JOBS
from platewise.plans import audience, views
from tests.support import (
    assert_matches_sql_definition,
    menu,
    get_executed_plan,
    review,
    count_shuffled_rows,
    write_tables,
)


@pytest.fixture
def plan(spark, awkward_dir, monkeypatch):
    """Return a function that gets a job's plan, with repartitioning of small menu tables disabled."""
    monkeypatch.setattr(views, "use_all_cores", lambda df: df)
    return lambda job: get_executed_plan(JOBS[job](spark, awkward_dir))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("open_menus", 0),
        ("menu_clean_text", 0),
        ("menu_tokens", 0),
        ("menu_tokens_user_lemmatizer", 0),
        ("menu_word_counts", 1),
        ("menu_revisions", 1),
        ("expectation_metrics", 1),
        ("menu_word_cloud", 2),
        ("stats_daily_local_time", 2),
    ],
)
def test_number_of_shuffles(plan, job, shuffles):
    assert len(re.findall(r"\bExchange ", plan(job))) == shuffles


@pytest.mark.parametrize(
    "job",
    [
        "expectation_metrics",
        "menus_column_profile",
        "stats_all_grains",
        "user_profiles",
    ],
)
def test_all_metrics_are_computed_in_one_scan(plan, job):
    assert plan(job).count("FileScan") == 1


def test_user_profiles_use_bounded_partition_size(spark, tmp_path, monkeypatch):
    reviews = [
        review(
            n, f"2023-05-{n % 28 + 1:02} 11:00", restaurant=f"r{n % 31}", user=n // 5
        )
        for n in range(1000)
    ]
    data_dir = write_tables(tmp_path, user_reviews_bronze=reviews)
    assert count_shuffled_rows(audience.user_profiles(spark, data_dir)) == 2 * len(
        reviews
    )

    monkeypatch.setattr(audience, "_REVIEWS_PER_TASK", 50)
    profiles_df = audience.user_profiles(spark, data_dir)
    assert profiles_df.rdd.getNumPartitions() == 20
    assert_matches_sql_definition(profiles_df, "user_profiles", data_dir)


def test_filters_are_pushed_down(plan):
    assert re.search(r"PushedFilters: \[IsNotNull", plan("open_menus"))
    assert re.search(r"PushedFilters: \[IsNotNull", plan("stats_all_grains"))


def test_unused_columns_are_pruned(plan):
    schemas = re.findall(r"ReadSchema: (\S+)", plan("restaurant_name_variants"))
    assert set(schemas) == {"struct<restaurant_name:string>"}


def test_word_cloud_applies_limit_before_shuffle_without_python_udfs(plan):
    word_cloud_plan = plan("menu_word_cloud")
    assert re.search(r"WindowGroupLimit .* Partial", word_cloud_plan)
    assert "Python" not in word_cloud_plan


@pytest.mark.parametrize("job", ["menu_tokens", "menu_word_counts", "menu_rotation"])
def test_texts_are_tokenized_once(plan, job):
    assert plan(job).count("regexp_extract_all") == 1


@pytest.mark.parametrize("scope", ["restaurant", "total"])
@pytest.mark.parametrize("period", ["monthly", "yearly"])
def test_stats_are_sorted_by_period_ascending(spark, awkward_dir, scope, period):
    stats = JOBS[f"stats_{scope}_{period}"](spark, awkward_dir).toArrow().to_pylist()
    periods = [(row["year"], row.get("month", 0)) for row in stats]
    assert periods == sorted(periods)
