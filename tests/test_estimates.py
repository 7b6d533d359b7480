"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from platewise.operators import similarity
from platewise.operators.similarity import nearest_neighbours
from platewise.plans import estimates
from platewise.sources.scratch import ScratchSpace
from tests.support import (
    run_reference_query,
    menu,
    review,
    collect_rows,
    count_shuffled_rows,
    write_tables,
)


def assert_vocabulary_estimated(spark, data_dir):
    expected = run_reference_query(
        "SELECT restaurant_name, count(*), count(DISTINCT word) FROM menu_words"
        " GROUP BY ROLLUP (restaurant_name)",
        data_dir,
    ).fetchall()
    sizes = collect_rows(estimates.approx_vocabulary_size(spark, data_dir))
    actual = {name: rest for name, *rest in sizes}
    assert len(actual) == len(expected)
    for name, total, distinct in expected:
        assert actual[name] == [total, pytest.approx(distinct, rel=0.05, abs=2)]


def assert_frequent_words_found(spark, data_dir):
    exact_counts = dict(
        run_reference_query(
            "SELECT word, count(*) FROM menu_words GROUP BY 1", data_dir
        ).fetchall()
    )
    total = sum(exact_counts.values())
    actual = collect_rows(estimates.approx_frequent_words(spark, data_dir))
    assert {word for word, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.0005 * total


def assert_users_estimated(spark, data_dir):
    expected = run_reference_query(
        "SELECT restaurant_name, year, month, count(*), count(DISTINCT user_id) FROM dated_reviews"
        " GROUP BY year, CUBE (restaurant_name, month)",
        data_dir,
    ).fetchall()
    actual = {
        row[1:4]: row
        for row in collect_rows(estimates.approx_active_users(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for name, year, month, review_count, user_count in expected:
        grain = ("total" if name is None else "restaurant") + (
            "_month" if month else "_year"
        )
        estimate = pytest.approx(user_count, rel=0.05, abs=3)
        assert actual[name, year, month] == (
            grain,
            name,
            year,
            month,
            review_count,
            estimate,
        )


def assert_nearest(
    actual: list[tuple], weights: pd.DataFrame, k: int, tolerance: float
):
    """Check neighbours against exact pairwise cosine similarities of the rows of ``weights``."""
    unit_vectors = weights.div(np.linalg.norm(weights, axis=1).clip(1e-300), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    assert {row[0] for row in actual} <= set(weights.index)
    for item in weights.index:
        expected = cosines[item].drop(item)
        neighbours = sorted(row[1:] for row in actual if row[0] == item)
        ranks, names, similarities = (
            map(list, zip(*neighbours, strict=True)) if neighbours else ([], [], [])
        )
        assert ranks == list(range(1, len(neighbours) + 1))
        assert len(set(names)) == len(names) <= k
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(list(expected[names]), abs=1e-9)
        for expected_score, score in zip(
            expected.nlargest(k), similarities + [0] * k, strict=False
        ):
            assert score >= expected_score - tolerance - 1e-9


def test_vocabulary_size(spark, any_dir):
    assert_vocabulary_estimated(spark, any_dir)


def test_frequent_words(spark, any_dir):
    assert_frequent_words_found(spark, any_dir)


def test_active_users(spark, any_dir):
    assert_users_estimated(spark, any_dir)


def test_error_bounds_hold_when_sketch_capacity_is_exceeded(spark, tmp_path):
    def make_menu_text(menu_id):
        rare_words = [f"w{menu_id}x{position}" for position in range(100)]
        return " ".join(
            rare_words
            + [f"every{step}" for step in range(1, 12) if menu_id % step == 0]
        )

    menus = [menu(make_menu_text(n), n, restaurant=f"r{n % 2}") for n in range(2000)]
    reviews = [review(n, user=n // 2, restaurant=f"r{n % 2}") for n in range(120_000)]
    data_dir = write_tables(tmp_path, menus_bronze=menus, user_reviews_bronze=reviews)
    assert_vocabulary_estimated(spark, data_dir)
    assert_frequent_words_found(spark, data_dir)
    assert_users_estimated(spark, data_dir)


def test_reaction_time_quantiles(spark, any_dir):
    expected = run_reference_query(
        "SELECT restaurant_name, list_sort(list(floor(epoch(created_at::TIME))))"
        " FROM current_reviews GROUP BY 1",
        any_dir,
    )
    expected = dict(expected.fetchall())
    actual = collect_rows(estimates.approx_reaction_time_quantiles(spark, any_dir))
    assert len(actual) == len(expected)
    for name, total, *quantiles in actual:
        times = expected[name]
        assert total == len(times)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in times
            assert bisect_right(times, value) >= (probability - 0.01) * total
            assert bisect_left(times, value) <= (probability + 0.01) * total


def test_similar_restaurants(spark, any_dir):
    counts = run_reference_query("FROM word_counts", any_dir).df()
    counts = counts.pivot(
        index="restaurant_name", columns="word", values="frequency"
    ).fillna(0)
    weights = counts * np.log(len(counts) / (counts > 0).sum())
    assert_nearest(
        collect_rows(estimates.approx_similar_restaurants(spark, any_dir)),
        weights,
        5,
        0.05,
    )


@pytest.mark.parametrize("tolerance", [0.0, 0.05])
def test_finds_neighbours_beyond_initial_search_depth(spark, tolerance):
    rng = np.random.default_rng(3)
    matrix = rng.exponential(size=(120, 40)) * (rng.random((120, 40)) < 0.3)
    matrix[80:] = matrix[0]
    matrix[1], matrix[:, 0] = 0, 0
    matrix[1, 0] = 1
    weights = pd.DataFrame(matrix).rename_axis(index="item", columns="feature")
    vectors = spark.createDataFrame(
        weights.stack().reset_index(name="weight").query("weight > 0")
    )

    actual = collect_rows(nearest_neighbours(vectors, 3, tolerance, first_depth=2))

    assert_nearest(actual, weights, 3, tolerance)


def random_vectors(spark, num_items, num_features):
    rng = np.random.default_rng(4)
    matrix = rng.exponential(size=(num_items, num_features)) * (
        rng.random((num_items, num_features)) < 0.5
    )
    weights = pd.DataFrame(matrix).rename_axis(index="item", columns="feature")
    entries = weights.stack().reset_index(name="weight").query("weight > 0")
    return weights, spark.createDataFrame(entries)


def test_individual_weights_are_not_shuffled_per_candidate(
    spark, as_if_large, monkeypatch
):
    weights, vectors = random_vectors(spark, 60, 600)
    shuffled_row_counts = []
    materialize = ScratchSpace.materialize

    def count_and_materialize(scratch, df, **options):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(scratch, df, **options)

    monkeypatch.setattr(ScratchSpace, "materialize", count_and_materialize)
    assert_nearest(collect_rows(nearest_neighbours(vectors, 5, 0.0)), weights, 5, 0.0)
    assert 0 < sum(shuffled_row_counts) < 10 * vectors.count()


def test_finds_neighbours_across_vector_bundles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_WEIGHTS_PER_BUNDLE", 200)
    weights, vectors = random_vectors(spark, 80, 30)
    assert_nearest(
        collect_rows(nearest_neighbours(vectors, 3, 0.0, first_depth=16)),
        weights,
        3,
        0.0,
    )
