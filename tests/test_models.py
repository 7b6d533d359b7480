"""Test that models outperform naive baselines on held-out data, without data leakage."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from platewise.models import recommend
from platewise.models.effects import predict_user_reactions, restaurant_adjusted_scores
from platewise.models.forecast import forecast_daily_reviews
from platewise.models.inflection import predict_lemmas, guess_lemmas
from platewise.models.menu_features import menu_style_clusters, predict_menu_likes
from platewise.models.recommend import recommend_restaurants
from platewise.models.related_words import related_menu_words
from tests import awkward
from tests.support import (
    assert_same_rows,
    run_reference_query,
    menu,
    review,
    collect_rows,
    write_tables,
)

CUTOFF = datetime(2024, 1, 1)


def read_scored_reviews(data_dir) -> pd.DataFrame:
    reviews = run_reference_query("FROM current_reviews", data_dir).df()
    return reviews.assign(
        score=reviews.reaction_type.map({"like": 3, "neutral": 2, "dislike": 1})
    )


def split_train_test(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    reviews = read_scored_reviews(data_dir)
    return reviews[reviews.created_at < CUTOFF], reviews[reviews.created_at >= CUTOFF]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, sample_data) -> str:
    return str(sample_data / request.param)


def test_adjusted_scores_match_closed_form_ridge_solution(spark, any_dir):
    reviews = read_scored_reviews(any_dir)
    restaurants = pd.get_dummies(reviews.restaurant_name, dtype=float)
    design = np.hstack([restaurants, pd.get_dummies(reviews.user_id, dtype=float)])
    mean = reviews.score.mean()
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (reviews.score - mean))

    actual = {
        name: rest
        for name, *rest in collect_rows(restaurant_adjusted_scores(spark, any_dir))
    }

    assert len(actual) == restaurants.shape[1]
    for name, effect in zip(restaurants.columns, effects, strict=False):
        scores = reviews.score[reviews.restaurant_name == name]
        adjusted = pytest.approx(mean + effect, abs=5e-4)
        assert actual[name] == [len(scores), pytest.approx(scores.mean()), adjusted]


def test_predicts_every_held_out_review(spark, any_dir):
    _, test_df = split_train_test(any_dir)
    actual = collect_rows(predict_user_reactions(spark, any_dir))
    expected = test_df[["id", "user_id", "restaurant_name", "score"]].itertuples(
        index=False
    )
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(1 <= row[4] <= 3 for row in actual)


def test_predicted_reactions_outperform_mean_baseline(spark, sample_dir):
    train_df, _ = split_train_test(sample_dir)
    predictions = predict_user_reactions(spark, sample_dir).toPandas()
    mse = ((predictions.score - predictions.predicted_score) ** 2).mean()
    assert mse <= 0.96 * ((predictions.score - train_df.score.mean()) ** 2).mean()


def test_recommends_unseen_restaurants_to_every_user(spark, any_dir):
    train_df, _ = split_train_test(any_dir)
    recs = recommend_restaurants(spark, any_dir).toPandas()
    known_restaurants = set(train_df.restaurant_name)
    assert set(recs.user_id) <= set(train_df.user_id)
    for user, seen in train_df.groupby("user_id").restaurant_name:
        user_recs = recs[recs.user_id == user]
        unseen = known_restaurants - set(seen)
        assert sorted(user_recs.pick_rank) == list(range(1, min(5, len(unseen)) + 1))
        assert (
            user_recs.restaurant_name.is_unique
            and set(user_recs.restaurant_name) <= unseen
        )


def test_recommends_all_unseen_restaurants_when_few_remain(spark, tmp_path):
    visits = [(1, name) for name in "abcdefgh"] + [(2, name) for name in "abcdef"]
    reviews = [
        review(n, user=user, restaurant=name) for n, (user, name) in enumerate(visits)
    ]
    recs = recommend_restaurants(
        spark, write_tables(tmp_path, user_reviews_bronze=reviews)
    )
    assert_same_rows(recs, [(2, 1, "g"), (2, 2, "h")])


def test_least_visited_restaurant_affects_recommendations(spark, tmp_path):
    def get_top_recommendation(least_visited):
        histories = {
            1: "aabbcc" + least_visited,
            2: "dx",
            3: "dx",
            4: "ey",
            5: "ey",
            6: "zzzzzz",
        }
        visits = [(user, name) for user, names in histories.items() for name in names]
        reviews = [
            review(n, user=user, restaurant=name)
            for n, (user, name) in enumerate(visits)
        ]
        data_dir = write_tables(tmp_path / least_visited, user_reviews_bronze=reviews)
        recs = recommend_restaurants(spark, data_dir)
        return recs.where("user_id = 1 AND pick_rank = 1").first().restaurant_name

    assert (get_top_recommendation("d"), get_top_recommendation("e")) == ("x", "y")


def test_two_pass_candidate_search_matches_full_search(spark, sample_data, monkeypatch):
    def get_recommendations(first_depth):
        monkeypatch.setattr(recommend, "_FIRST_DEPTH", first_depth)
        return collect_rows(recommend_restaurants(spark, str(sample_data / "sf0.001")))

    assert_same_rows(get_recommendations(2), get_recommendations(10_000))


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train_df, test_df = split_train_test(sample_dir)
    seen = train_df.groupby("user_id").restaurant_name.agg(set)
    liked = test_df[test_df.score == 3].groupby("user_id").restaurant_name.agg(set)
    like_counts = (train_df.score == 3).groupby(train_df.restaurant_name).sum()
    popular = sorted(like_counts.index, key=lambda name: (-like_counts[name], name))
    recs = recommend_restaurants(spark, sample_dir).toPandas()
    recs = recs.groupby("user_id").restaurant_name.agg(list)

    def count_hits(recommender) -> int:
        users = liked.index.intersection(seen.index)
        return sum(not liked[user].isdisjoint(recommender(user)) for user in users)

    baseline_hits = count_hits(
        lambda user: [name for name in popular if name not in seen[user]][:5]
    )
    assert count_hits(lambda user: recs[user]) > 1.5 * baseline_hits


def test_forecast_covers_every_active_restaurant(spark, any_dir):
    train_df, test_df = split_train_test(any_dir)
    active = set(
        train_df.restaurant_name[train_df.created_at >= CUTOFF - timedelta(28)]
    )
    daily_counts = (
        test_df.groupby(["restaurant_name", test_df.created_at.dt.date])
        .size()
        .to_dict()
    )
    days = [date(2024, 1, day) for day in range(1, 29)]

    forecasts = collect_rows(forecast_daily_reviews(spark, any_dir))

    expected = [
        (name, day, daily_counts.get((name, day), 0)) for name in active for day in days
    ]
    assert_same_rows([row[:3] for row in forecasts], expected)
    assert all(0 <= row[3] < np.inf for row in forecasts)


def test_forecast_outperforms_trailing_mean_baseline(spark, sample_dir):
    train_df, _ = split_train_test(sample_dir)
    baseline = (
        train_df[train_df.created_at >= CUTOFF - timedelta(28)]
        .groupby("restaurant_name")
        .size()
        / 28
    )
    forecasts = forecast_daily_reviews(spark, sample_dir).toPandas()
    mae = (forecasts.actual_reviews - forecasts.forecast_reviews).abs().mean()
    assert (
        mae
        <= 0.9
        * (forecasts.actual_reviews - forecasts.restaurant_name.map(baseline))
        .abs()
        .mean()
    )


def test_predicts_every_held_out_menu_day(spark, any_dir):
    expected = run_reference_query(
        "SELECT restaurant_name, date, coalesce(total_reviews, 0), coalesce(positive_reviews, 0)"
        " FROM (SELECT DISTINCT restaurant_name, menu_date AS date FROM worded_menus)"
        " LEFT JOIN daily_counts USING (restaurant_name, date) WHERE date >= '2024-01-01'",
        any_dir,
    )
    actual = collect_rows(predict_menu_likes(spark, any_dir))
    assert_same_rows([row[:4] for row in actual], expected.fetchall())
    assert all(0 <= row[4] <= 1 for row in actual)


def test_predicted_likes_outperform_pooled_share_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    (pooled_share,) = run_reference_query(
        "SELECT sum(positive_reviews) / sum(total_reviews) FROM daily_counts d"
        " SEMI JOIN worded_menus m ON m.restaurant_name = d.restaurant_name AND menu_date = date"
        " WHERE date < '2024-01-01'",
        data_dir,
    ).fetchone()
    predictions = (
        predict_menu_likes(spark, data_dir).where("total_reviews > 0").toPandas()
    )

    def compute_weighted_mse(predicted_share) -> float:
        actual_share = predictions.positive_reviews / predictions.total_reviews
        return np.average(
            (actual_share - predicted_share) ** 2, weights=predictions.total_reviews
        )

    assert compute_weighted_mse(
        predictions.predicted_share
    ) <= 0.9 * compute_weighted_mse(pooled_share)


@pytest.mark.parametrize(
    ("job", "outcomes"),
    [
        (predict_user_reactions, ["score"]),
        (predict_menu_likes, ["total_reviews", "positive_reviews"]),
        (forecast_daily_reviews, ["actual_reviews"]),
        (recommend_restaurants, []),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, outcomes
):
    tables = awkward.tables()

    def flip_held_out_like(row):
        is_held_out_like = row[3] == "like" and row[4] is not None and row[4] >= CUTOFF
        return (*row[:3], "dislike", *row[4:]) if is_held_out_like else row

    current_reviews = run_reference_query(
        "FROM current_reviews", awkward_dir
    ).fetchall()
    extra_reviews = [
        review(-n, "2024-01-01 12:00", restaurant="zeta", user=5) for n in range(1, 99)
    ]
    tables["user_reviews_bronze"] = [
        *map(flip_held_out_like, current_reviews),
        *extra_reviews,
    ]
    actual = job(spark, write_tables(tmp_path, **tables)).drop(*outcomes)
    if "id" in actual.columns:
        actual = actual.where("id >= 0")

    assert_same_rows(actual, collect_rows(job(spark, awkward_dir).drop(*outcomes)))


def test_menu_days_with_identical_words_share_cluster(spark, any_dir):
    days = run_reference_query(
        "SELECT restaurant_name, menu_date, count(*), list_sort(list(word))::VARCHAR"
        " FROM menu_words GROUP BY 1, 2",
        any_dir,
    ).fetchall()
    actual = collect_rows(menu_style_clusters(spark, any_dir))
    assert_same_rows([row[:3] for row in actual], [day[:3] for day in days])
    cluster_by_day = {row[:2]: row[3] for row in actual}
    assert set(cluster_by_day.values()) <= set(range(8))
    assert len({(day[3], cluster_by_day[day[:2]]) for day in days}) == len(
        {day[3] for day in days}
    )


def test_clustering_handles_single_menu_day(spark, tmp_path):
    actual = menu_style_clusters(spark, write_tables(tmp_path, menus_bronze=[menu()]))
    assert [row[2] for row in collect_rows(actual) if 0 <= row[3] < 8] == [1]


def test_clusters_have_high_mutual_information_with_words(spark, sample_dir):
    clusters = (
        menu_style_clusters(spark, sample_dir)
        .toPandas()
        .astype({"menu_date": "M8[us]"})
    )
    words = run_reference_query("FROM menu_words", sample_dir).df().merge(clusters)
    joint = pd.crosstab(words["style"], words.word, normalize=True).to_numpy()
    independent = joint.sum(axis=1, keepdims=True) * joint.sum(axis=0)
    nonzero = joint > 0
    assert (joint[nonzero] * np.log(joint[nonzero] / independent[nonzero])).sum() >= 0.6


def test_predicts_lemma_for_every_unknown_and_held_out_form(spark, any_dir):
    forms = run_reference_query("SELECT form FROM word_forms", any_dir).fetchall()
    held_out = [(form, "held_out") for (form,) in forms if sum(map(ord, form)) % 5 == 0]
    unknown = run_reference_query(
        "SELECT DISTINCT token, 'unknown' FROM cleaned_tokens"
        " JOIN cleaned_menus USING (menu_number) WHERE is_loaded AND NOT is_known",
        any_dir,
    )
    actual = collect_rows(guess_lemmas(spark, any_dir))
    assert_same_rows([row[:2] for row in actual], held_out + unknown.fetchall())
    assert all(lemma and lemma == lemma.lower() for _, _, lemma in actual)


def test_lemma_accuracy_on_held_out_forms(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    lemmas = dict(
        run_reference_query(
            "SELECT form, lower(lemma) FROM word_forms", data_dir
        ).fetchall()
    )
    predictions = collect_rows(
        guess_lemmas(spark, data_dir).where("origin = 'held_out'")
    )
    assert np.mean([lemmas[form] == lemma for form, _, lemma in predictions]) >= 0.95


def test_predict_lemmas_handles_stem_changes(spark):
    entries = [("keiton", "keitto"), ("maton", "matto"), ("kalan", "kala")]
    forms = spark.createDataFrame(
        [("katon",), ("palan",), ("n",), ("xyz",)], "form string"
    )
    actual = predict_lemmas(
        forms, spark.createDataFrame(entries, "form string, lemma string")
    )
    assert_same_rows(
        actual, [("katon", "katto"), ("palan", "pala"), ("n", "n"), ("xyz", "xyz")]
    )


def test_predict_lemmas_learns_suffixes_of_any_length(spark):
    entries = [(f"{lemma}ssammekin", lemma) for lemma in ("kala", "liha", "muna")]
    forms = spark.createDataFrame([("palassammekin",), ("",)], "form string")
    actual = predict_lemmas(
        forms, spark.createDataFrame(entries, "form string, lemma string")
    )
    assert_same_rows(actual, [("palassammekin", "pala"), ("", "")])


def test_words_with_same_context_are_related(spark, tmp_path, either_size):
    fish = ["lohi", "siika", "kuha"]
    berries = ["mansikka", "mustikka", "vadelma"]
    texts = [
        f"{modifier} {food} tilli"
        for modifier in ("paistettu", "savustettu")
        for food in fish
    ]
    texts += [
        f"{modifier} {food} kerma"
        for modifier in ("tuore", "sokeroitu")
        for food in berries
    ]
    data_dir = write_tables(tmp_path, menus_bronze=[menu(text) for text in texts * 3])

    actual = {
        word: rest for word, *rest in collect_rows(related_menu_words(spark, data_dir))
    }

    for group in (fish, berries):
        for word in group:
            assert actual[word] == [6, min(group), sorted(set(group) - {word})]


def test_every_word_has_group_named_after_most_frequent_member(spark, any_dir):
    actual = collect_rows(related_menu_words(spark, any_dir))
    frequencies = run_reference_query(
        "SELECT word, count(*) FROM menu_words GROUP BY 1", any_dir
    ).fetchall()
    assert_same_rows([row[:2] for row in actual], frequencies)
    members = defaultdict(list)
    for word, _, group, _ in sorted(actual, key=lambda row: (-row[1], row[0])):
        members[group].append(word)
    for word, _, group, related in actual:
        assert group == members[group][0]
        assert related == [other for other in members[group] if other != word][:5]


def test_spelling_variants_are_grouped_together(spark, sample_data, tmp_path):
    """Respell common words in every other menu, so that only context can link the variants."""
    data_dir = sample_data / "sf0.1"
    common_words = run_reference_query(
        "SELECT word FROM menu_words GROUP BY 1 HAVING count(*) >= 200", data_dir
    )
    variants = {word: f"{word}q" for (word,) in sorted(common_words.fetchall())[::5]}
    word_lists = run_reference_query(
        "SELECT words FROM worded_menus ORDER BY id, words", data_dir
    ).fetchall()
    menus = [
        menu(
            " ".join(variants.get(word, word) if index % 2 else word for word in words)
        )
        for index, (words,) in enumerate(word_lists)
    ]

    actual = related_menu_words(spark, write_tables(tmp_path, menus_bronze=menus))

    group_by_word = dict(collect_rows(actual.select("word", "group_name")))
    assert (
        np.mean(
            [
                group_by_word[word] == group_by_word[variant]
                for word, variant in variants.items()
            ]
        )
        >= 0.8
    )
