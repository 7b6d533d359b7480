"""Test jobs on small inputs against expected rows derived independently of any SQL."""

import random
from collections import Counter
from datetime import date

import pytest

from platewise.jobs import JOBS
from platewise.sources.tables import StoredTable
from tests.support import assert_same_rows, menu, review, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_source_reconciliation(run):
    bronze = [
        review(1),
        review(2),
        review(3),
        review(4, restaurant=None),
        review(6, None),
    ]
    source = [
        review(1, "2023-06-01"),
        review(1, reaction="neutral"),
        review(2),
        review(2),
    ]
    source += [review(4, restaurant=None), review(5), review(None)]
    menus = {"menus_bronze": [menu("a"), menu("b")], "menus": [menu("b"), menu(id=2)]}
    df = run(
        "source_reconciliation",
        user_reviews_bronze=bronze,
        user_reactions=source,
        **menus,
    )
    expected = [
        ("user_reactions", 1, "new_version"),
        ("user_reactions", 1, "lost_edit"),
        ("user_reactions", 3, "deleted"),
        ("user_reactions", 5, "not_loaded"),
        ("menus", 2, "not_loaded"),
    ]
    assert_same_rows(df, expected)


def test_monthly_restatement(run):
    reviews = [
        review(1, "2023-01-10"),
        review(1, "2023-02-01 00:00", "dislike"),
        review(2, "2023-01-11", restaurant="eino"),
        review(2, "2023-01-31 23:59", "neutral"),
        review(3, "2023-01-12"),
        review(3, "2023-03-01", "removed"),
        review(4, "2022-12-31", restaurant="eino"),
        review(4, "2023-02-02"),
    ]
    expected = [
        ("eino", 2022, 12, 1, 1, 0, 0),
        ("aino", 2023, 1, 3, 2, 2, 1),
        ("aino", 2023, 2, 2, 1, 2, 1),
    ]
    assert_same_rows(
        run("stats_monthly_restatement", user_reviews_bronze=reviews * 2), expected
    )


def test_reaction_transitions(run):
    reviews = [
        review(1, "2023-05-02 11:00:00", "like"),
        review(1, "2023-05-02 11:00:10", "dislike"),
        review(1, "2023-05-02 11:00:10", "neutral"),
        review(1, "2023-05-02 11:00:30", "like"),
        review(1, "2023-05-02 11:00:30.5", "neutral"),
        review(2, "2023-05-02 11:00:00", "like"),
        review(2, "2023-05-02 11:00:20", "removed"),
        review(2, "2023-05-02 11:01:00", "like", "eino"),
        review(3),
    ]
    expected = [
        ("aino", "like", "neutral", 2, 1, 5.25),
        ("aino", "neutral", "like", 1, 1, 20.0),
        ("eino", "like", "like", 1, 1, 60.0),
    ]
    assert_same_rows(
        run("reaction_transitions", user_reviews_bronze=reviews * 2), expected
    )


def test_menu_rotation(run):
    text_by_day = {
        1: "kala riisi",
        2: "puuro",
        4: "Riisi, kala, kala",
        5: "123",
        12: "kala riisi",
    }
    menus = [menu(text, day=f"2023-05-{day:02}") for day, text in text_by_day.items()]
    menus += [
        menu("kala riisi", day="2023-05-02", time="2023-05-01"),
        menu(restaurant="eino"),
    ]
    menus += [menu("SULJETTU", day="2023-05-12", time="2023-05-12")]
    expected = [("aino", 4, 2, 5.5), ("eino", 1, 0, None)]
    assert_same_rows(run("menu_rotation", menus_bronze=menus), expected)


def test_restaurant_closure_periods(run):
    texts = {
        5: "SULJETTU",
        8: "On SULJETTU!",
        9: None,
        10: "suljettu",
        11: "kala",
        12: "SULJETTU",
    }
    menus = [menu(text, day=f"2023-05-{day:02}") for day, text in texts.items()]
    menus.append(menu("SULJETTU", day="2023-05-11", time=None))
    expected = [
        ("aino", date(2023, 5, 5), date(2023, 5, 8), 2, date(2023, 5, 9)),
        ("aino", date(2023, 5, 12), date(2023, 5, 12), 1, None),
    ]
    assert_same_rows(run("restaurant_closure_spells", menus_bronze=menus), expected)


def test_retention_cohorts(run):
    months = {
        1: ["2022-11", "2022-11", "2023-01"],
        2: ["2022-11"],
        3: ["2023-01", "2023-02"],
    }
    reviews = [
        review(user, f"{month}-15", user=user)
        for user in months
        for month in months[user]
    ]
    reviews.append(review(3, "2022-11-15", "love", user=3))
    expected = [
        (date(2022, 11, 1), 0, 2, 2, 1.0),
        (date(2022, 11, 1), 2, 1, 2, 0.5),
        (date(2023, 1, 1), 0, 1, 1, 1.0),
        (date(2023, 1, 1), 1, 1, 1, 1.0),
    ]
    assert_same_rows(
        run("user_retention_cohorts", user_reviews_bronze=reviews), expected
    )


def test_word_trends(run):
    menus = [
        menu("kala kalaa puuro", day="2022-12-30"),
        menu("Kala", day="2022-12-01", restaurant="eino"),
        menu("kala", day="2023-01-02"),
        menu("puuro", day="2023-02-01"),
    ]
    expected = [
        ("kala", 2022, 12, 3, 2, 0.75, 0, True),
        ("puuro", 2022, 12, 1, 1, 0.25, 0, True),
        ("kala", 2023, 1, 1, 1, 1.0, 3, False),
        ("puuro", 2023, 2, 1, 1, 1.0, 0, False),
    ]
    df = run("word_trends_monthly", menus_bronze=menus, word_forms=[("kalaa", "kala")])
    assert_same_rows(df, expected)


def test_reaction_counts_per_message(run):
    reviews = [
        review(1),
        review(2, reaction="dislike"),
        review(3, "2023-05-01", "neutral"),
    ]
    reviews += [review(4, user=2), review(4, "2023-05-03", "neutral", user=2)]
    reviews += [review(5, restaurant="eino"), review(6, message=2)]
    expected = [
        (1, "aino", 0, 1, 1, 2, 2),
        (1, "eino", 1, 0, 0, 1, 0),
        (2, "aino", 1, 0, 0, 1, 0),
    ]
    assert_same_rows(run("message_tallies", user_reviews_bronze=reviews), expected)


def test_splits_reviews_into_quarantine_and_clean_tables(spark, tmp_path):
    invalid_reviews = {
        review(None): "valid_id",
        review(user=None, reaction="like "): "valid_info,valid_review",
        review(None, None, None): "valid_id,valid_info,valid_review",
    }
    data_dir = write_tables(
        tmp_path, user_reviews_bronze=[review(), review(), *invalid_reviews]
    )
    quarantine_df = JOBS["reviews_quarantine"](spark, data_dir, data_dir)
    assert_same_rows(
        quarantine_df, [(*row, rules) for row, rules in invalid_reviews.items()]
    )
    assert_same_rows(
        StoredTable(spark, f"{data_dir}/reviews_clean").read(), [review(), review()]
    )


def test_return_rates_account_for_censored_visits(run):
    visits = [
        (1, 1, "like"),
        (1, 3, "like"),
        (1, 8, "dislike"),
        (2, 4, "like"),
        (3, 1, "like"),
    ]
    visits += [(4, 7, "like"), (4, 7, "neutral"), (4, 8, "neutral")]
    reviews = [
        review(i, f"2023-05-0{d}", r, user=user)
        for i, (user, d, r) in enumerate(visits)
    ]
    expected = [
        ("like", 2, 4, 1, 0.25),
        ("like", 5, 2, 1, 0.625),
        ("neutral", 1, 1, 1, 1.0),
    ]
    assert_same_rows(
        run("return_after_reaction", user_reviews_bronze=reviews), expected
    )


def test_compound_word_split_prefers_longest_suffix(run):
    forms = {"kala": "kala", "keitto": "Keitto", "lohen": "lohi"}
    forms |= {"kalak": "x", "eitto": "y", "on": "z"}
    menus = [menu("kalakeitto Kalakeitto lohenkeitto onkeitto keittokalakala")]
    expected = [
        ("kalakeitto", "kala", "keitto", 2, 3),
        ("lohenkeitto", "lohi", "keitto", 1, 3),
    ]
    df = run("menu_compound_words", menus_bronze=menus, word_forms=forms.items())
    assert_same_rows(df, expected)


def test_spelling_corrections_match_brute_force_search(run):
    def levenshtein(source, target):
        row = list(range(len(target) + 1))
        for i, src_char in enumerate(source, 1):
            prev, row = row, [i]
            for j, tgt_char in enumerate(target):
                row.append(
                    min(prev[j] + (src_char != tgt_char), prev[j + 1] + 1, row[j] + 1)
                )
        return row[-1]

    rng = random.Random(0)
    words = ["".join(rng.choices("aäkö", k=rng.randint(1, 10))) for _ in range(600)]
    forms = {form: form.upper() for form in [*words[:120], "k😀ööö"]}
    counts = Counter(words[60:])
    expected = []
    for token in counts.keys() - forms.keys():
        distance, _, form = min(
            (levenshtein(token, form), -counts[form], form) for form in forms
        )
        if distance <= 2:
            expected.append((token, counts[token], form, form, distance))
    menus = [menu(" ".join(words[60:])), menu("a" * 50_000)]
    df = run("menu_spelling_corrections", menus_bronze=menus, word_forms=forms.items())
    assert_same_rows(df, expected)
