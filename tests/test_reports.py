"""Check reports against hand-computed results on small inputs."""

from datetime import date

import pytest

from platewise.plans.menu_offer import menu_diets_monthly, menu_prices_monthly
from platewise.plans.restaurant_trends import restaurant_bad_days
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    menu,
    review,
    write_tables,
)


def test_price_extraction_ignores_dates_times_and_volumes(spark, tmp_path):
    text = "Ti 12.10. klo 10.30-13.30\nKeitto 9,50\u00a0€\r\n"
    text += "Kala 12,00e | Pihvi 15.40\r\nMehu 0,33l"
    superseded_menu = menu("Keitto 99,00 €", time="2023-05-02 05:00")
    data_dir = write_tables(
        tmp_path, menus_bronze=[menu(text), menu(text), superseded_menu]
    )
    assert_same_rows(
        menu_prices_monthly(spark, data_dir), [("aino", 2023, 5, 3, 9.5, 12.3, 15.4)]
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Lounas klo 10.30 - 13.30\nKeitto 9,50 €", (1, 9.5, 9.5, 9.5)),
        ("Auki\t10.30 – 13.30\n11 - 14.00\nklo 11.00\n8.10", (1, 8.1, 8.1, 8.1)),
        (
            "Pihvi 16,00E, kala 12 € tai 9,5 €\nKeitto\t12.50 (L, G)",
            (4, 9.5, 12.5, 16.0),
        ),
        (
            "12 eri lajia, 3 ETANAA\t12.10.2023 1000 € 9.50 - 12.50 euroa",
            (1, 12.5, 12.5, 12.5),
        ),
    ],
)
def test_price_extraction_handles_all_formats_and_ignores_times(
    spark, tmp_path, text, expected
):
    data_dir = write_tables(tmp_path, menus_bronze=[menu(text)])
    assert_same_rows(
        menu_prices_monthly(spark, data_dir), [("aino", 2023, 5, *expected)]
    )
    assert_matches_sql_definition(
        menu_prices_monthly(spark, data_dir), "menu_prices_monthly", data_dir
    )


def test_diet_codes_match_exactly_and_count_once_per_day(spark, tmp_path):
    texts = ["a (VL, G) b (G)", "a (VEG,G)", "L (Lisää M) (M", "SULJETTU (L)"]
    menus = [menu(text, day=f"2023-05-0{day}") for day, text in enumerate(texts, 1)]
    actual_df = menu_diets_monthly(spark, write_tables(tmp_path, menus_bronze=menus))
    assert_same_rows(actual_df, [("aino", 2023, 5, 3, 0, 1, 0, 2, 1)])


def test_bad_day_requires_better_recent_baseline(spark, tmp_path):
    dated_reactions = [("2023-05-01", "like")] * 8 + [
        ("2023-05-29", "dislike"),
        ("2023-06-27", "dislike"),
    ] * 9
    reviews = [
        review(review_id, *dated_reaction)
        for review_id, dated_reaction in enumerate(dated_reactions)
    ]
    actual_df = restaurant_bad_days(
        spark, write_tables(tmp_path, user_reviews_bronze=reviews)
    )
    assert_same_rows(actual_df, [("aino", date(2023, 5, 29), 9, 9, 0.1, 9.0)])
