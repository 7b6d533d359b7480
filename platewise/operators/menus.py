"""Views over the bronze menu log, and joins between menus and reactions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, to_date

from platewise.functions.menus import is_listed, menu_status
from platewise.operators.latest import get_latest_per_key
from platewise.operators.ordered_join import ordered_join
from platewise.operators.skew import many_to_many_join

MENU_DAY_KEYS = ("restaurant_name", "menu_date")

# Sort order for versions of a daily menu. The highest is the current version.
MENU_SEQUENCE_COLUMNS = ("menu_timestamp", "id", "menu_raw")


def is_complete(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def filter_open_menus(menus: DataFrame) -> DataFrame:
    """Return menus that list food and have no nulls, including old versions and duplicates."""
    return menus.filter(is_complete(menus.columns) & is_listed())


def get_latest_daily_menus(menus: DataFrame) -> DataFrame:
    """Return the latest menu for each restaurant and date, with its ``status``."""
    keyed_menus = menus.filter(is_complete(MENU_DAY_KEYS))
    latest = get_latest_per_key(keyed_menus, MENU_DAY_KEYS, MENU_SEQUENCE_COLUMNS)
    return latest.withColumn("status", menu_status())


def join_reactions_by_restaurant_and_date(
    menus: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join each menu to all reactions for the same restaurant and date.

    The ID columns are renamed to ``menu_id`` and ``review_id``.
    """
    menus = menus.withColumnRenamed("id", "menu_id")
    return many_to_many_join(_select_reactions(reviews), menus, MENU_DAY_KEYS)


def join_reactions_by_date(menus: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each menu to all reactions on the same date, newest menus first.

    The output is quadratic in the input size, so only the menus are sorted. A day's reactions are
    shuffled once per task that holds menus for that day, rather than once per menu.
    """
    menus = menus.withColumnsRenamed(
        {"id": "menu_id", "restaurant_name": "menu_restaurant_name"}
    )
    reactions = _select_reactions(reviews).withColumnRenamed(
        "restaurant_name", "review_restaurant_name"
    )
    joined = ordered_join(
        menus, reactions, ["menu_date"], [desc_nulls_last("menu_timestamp")]
    )
    return joined.select(*menus.columns, *reactions.drop("menu_date").columns)


def _select_reactions(reviews: DataFrame) -> DataFrame:
    """Return reviews with a reaction, valid or not, adding their creation date as ``menu_date``."""
    return (
        reviews.filter(is_complete(["reaction_type", "created_at"]))
        .withColumnRenamed("id", "review_id")
        .withColumn("menu_date", to_date("created_at"))
    )
