"""Shared input views over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.reactions import COUNT_COLUMNS
from platewise.operators.lexicon import Lexicon
from platewise.operators.menus import MENU_DAY_KEYS, filter_open_menus
from platewise.operators.reviews import (
    current_reviews,
    compute_daily_stats,
    filter_valid_reviews,
)
from platewise.operators.sizing import use_all_cores
from platewise.operators.skew import HotKeys
from platewise.schemas import REVIEWS_SCHEMA
from platewise.sources.catalog import read_table
from platewise.sources.inputs import read_input

# If true, jobs read current reviews from the data directory's gold table, as of its last refresh.
# This avoids each job's largest shuffle: deduplicating the full log.
READ_GOLD = "spark.platewise.readGold"


def read_review_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "user_reviews_bronze")


def read_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_reviews(read_review_log(spark, data_dir))


def read_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_reviews = read_stored_reviews(spark, data_dir)
    return (
        stored_reviews if _should_read_gold(spark) else current_reviews(stored_reviews)
    )


def read_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table underlying the current reviews, for shuffle-free counting and sampling."""
    if _should_read_gold(spark):
        return read_table(spark, f"{data_dir}/reviews_gold", REVIEWS_SCHEMA)
    return read_review_log(spark, data_dir)


def read_menu_day_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current review counts by the menu join keys: restaurant and ``menu_date``."""
    stats = compute_daily_stats(read_current_reviews(spark, data_dir))
    return stats.withColumnRenamed("date", "menu_date").select(
        *MENU_DAY_KEYS, *COUNT_COLUMNS
    )


def read_menu_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "menus_bronze")


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    stop_words = read_input(spark, data_dir, "stop_words")
    return Lexicon(stop_words, read_input(spark, data_dir, "word_forms"))


def read_menu_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read open menus, partitioned for parallel text processing."""
    return use_all_cores(filter_open_menus(read_menu_log(spark, data_dir)))


def read_menu_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a ``word`` in an open menu."""
    return read_lexicon(spark, data_dir).words(read_menu_texts(spark, data_dir))


def read_menu_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open menus with their tokens in a ``words`` array column."""
    return read_lexicon(spark, data_dir).with_word_list(
        read_menu_texts(spark, data_dir)
    )


def get_hot_review_keys(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> HotKeys:
    """Return the review log's hot keys, scanning only the key columns."""
    return HotKeys(read_review_log(spark, data_dir).dropna(subset=keys), keys)


def get_hot_menu_keys(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> HotKeys:
    """Return the menu log's hot keys without scanning the menu text."""
    return HotKeys(read_menu_log(spark, data_dir).dropna(subset=keys), keys)


def _should_read_gold(spark: SparkSession) -> bool:
    return spark.conf.get(READ_GOLD, "false").lower() == "true"
