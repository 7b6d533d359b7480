"""Vocabulary analysis across all menus: size, out-of-vocabulary tokens, trends and phrases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_distinct,
    lag,
    lower,
    month,
    when,
    year,
)

from platewise.functions.time import month_start
from platewise.operators.itemsets import find_frequent_itemsets
from platewise.operators.menus import filter_open_menus
from platewise.operators.skew import lookup_join
from platewise.operators.spelling import find_nearest_forms, split_compounds
from platewise.operators.words import count_bigrams, with_lift
from platewise.plans.views import (
    read_lexicon,
    read_menu_log,
    read_menu_texts,
    read_menu_word_lists,
    read_menu_words,
)
from platewise.sources.scratch import materialize


def menu_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of distinct words, word occurrences and open menus."""
    menu_count = (
        filter_open_menus(read_menu_log(spark, data_dir)).agg(count("*")).scalar()
    )
    return (
        read_menu_words(spark, data_dir)
        .agg(
            count_distinct("word").alias("vocabulary_size"),
            count("*").alias("total_words"),
        )
        .withColumn("menu_count", menu_count)
    )


def unknown_word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary tokens with their frequency, restaurant count and date range."""
    return (
        read_lexicon(spark, data_dir)
        .unknown_tokens(read_menu_texts(spark, data_dir))
        .groupBy("token")
        .agg(
            count("*").alias("frequency"),
            count_distinct("restaurant_name").alias("restaurant_count"),
            F.min("menu_date").alias("first_date"),
            F.max("menu_date").alias("last_date"),
        )
    )


def menu_spelling_corrections(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest dictionary form within ``max_distance`` edits of each unknown token.

    Ties are broken by highest frequency in the menus, then by code point order.
    """
    lexicon = read_lexicon(spark, data_dir)
    tokens = lexicon.tokens(read_menu_texts(spark, data_dir))
    counts = materialize(tokens.groupBy("token").agg(count("*").alias("frequency")))
    unknown_tokens = counts.join(
        lexicon.word_forms.toDF("token", "lemma"), "token", "left_anti"
    )
    forms = lexicon.word_forms.join(counts.toDF("form", "uses"), "form", "left").fillna(
        0
    )
    return find_nearest_forms(unknown_tokens, materialize(forms), max_distance).select(
        "token",
        "frequency",
        col("form").alias("suggested_form"),
        lower("lemma").alias("suggested_lemma"),
        "distance",
    )


def menu_compound_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split compound words into modifier and head to count dishes by head (e.g. soup)."""
    words = (
        read_menu_words(spark, data_dir)
        .groupBy("word")
        .agg(count("*").alias("frequency"))
    )
    dictionary = read_lexicon(spark, data_dir).word_forms
    compounds = materialize(split_compounds(materialize(words), dictionary))
    head_counts = compounds.groupBy("head").agg(
        F.sum("frequency").alias("head_frequency")
    )
    return lookup_join(compounds, head_counts, ["head"]).select(
        "word", "modifier", "head", "frequency", "head_frequency"
    )


def word_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate word usage by month to identify seasonal and new dishes."""
    monthly = materialize(
        read_menu_words(spark, data_dir)
        .groupBy("word", month_start("menu_date").alias("period"))
        .agg(
            count("*").alias("frequency"),
            count_distinct("restaurant_name").alias("restaurant_count"),
        )
    )
    # Safe to broadcast: one row per calendar month, regardless of input size.
    totals = broadcast(
        monthly.groupBy("period").agg(F.sum("frequency").alias("all_words"))
    )
    window = Window.partitionBy("word").orderBy("period")
    prev_period = lag("period").over(window)
    prev_count = when(
        prev_period == add_months("period", -1), lag("frequency").over(window)
    )
    return monthly.join(totals, "period").select(
        "word",
        year("period").alias("year"),
        month("period").alias("month"),
        "frequency",
        "restaurant_count",
        (col("frequency") / col("all_words")).alias("word_share"),
        prev_count.otherwise(0).alias("previous_frequency"),
        prev_period.isNull().alias("is_new"),
    )


def menu_word_pairs(
    spark: SparkSession, data_dir: str, min_frequency: int = 5
) -> DataFrame:
    """Return frequent bigrams, such as dish names, with their lift."""
    bigrams = with_lift(count_bigrams(read_menu_word_lists(spark, data_dir)))
    return bigrams.filter(col("frequency") >= min_frequency)


def frequent_word_sets(
    spark: SparkSession, data_dir: str, min_menus: int = 20, min_support: float = 0.005
) -> DataFrame:
    """Find frequent itemsets of two or three words that co-occur on a menu."""
    return find_frequent_itemsets(
        read_menu_word_lists(spark, data_dir), min_menus, min_support
    )
