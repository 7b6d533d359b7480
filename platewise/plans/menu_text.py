"""Per-menu text processing: filtering, cleaning and tokenizing."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from platewise.functions import text
from platewise.functions.lemmas import Lemmatizer, load_ending_stripper
from platewise.operators.lexicon import Lexicon
from platewise.operators.menus import filter_open_menus
from platewise.plans.views import read_lexicon, read_menu_log, read_menu_texts
from platewise.schemas import WORD_FORMS_SCHEMA
from platewise.sources.inputs import read_input
from platewise.sources.parquet import read_parquet


def open_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the complete menus that contain text and whose restaurant was open."""
    return filter_open_menus(read_menu_log(spark, data_dir))


def menu_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each open menu's text and remove links, notes and special characters."""
    menus = read_menu_texts(spark, data_dir)
    return menus.withColumn("clean_text", text.clean_text("menu_raw")).drop("menu_raw")


def menu_clean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open menu's words without special characters, as an array and comma-separated."""
    return (
        read_menu_texts(spark, data_dir)
        .withColumn("words", text.clean_words("menu_raw"))
        .withColumn("words_joined", array_join("words", ","))
        .drop("menu_raw")
    )


def menu_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each open menu's lemmas, excluding numbers and general or domain-specific stop words."""
    menus = read_menu_texts(spark, data_dir)
    return read_lexicon(spark, data_dir).with_word_list(menus, "menus_tokenized")


def menu_tokens_user_lemmatizer(
    spark: SparkSession,
    data_dir: str,
    load_lemmatizer: Callable[[], Lemmatizer] = load_ending_stripper,
) -> DataFrame:
    """Tokenize open menus with a custom lemmatizer instead of the dictionary.

    ``load_lemmatizer`` is called once per task, so it can do expensive setup like loading a model.
    """
    empty_word_forms = read_parquet(spark, [], WORD_FORMS_SCHEMA)
    lexicon = Lexicon(read_input(spark, data_dir, "stop_words"), empty_word_forms)
    menus = read_menu_texts(spark, data_dir)
    return lexicon.with_lemmatized_list(menus, load_lemmatizer, "menus_tokenized").drop(
        "menu_raw"
    )


def menu_stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first open menu after each cleaning stage, to check the text rules manually."""
    first_menu = (
        open_menus(spark, data_dir)
        .orderBy("id", "menu_timestamp", "menu_date", "restaurant_name", "menu_raw")
        .limit(1)
    )
    preview_lexicon = replace(read_lexicon(spark, data_dir), house_words=())
    stages = {
        "raw": col("menu_raw"),
        **text.cleaning_stages("menu_raw"),
        "lemmas": array_join("lemmas", " "),
        "words": array_join(
            F.filter("lemmas", lambda lemma: text.is_content_word(lemma)), " "
        ),
    }
    return (
        preview_lexicon.with_word_list(first_menu, "lemmas")
        .select("id", *(column.alias(stage) for stage, column in stages.items()))
        .unpivot("id", list(stages), "stage", "stage_text")
        .select("stage", "id", "stage_text")
    )
