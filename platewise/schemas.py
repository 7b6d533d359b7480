"""Schemas and keys of the input tables. Timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

MENUS_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("menu_date", DateType())
    .add("menu_raw", StringType())
    .add("restaurant_name", StringType())
    .add("menu_timestamp", TimestampNTZType())
)

REVIEWS_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("user_id", LongType())
    .add("message_id", LongType())
    .add("reaction_type", StringType())
    .add("created_at", TimestampNTZType())
    .add("restaurant_name", StringType())
)

WORD_FORMS_SCHEMA = StructType().add("form", StringType()).add("lemma", StringType())

STOP_WORDS_SCHEMA = StructType().add("word", StringType())

INPUT_SCHEMAS = {
    "menus": MENUS_SCHEMA,
    "menus_bronze": MENUS_SCHEMA,
    "user_reactions": REVIEWS_SCHEMA,
    "user_reviews_bronze": REVIEWS_SCHEMA,
    "word_forms": WORD_FORMS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}

# Maps column names to their equivalents in the source database and tables copied from it.
SOURCE_COLUMN_NAMES = {"menu_date": "date", "menu_timestamp": "timestamp"}

# Composite keys that identify a record version in the bronze logs.
MENU_VERSION_KEY = ("id", "menu_timestamp")
REVIEW_VERSION_KEY = ("id", "created_at")

# Tie-breaker columns for review versions with the same timestamp, so results are deterministic
# regardless of read order.
REVIEW_TIE_BREAK = ("message_id", "user_id", "reaction_type", "restaurant_name")
