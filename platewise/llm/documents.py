"""Helpers for the documents table, and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    regexp_replace,
    split,
    struct,
    to_json,
    transform,
)

from platewise.operators.sizing import use_all_cores

# Word delimiters: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``.

    Keeps the row whose text sorts last, breaking ties on the other columns. The duplicate check
    reads only the ids, and full rows are shuffled only if it finds duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    n_rows, n_ids = docs.agg(count("doc_id"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return docs
    packed_rows = docs.select("doc_id", "text", struct("*").alias("row"))
    selected_row = max_by("row", struct("text", to_json("row"))).alias("row")
    return packed_rows.groupBy("doc_id").agg(selected_row).select("row.*")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_utf8_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as long, ``text`` as binary and ``extra_cols``, spread across all cores."""
    text = text_or_empty().cast("binary").alias("text")
    return use_all_cores(
        docs.select(col("doc_id").cast("long").alias("doc_id"), text, *extra_cols)
    )


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def split_words(text: Column) -> Column:
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "")


def collapse_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space. The regex skips single spaces, the common case."""
    return regexp_replace(
        text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))", " "
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]
