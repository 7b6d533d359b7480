"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platewise.llm.definitions import load_sql_definition
from tests.support import assert_same_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "word",
    "mask",
    "digest",
    "kept",
    "count",
    "spans",
    "size",
    "shard",
    "a.b",
)

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "\0", "ÄÖ ß İ 😀"]
EDGE_CASE_TEXTS += ["one\u00a0word\u2003only", "a\x0bb\x0cc\rd\x1ce"]


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "su", "te", "ra", "pö", "ne", "Vi", "hu", "do", "by"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, deleted or inserted."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    texts: Iterable[str | None] | Mapping[int, str | None],
    **columns: list,
) -> DataFrame:
    """Create a documents DataFrame with optional extra string columns.

    Document IDs are the keys of ``texts`` if it is a mapping, and sequential from 0 otherwise.
    """
    texts = dict(texts if isinstance(texts, Mapping) else enumerate(texts))
    columns = {"text": list(texts.values()), "lang": None, "source": None} | columns
    string_arrays = {
        name: pa.array(values or [None] * len(texts), pa.string())
        for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(list(texts), pa.int64()), **string_arrays})
    )


def add_edge_cases(docs_df: DataFrame) -> DataFrame:
    """Add duplicate rows, copies with a null ID or null text, and conflicting column names."""
    other_columns = [name for name in docs_df.columns if name not in ("doc_id", "text")]
    subset_df = docs_df.filter("doc_id % 3 = 0")
    null_id_df = subset_df.selectExpr("bigint(null) AS doc_id", "text", *other_columns)
    null_text_df = subset_df.selectExpr(
        "doc_id", "string(null) AS text", *other_columns
    )
    combined_df = (
        docs_df.unionByName(subset_df)
        .unionByName(null_id_df)
        .unionByName(null_text_df)
        .coalesce(3)
    )
    return combined_df.selectExpr(
        "*", *(f"map('kept', 7) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = records(df)
    values_by_id = {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows), "a document has several rows"
    return values_by_id


def read_sample_documents(
    sample_data: Path, scale_factor: str = "sf0.001"
) -> list[dict]:
    return pq.read_table(sample_data / scale_factor / "documents.parquet").to_pylist()


def assert_matches_sql_definition(
    actual_df: DataFrame, report_name: str, data_dir: Path
) -> None:
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(load_sql_definition(report_name))
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
