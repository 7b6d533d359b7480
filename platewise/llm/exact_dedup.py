"""Exact deduplication by two-pass Bloom filtering.

The first pass hashes each text and builds a counting Bloom filter. The second probes it: a hash
seen only once is unique, so its row skips the shuffle. Only duplicate candidates are shuffled and
grouped by their full SHA-256, which also eliminates false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, sha2, unhex

from platewise.llm.bloom import BloomFilter, bloom_join
from platewise.llm.documents import (
    deduplicate_by_doc_id,
    collapse_whitespace,
    text_or_empty,
)
from platewise.llm.staging import stage_table
from platewise.operators.skew import HotKeys, lookup_join


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical text and mark the smallest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared after collapsing whitespace runs to one space, without trimming. Null and
    empty texts form one group. Rows with a null id are dropped, rows with the same id count once,
    and other columns are ignored.
    """
    return _find_exact_duplicates(deduplicate_by_doc_id(docs))


def drop_copies(docs: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = _find_exact_duplicates(docs).filter(~col("kept")).select("doc_id")
    return bloom_join(docs, duplicate_ids, "left_anti")


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    digest = unhex(sha2(collapse_whitespace(text_or_empty()), 256))
    hashed = stage_table(docs.select("doc_id", digest.alias("digest")))
    unique, candidates = BloomFilter.of_repeated_keys(hashed, "digest").split(hashed)
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(
        candidates, groups, ["digest"], hot_keys=HotKeys(hashed, ["digest"])
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
