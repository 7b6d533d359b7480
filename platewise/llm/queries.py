"""Report queries that run the operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from platewise.llm.documents import read_documents, text_or_empty
from platewise.llm.exact_dedup import find_exact_duplicates
from platewise.llm.jaccard import similar_groups
from platewise.llm.language_id import identify_languages, learn_profiles
from platewise.llm.mixing import TemperatureWeights, sample_mixture, classify_topic
from platewise.llm.packing import pack_pieces
from platewise.llm.quality_rules import evaluate_quality
from platewise.llm.secret_scan import DETECTORS, find_secrets_by_document
from platewise.llm.sharding import assign_shards
from platewise.llm.substring_dedup import remove_duplicate_substrings
from platewise.llm.tokenizing import default_tokenizer_path, tokenize_into_pieces

# Sample half of the tokens. Large sources and languages are downweighted more than large topics.
MIX_TARGETS = {
    "source": TemperatureWeights(0.5),
    "lang": TemperatureWeights(0.5),
    "topic": TemperatureWeights(0.8),
}
MIX_SAMPLE_FRACTION = 0.5


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return similar_groups(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality by length, repetition and per-source boilerplate."""
    return evaluate_quality(read_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced across sources, languages and topics."""
    topic = {"topic": classify_topic(text_or_empty())}
    return sample_mixture(
        read_documents(spark, data_dir), MIX_TARGETS, MIX_SAMPLE_FRACTION, topic
    )


def hilbert_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards balanced by bytes and clustered by language, source and length."""
    dimensions = ["lang", "source", octet_length("text")]
    return assign_shards(
        read_documents(spark, data_dir), shards, dimensions, "bytes"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 200-byte substrings."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remaining")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts of live secrets and widely copied examples.

    A base detector's span covers its full match, so an assignment's span starts at its keyword.
    """

    def expand_base_span(span: Column) -> Column:
        start = when(span["base"], span["match_start"]).otherwise(span["start"])
        return span.withField("start", start)

    def filter_spans(field: str, value: object) -> Column:
        return F.filter("spans", lambda span: span[field] == value)

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    scanned = find_secrets_by_document(read_documents(spark, data_dir))
    return scanned.withColumn(
        "spans", sort_array(transform("spans", expand_base_span))
    ).select(
        "doc_id",
        *(
            count_spans("kind", detector.kind)
            for detector in DETECTORS
            if detector.base
        ),
        sha2(format_spans(filter_spans("base", True)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 2048-token sequences, aiming for the fewest sequences."""
    return packing_plan(read_documents(spark, data_dir), tokenizer)


def packing_plan(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each piece's sequence assignment, with a checksum in place of its token IDs."""
    pieces = tokenize_into_pieces(docs, tokenizer or default_tokenizer_path())
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces).select(
        *pieces.columns,
        "sequence_id",
        "offset",
        "partition",
        "n_sequences",
        "lower_bound",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )
