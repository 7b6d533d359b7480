"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the input schema, including any extra columns regardless of
their names.

All stages drop rows with a null ``doc_id``, deduplicate by ``doc_id``, process texts without
truncation, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.documents import read_documents, text_or_empty
from platewise.llm.exact_dedup import drop_copies
from platewise.llm.jaccard import drop_near_copies
from platewise.llm.language_id import filter_by_language_confidence, learn_profiles
from platewise.llm.mixing import classify_topic, mix_documents
from platewise.llm.queries import MIX_SAMPLE_FRACTION, MIX_TARGETS, packing_plan
from platewise.llm.staging import Workspace


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages in the corpus.

    Texts that are null, contain no letters or tie between two languages are also dropped. Documents
    with a null ``lang`` are excluded from training but still classified. If no document is
    labelled, the result is empty.
    """
    return filter_by_language_confidence(docs, learn_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest ``doc_id``. Null text is treated as empty."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_copies(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic weights.

    A null source or language is a separate category. Null and empty texts have zero weight and are
    sampled like the rest of their stratum. Sampling is keyed on ``doc_id``, so it is deterministic.
    """
    derived_columns = {"topic": classify_topic(text_or_empty())}
    return mix_documents(docs, MIX_TARGETS, MIX_SAMPLE_FRACTION, derived_columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a sequence.

    A null or empty text yields only the end token. Texts are split only if they exceed the sequence
    length. Chunks of equal length are packed in id order. Other columns are ignored.
    """
    return packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        # Packing materializes its chunks, so its result doesn't depend on the intermediate tables.
        return final_stage(spark, docs, sf_dir)
