"""Jobs that produce training datasets. See ``queries`` for reports on the data."""

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.documents import WHITESPACE_CHARS, read_documents, text_or_empty
from platewise.llm.exact_dedup import drop_copies
from platewise.llm.jaccard import drop_near_copies
from platewise.llm.packing import assemble_sequences, pack_pieces
from platewise.llm.quality_rules import clean_documents
from platewise.llm.secret_scan import redact_secrets
from platewise.llm.staging import Workspace, stage_table
from platewise.llm.substring_dedup import strip_repeats
from platewise.llm.tokenizing import default_tokenizer_path, tokenize_into_pieces

# Deduplicate first. Otherwise lines in duplicate documents would look like boilerplate, their
# secrets like well-known examples, and substring deduplication would remove the original too.
_CLEANING_STEPS = (
    drop_copies,
    drop_near_copies,
    redact_secrets,
    clean_documents,
    strip_repeats,
)


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates, live secrets, boilerplate, low-quality texts and repeated passages."""
    docs = read_documents(spark, data_dir)
    with Workspace(spark) as workspace:
        for step in _CLEANING_STEPS:
            docs = workspace.materialize(step(docs))
        return stage_table(docs.filter(text_or_empty().rlike(f"[^{WHITESPACE_CHARS}]")))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 token ids."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), default_tokenizer_path()
    )
    return assemble_sequences(pack_pieces(pieces))
