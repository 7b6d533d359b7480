r"""Render conversations as training text with a loss mask, and parse that text back into turns.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``. In roles and texts, backslashes are
doubled and ``<|`` becomes ``<\|``. This escaping prevents marker injection and is fully reversible.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.operators.skew import HotKeys, reduce_per_key

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Conversations are split into sections of this many positions, which are formatted in parallel.
_POSITIONS_PER_SECTION = 1024

_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(records: DataFrame, part_chars: int = 1_000_000) -> DataFrame:
    """Render the output of ``normalize_turns`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Most conversations produce one row. Very long ones are split at turn boundaries into rows of
    about ``part_chars`` characters; concatenating them in ``part`` order gives the full text.
    ``loss_spans`` holds the ``start`` and ``end`` of each assistant message, as code point offsets
    into ``text``.

    Records are ordered by ``position``, nulls last, with ties broken by role and text. Duplicate
    records produce duplicate turns, and records without turns are skipped. All rows with a null
    ``conv_id`` form one conversation.
    """
    position = coalesce(col("position").cast("long"), lit(2**63 - 1))
    sectioned = records.select(
        "conv_id",
        position.alias("position"),
        floor(position / _POSITIONS_PER_SECTION).alias("section"),
        "turns",
    )
    section_window = Window.partitionBy("conv_id", "section")
    record_number = row_number().over(section_window.orderBy("position", "turns"))
    turns = sectioned.withColumn("record", record_number).select(
        "conv_id", "section", "record", posexplode("turns").alias("place", "turn")
    )

    role = replace(escape(col("turn.role")), lit("\n"), lit(r"\n"))
    turns = turns.withColumns(
        {
            "head": concat(lit(TURN_START), role, lit("\n")),
            "body": escape(col("turn.text")),
            "trained": col("turn.role") == TRAINED_ROLE,
        }
    )
    turn_length = length("head") + length("body") + len(TURN_END)
    offset = (
        F.sum(turn_length).over(section_window.orderBy("record", "place")) - turn_length
    )
    start = col("offset") + length("head")
    span = struct(start.alias("start"), (start + length("body")).alias("end"))
    rendered = struct("offset", concat("head", "body", lit(TURN_END)).alias("text"))

    def rebase_span(span: Column) -> Column:
        return struct(
            *((span[bound] - col("first")).alias(bound) for bound in ("start", "end"))
        )

    return (
        turns.withColumn("offset", offset)
        .groupBy("conv_id", "section", floor(col("offset") / part_chars).alias("piece"))
        .agg(
            F.min("offset").alias("first"),
            sort_array(collect_list(rendered)).alias("rendered"),
            sort_array(collect_list(when(col("trained"), span))).alias("spans"),
        )
        .select(
            "conv_id",
            struct("section", "piece").alias("part"),
            array_join("rendered.text", "").alias("text"),
            transform("spans", rebase_span).alias("loss_spans"),
        )
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    r"""Compute counts and checksums per formatted conversation, for validation against the source.

    ``turns_sha256`` covers ``role\ntext\n`` for all ``n_turns``; ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Hashing is sequential, so a conversation's parts
    stream through one task in order, without all being held in memory at once.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id"))
        rows = (
            {"conv_id": conv_id, **_audit_conversation(group)}
            for conv_id, group in conversations
        )
        while chunk := list(islice(rows, 1024)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(audit_partition, schema)


def format_and_audit(records: DataFrame) -> DataFrame:
    """Run ``format_conversations`` then ``audit_conversations``, shuffling most text only once.

    Most conversations are formatted and audited in the same task. Hot-key conversations are still
    formatted in sections, which are then combined for the audit.
    """
    records = records.select("conv_id", "position", "turns")
    hot_keys = HotKeys(records, ["conv_id"])
    return reduce_per_key(
        records, hot_keys, lambda df: audit_conversations(format_conversations(df))
    )


def escape(text: Column) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the original ``(role, text)`` pairs from formatted text."""
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        yield unescape(role), unescape(text)


def _audit_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in parse_turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
