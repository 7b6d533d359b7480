"""Normalize JSON chat records from different dataset layouts into a common turn schema.

A record's fingerprint is a hash of its nested field paths, so a dataset has only a few distinct
fingerprints. Each is matched to the declared layout that covers the most paths, and that layout's
rules, compiled to Spark expressions, extract the roles and texts. All other paths are metadata.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from platewise.llm.documents import let


@dataclass(frozen=True)
class FixedRoleTurn:
    """Rule that extracts a single turn with a fixed role.

    The turn's text is the ``text`` and ``more`` fields joined by a blank line. An ``optional`` turn
    is omitted if its text is missing or empty.
    """

    role: str
    text: str
    more: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path this rule reads to whether it is required."""
        return {self.text: not self.optional} | (
            {self.more: False} if self.more else {}
        )

    def turns(self, record: Column) -> Column:
        parts = (nullif(_extract_text(record, path), lit("")) for path in self.paths())
        turns = array(_build_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Rule that extracts turns from messages with a role field.

    Messages are the elements of the array at ``each``, or the record itself if ``each`` is unset.
    """

    role: str
    text: str
    each: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        prefix = f"{self.each}[]." if self.each else ""
        return {prefix + self.role: True, prefix + self.text: True}

    def turns(self, record: Column) -> Column:
        def normalize_message(message: Column) -> Column:
            role = _extract_string(message, self.role)
            alias_cases = (
                when(role == alias, name) for alias, name in self.aliases.items()
            )
            return _build_turn(
                coalesce(*alias_cases, role), _extract_text(message, self.text)
            )

        if self.each:
            messages = try_variant_get(record, f"$.{self.each}", "array<variant>")
            return transform(messages, normalize_message)
        return array(normalize_message(record))


Layouts = Mapping[str, Sequence[FixedRoleTurn | MessageTurns]]

_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)

# Common layouts in public instruction datasets.
LAYOUTS: Layouts = {
    "turn": [MessageTurns("role", "text")],
    "message": [MessageTurns("role", "content")],
    "messages": [_SYSTEM_TURN, MessageTurns("role", "content", each="messages")],
    "speakers": [
        _SYSTEM_TURN,
        MessageTurns(
            "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", "input"),
        FixedRoleTurn("assistant", "output"),
    ],
    "completion": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ],
    "completion_messages": [
        _SYSTEM_TURN,
        MessageTurns("role", "content", each="prompt"),
        MessageTurns("role", "content", each="completion"),
    ],
    "response": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ],
    "question": [
        FixedRoleTurn("user", "question.text"),
        FixedRoleTurn("assistant", "answer.text"),
    ],
    "lone_prompt": [_SYSTEM_TURN, FixedRoleTurn("user", "prompt")],
    "lone_completion": [FixedRoleTurn("assistant", "completion")],
}


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Detect each record's layout and extract its turns.

    ``records`` has ``conv_id``, a ``position`` within the conversation, and the JSON ``record``,
    which may hold one turn or all of them. Returns one row per record with ``conv_id``,
    ``position``, ``fingerprint``, ``layout`` and ``turns``, an array of roles and texts in which
    nulls become empty strings.

    A layout matches if the record has all its required paths. The match covering the most paths is
    used, with ties broken by declaration order. Multi-part texts are joined with newlines.

    Null, malformed and unrecognized records are kept with null ``layout`` and ``turns`` so they can
    be counted. Duplicate rows are preserved. Other columns are ignored.
    """
    layouts_by_paths = _index_layouts_by_paths(layouts)

    @arrow_udf("fingerprint string, layout string")
    def detect_layout(texts: pa.Array) -> pa.Array:
        fingerprints, layout_cache = [], {}
        for paths in map(field_paths, texts.to_pylist()):
            fingerprints.append(digest := fingerprint(paths))
            if digest not in layout_cache:
                matches = filter(paths.issuperset, layouts_by_paths)
                layout_cache[digest] = layouts_by_paths.get(
                    max(matches, key=len, default=None)
                )
        layout_names = pa.array(
            [layout_cache[digest] for digest in fingerprints], pa.string()
        )
        columns = [pa.array(fingerprints, pa.string()), layout_names]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "layout"])

    def extract_turns(record: Column) -> Column:
        cases = (
            when(col("layout") == name, concat(*(rule.turns(record) for rule in rules)))
            for name, rules in layouts.items()
        )
        return when(record.isNotNull(), coalesce(*cases))

    return (
        records.select(
            "conv_id", "position", "record", detect_layout("record").alias("shape")
        )
        .select("conv_id", "position", "record", "shape.*")
        .withColumn("turns", let(try_parse_json("record"), extract_turns))
        .withColumn("layout", when(col("turns").isNotNull(), col("layout")))
        .drop("record")
    )


def count_records_by_layout(normalized: DataFrame) -> DataFrame:
    """Count the output rows of ``normalize_turns`` by ``fingerprint`` and ``layout``.

    ``records`` is the count and ``first`` identifies the first record. Rows with a null layout show
    which mappings are missing and where to find an example.
    """
    return normalized.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"),
        F.min(struct("conv_id", "position")).alias("first"),
    )


def field_paths(record: str | None) -> set[str]:
    """Return a JSON string's field paths, e.g. ``messages[].role``; empty if it is malformed."""

    def walk(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for key, child in value.items():
                yield (child_path := f"{path}.{key}" if path else key)
                yield from walk(child, child_path)
        elif isinstance(value, list):
            for child in value:
                yield from walk(child, f"{path}[]")

    try:
        return set(walk(json.loads(record or "null"), ""))
    except (ValueError, RecursionError):
        return set()


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _index_layouts_by_paths(layouts: Layouts) -> dict[frozenset[str], str]:
    """Map path sets to layout names, with one entry per combination of optional paths."""
    index: dict[frozenset[str], str] = {}
    for name, rules in layouts.items():
        paths = {
            path: required for rule in rules for path, required in rule.paths().items()
        }
        optional = [path for path in paths if not paths[path]]
        for count in range(len(optional) + 1):
            for omitted in combinations(optional, count):
                existing = index.setdefault(frozenset(paths.keys() - omitted), name)
                if existing != name:
                    raise ValueError(
                        f"the layouts {existing} and {name} cannot be told apart"
                    )
    return index


def _extract_string(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, f"$.{path}", "string"), lit(""))


def _extract_text(value: Column, path: str) -> Column:
    """Extract text from a string, or from an array of strings and objects with a ``text`` field.

    Non-text parts, such as images, are skipped.
    """

    def extract_part_text(part: Column) -> Column:
        string_case = when(schema_of_variant(part) == "STRING", part.cast("string"))
        return string_case.otherwise(try_variant_get(part, "$.text", "string"))

    parts = try_variant_get(value, f"$.{path}", "array<variant>")
    return coalesce(
        array_join(transform(parts, extract_part_text), "\n"),
        _extract_string(value, path),
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
