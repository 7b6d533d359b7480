"""Exact substring deduplication using suffix arrays over a prefix-free parse.

1. Parse all texts into phrases and count the phrases across the corpus. A window that contains a
   unique phrase is itself unique and is pruned. The remaining windows are duplicate candidates.
2. Partition the candidates by minimizer, so that identical windows land in the same bucket.
   Adjacent windows usually share a minimizer and are shuffled together as one excerpt. Identical
   excerpts are deduplicated.
3. Suffix-sort each bucket of excerpts using the suffix arrays of its dictionary and its parse.
   Identical windows are then adjacent, and are compared byte by byte.

These hashes only prune and partition. A collision can add work, but cannot remove a byte.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from platewise.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    sliding_uint64_view,
    flatten_list_column,
    hash_slices,
    list_lengths,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    iter_text_blocks,
)
from platewise.llm.bloom import bloom_join
from platewise.llm.bundles import choose_bucket_count, group_by_bucket
from platewise.llm.documents import deduplicate_by_doc_id, let, total, select_utf8_texts
from platewise.llm.postings import find_duplicate_postings
from platewise.llm.prefix_free import (
    TRIGGER_BYTES,
    TRIGGER_SPACING,
    sort_suffixes,
    find_triggers,
)
from platewise.llm.staging import Workspace
from platewise.operators.skew import lookup_join

# Target number of windows per sort bucket. A minimizer with more windows is handled as a hot key.
BUCKET_WINDOWS = 250_000

# Shorter phrases recur by chance, so they are not counted or used for pruning.
_MIN_PHRASE_BYTES = 16

# Number of bytes hashed for a minimizer, and the maximum number of windows per excerpt.
_MINIMIZER_BYTES = 32
_WINDOWS_PER_EXCERPT = 256


def remove_duplicate_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, removed ``spans`` and ``remaining`` bytes for each document.

    A UTF-8 byte is removed if it lies in a substring of ``length`` bytes that also occurs at
    another position, in the same document or another. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. Spans are maximal ranges with
    ``start`` and ``end``. They may split a character; use ``strip_repeats`` to avoid that.

    Null texts, empty texts and texts shorter than ``length`` have nothing removed. Rows with a null
    id are dropped. Rows are deduplicated by id first, so a repeated id does not count as duplicate
    text. Other columns are ignored.
    """
    texts = select_utf8_texts(deduplicate_by_doc_id(docs))
    rows = _with_duplicate_spans(texts, texts, length)
    rows = rows.withColumn("spans", coalesce("spans", array()))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        let(col("text"), lambda text: _remove_spans(text, col("spans"))).alias(
            "remaining"
        ),
    )


def strip_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove duplicate substrings from each document's text, preserving all other columns.

    Spans are expanded to character boundaries. A fully duplicated text becomes empty, and a null
    text stays null. See ``remove_duplicate_substrings`` for the matching rules and edge cases.
    """
    docs = deduplicate_by_doc_id(docs)
    rows = _with_duplicate_spans(
        docs.select("doc_id", struct("*").alias("row")), select_utf8_texts(docs), length
    )

    def strip_spans(text: Column) -> Column:
        def align_span(span: Column) -> Column:
            start = _align_to_utf8_boundary(text, span["start"], -1).alias("start")
            return struct(
                start, _align_to_utf8_boundary(text, span["end"], 1).alias("end")
            )

        return _remove_spans(text, transform("spans", align_span)).cast("string")

    text = when(
        col("spans").isNotNull(), let(col("row.text").cast("binary"), strip_spans)
    )
    row = col("row").withField("text", text.otherwise(col("row.text")))
    return rows.select(row.alias("row")).select("row.*")


def _with_duplicate_spans(rows: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add the duplicate ``spans`` found in ``texts`` to ``rows``, or null where there are none."""
    if length < _MINIMIZER_BYTES:
        raise ValueError(f"the length must be at least {_MINIMIZER_BYTES}")
    with Workspace(texts.sparkSession) as workspace:
        excerpts = workspace.materialize(
            _build_candidate_excerpts(texts, length, workspace)
        )
        unique_windows = _find_unique_windows(excerpts, length, workspace)
        return bloom_join(
            rows, _build_duplicate_spans(excerpts, unique_windows, length), "left"
        )


def _find_eligible_phrases(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts, ends and row indices of trigger-delimited phrases long enough to count."""
    triggers, row_idx = find_triggers(block)
    starts = triggers[:-1]
    ends = triggers[1:] + TRIGGER_BYTES
    is_eligible = (row_idx[:-1] == row_idx[1:]) & (ends - starts >= _MIN_PHRASE_BYTES)
    return starts[is_eligible], ends[is_eligible], row_idx[:-1][is_eligible]


def _build_candidate_excerpts(
    texts: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return duplicate candidates as runs of ``windows`` from ``start`` that share a ``route``."""

    def hash_phrases(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, row_idx = _find_eligible_phrases(block)
        return (
            hash_slices(block.data, starts, ends - starts),
            row_idx,
            starts - block.starts[row_idx],
        )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            run_starts, counts = _find_candidate_windows(block, length)
            if len(run_starts):
                yield _split_into_excerpts(block, run_starts, counts, length)

    estimated_phrases = total(texts, F.length("text")) / TRIGGER_SPACING
    duplicate_offsets = workspace.join_side(
        find_duplicate_postings(texts, hash_phrases, estimated_phrases)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("tag").alias("repeated"))
    )
    schema = "doc_id long, start long, windows long, route long, text binary"
    return texts.join(duplicate_offsets, "doc_id", "left").mapInArrow(
        extract_excerpts, schema
    )


def _find_candidate_windows(
    block: TextBlock, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and window count of each run of windows that contain no unique phrase."""
    starts, ends, _ = _find_eligible_phrases(block)
    text_starts = np.repeat(block.starts, list_lengths(block.rows, "repeated"))
    is_duplicate = np.zeros(len(block.data), bool)
    is_duplicate[text_starts + flatten_list_column(block.rows, "repeated")] = True
    is_unique = ~is_duplicate[starts]
    # Also exclude windows that contain the separator between two texts.
    starts = np.sort(np.concatenate([[-1], starts[is_unique], block.ends]))
    ends = np.sort(np.concatenate([ends[is_unique], block.ends + 1]))
    counts = np.minimum(starts[1:], ends - 1 - length) - starts[:-1]
    return starts[:-1][counts > 0] + 1, counts[counts > 0]


def _split_into_excerpts(
    block: TextBlock, run_starts: np.ndarray, counts: np.ndarray, length: int
) -> pa.RecordBatch:
    run_bytes = counts + length - 1
    minimizers = _compute_minimizers(
        block.data[concat_ranges(run_starts, run_bytes)], length
    )
    minimizers = minimizers[concat_ranges(np.cumsum(run_bytes) - run_bytes, counts)]
    minimizer_run_lengths = find_runs(parent_indices(counts), minimizers)[1]
    splits = np.flatnonzero(
        concat_ranges(0, minimizer_run_lengths) % _WINDOWS_PER_EXCERPT == 0
    )
    starts = concat_ranges(run_starts, counts)[splits]
    window_counts = np.diff(splits, append=len(minimizers))
    row_idx = block.row_at(starts)
    data = block.data.tobytes()
    byte_ranges = zip(
        starts.tolist(), (starts + window_counts + length - 1).tolist(), strict=True
    )
    columns = {
        "doc_id": block.doc_ids(row_idx),
        "start": starts - block.starts[row_idx],
        "windows": window_counts,
        "route": mix64(minimizers[splits]).view(np.int64),
        "text": [data[start:end] for start, end in byte_ranges],
    }
    return pa.record_batch(columns)


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of ``_MINIMIZER_BYTES`` bytes."""
    hashes = mix64(sliding_uint64_view(data))
    covered_bytes = 8
    while covered_bytes < _MINIMIZER_BYTES:
        hashes = hashes[:-covered_bytes] * GOLDEN_GAMMA ^ hashes[covered_bytes:]
        covered_bytes *= 2
    while covered_bytes < length:
        step = min(covered_bytes - _MINIMIZER_BYTES + 1, length - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes


def _find_unique_windows(
    excerpts: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return the runs of candidate windows that occur exactly once."""
    distinct_excerpts = workspace.materialize(
        excerpts.groupBy("route", "text").agg(
            count("*").alias("copies"),
            *(F.min(name).alias(name) for name in ("doc_id", "start", "windows")),
        )
    )
    route_sizes = distinct_excerpts.groupBy("route").agg(
        F.sum("windows").alias("windows")
    )
    skewed_routes = workspace.materialize(
        route_sizes.filter(col("windows") > BUCKET_WINDOWS).select("route")
    )
    num_buckets = choose_bucket_count(
        excerpts.sparkSession, total(distinct_excerpts, "windows"), BUCKET_WINDOWS
    )

    def find_unique(bucket: pa.Table) -> pa.Table:
        return _find_unique_by_suffix_order(TextBlock.of(bucket), length)

    regular_excerpts = lookup_join(
        distinct_excerpts, skewed_routes, ["route"], "left_anti"
    )
    schema = "doc_id long, start long, windows long"
    unique_windows = group_by_bucket(
        regular_excerpts, col("route"), num_buckets
    ).applyInArrow(find_unique, schema)
    skewed_excerpts = lookup_join(
        distinct_excerpts, skewed_routes, ["route"], "left_semi"
    )
    return unique_windows.unionByName(
        _find_unique_in_skewed_routes(skewed_excerpts, length)
    )


def _find_unique_by_suffix_order(excerpts: TextBlock, length: int) -> pa.Table:
    """Return the windows of single-copy excerpts that match neither neighbour in suffix order."""
    counts = excerpts.rows["windows"].to_numpy()
    positions = concat_ranges(excerpts.starts, counts)
    row_idx = parent_indices(counts)
    sorted_positions = sort_suffixes(excerpts, positions)
    windows = sliding_window_view(excerpts.data, length)
    is_duplicate = np.zeros(len(excerpts.data), bool)
    batch_size = 2**20 // length + 1
    for offset in range(0, len(sorted_positions), batch_size):
        batch_positions = sorted_positions[offset : offset + batch_size + 1]
        batch_windows = windows[batch_positions]
        matches = np.flatnonzero((batch_windows[1:] == batch_windows[:-1]).all(axis=1))
        is_duplicate[batch_positions[matches]] = is_duplicate[
            batch_positions[matches + 1]
        ] = True

    is_unique = (
        ~is_duplicate[positions] & (excerpts.rows["copies"].to_numpy() == 1)[row_idx]
    )
    positions = positions[is_unique]
    row_idx = row_idx[is_unique]
    run_starts, run_lengths = find_runs(positions - np.arange(len(positions)))
    positions = positions[run_starts]
    row_idx = row_idx[run_starts]
    starts = (
        excerpts.rows["start"].to_numpy()[row_idx]
        + positions
        - excerpts.starts[row_idx]
    )
    return pa.table(
        {"doc_id": excerpts.doc_ids(row_idx), "start": starts, "windows": run_lengths}
    )


def _find_unique_in_skewed_routes(excerpts: DataFrame, length: int) -> DataFrame:
    """Return the unique windows of skewed routes, such as the boundary of a very common passage.

    Windows are grouped by their own SHA-256 digest, which distributes them evenly and lets partial
    aggregation combine duplicates before the shuffle.
    """
    shift = explode(sequence(lit(0), col("windows") - 1))
    window = substring("text", (col("shift") + 1).cast("int"), length)
    return (
        excerpts.repartition("doc_id", "start")
        .withColumn("shift", shift)
        .groupBy(unhex(sha2(window, 256)))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(col("start") + col("shift")).alias("start"),
            F.sum("copies").alias("windows"),
        )
        .filter(col("windows") == 1)
        .select("doc_id", "start", "windows")
    )


def _build_duplicate_spans(
    candidates: DataFrame, unique_windows: DataFrame, length: int
) -> DataFrame:
    """Merge non-unique candidate windows into byte spans, for each document that has any."""

    def to_boundary_events(windows: DataFrame, weight: int) -> DataFrame:
        start_event = struct(col("start").alias("at"), lit(weight).alias("step"))
        end_event = struct(
            (col("start") + col("windows")).alias("at"), lit(-weight).alias("step")
        )
        return windows.select("doc_id", inline(array(start_event, end_event)))

    doc_window = Window.partitionBy("doc_id").orderBy("at")
    continues_span = lag("end").over(doc_window) >= col("at")
    return (
        to_boundary_events(candidates, 1)
        .union(to_boundary_events(unique_windows, -1))
        .withColumns(
            {
                "depth": F.sum("step").over(doc_window),
                "end": lead("at").over(doc_window) + (length - 1),
            }
        )
        .filter((col("depth") > 0) & (col("end") >= col("at") + length))
        .withColumn(
            "span", F.sum(when(continues_span, 0).otherwise(1)).over(doc_window)
        )
        .groupBy("doc_id", "span")
        .agg(F.min("at").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _align_to_utf8_boundary(text: Column, offset: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the given ``direction``."""

    def boundary_or_null(position: Column) -> Column:
        byte = substring(text, (position + 1).cast("int"), 1)
        return when(~byte.between(lit(b"\x80"), lit(b"\xbf")), position)

    return coalesce(
        *(boundary_or_null(offset + direction * step) for step in range(4)), offset
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``. Casts between binary and string are lossless."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(text)))

    def slice_text(start: Column, end: Column) -> Column:
        return substring(text, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    return array_join(zip_with(starts, ends, slice_text), "").cast("binary")
