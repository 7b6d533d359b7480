"""Build an inverted index of segment signatures and select the posting lists each set must probe.

The index is built in two passes. The first indexes the exact subsets of all documents. Most
documents can allocate their whole allowance to subsets unique to them, which proves they have no
match. The second indexes the subsets and one-deletion neighborhoods of the remaining documents.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, inline, lit, xxhash64

from platewise.llm.arrays import (
    TextBlock,
    flatten_list_column,
    to_list_array,
    mix64,
    parent_indices,
    find_runs,
    iter_text_blocks,
)
from platewise.llm.bundles import BucketShuffle, choose_bucket_count, group_by_bucket
from platewise.llm.documents import total
from platewise.llm.jaccard.segments import (
    BandEntries,
    Segments,
    SimilarityConfig,
    allocate_allowances,
    partition_sets,
    empty_signature,
    build_shingle_sets,
)
from platewise.llm.postings import find_duplicate_postings

# Target number of shingles per index shard, and estimated number of signatures per shingle.
_SHINGLES_PER_SHARD = 150_000
_SIGNATURES_PER_SHINGLE = 2


class _InvertedIndex(NamedTuple):
    """Postings for a shard of sets. A key's lowest bit marks a deletion (1) or a subset (0)."""

    entries: BandEntries
    segments: Segments
    key: np.ndarray
    doc_id: np.ndarray
    segment: np.ndarray


def summarize_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_shingles``, the shingle set's ``digest`` and its band ``entries`` per document.

    In each entry, ``share`` is the minimum number of subsets a match must share in that ``band``.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, sizes = build_shingle_sets(block, similarity.width)
            entries, segments = partition_sets(hashes, sizes, similarity)
            min_shared = (
                np.bincount(segments.entry, minlength=len(entries.row)) - entries.reach
            )
            requirements = pa.StructArray.from_arrays(
                [entries.band, min_shared], ["band", "share"]
            )
            hashes_by_doc = np.split(hashes, np.cumsum(sizes)[:-1])
            columns = {
                "doc_id": block.rows["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    hashlib.sha256(doc_hashes).digest() for doc_hashes in hashes_by_doc
                ],
                "entries": to_list_array(
                    requirements, np.bincount(entries.row, minlength=len(sizes))
                ),
            }
            yield pa.record_batch(columns)

    entries_ddl = "entries array<struct<band: long, share: long>>"
    return texts.mapInArrow(
        summarize_partition,
        f"doc_id long, n_shingles long, digest binary, {entries_ddl}",
    )


def filter_candidate_sets(
    texts: DataFrame, summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the sets that share enough subsets with the rest of the corpus for a possible match."""

    def extract_subsets(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries, segments = partition_sets(
            *build_shingle_sets(block, similarity.width), similarity
        )
        return (
            segments.signature,
            entries.row[segments.entry],
            entries.band[segments.entry],
        )

    duplicate_postings = find_duplicate_postings(
        texts, extract_subsets, total(summaries, "n_shingles")
    )
    shared_counts = duplicate_postings.groupBy(
        "doc_id", col("tag").cast("long").alias("band")
    ).count()
    return (
        summaries.select("doc_id", "n_shingles", "digest", inline("entries"))
        .join(shared_counts, ["doc_id", "band"], "left")
        .filter(coalesce("count", lit(0)) >= col("share"))
        .select("doc_id", "n_shingles", "digest")
        .distinct()
    )


def with_size_limits(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``size_limit``, an upper bound on a match's size, and drop sets that cannot match.

    Only shingles that occur in at least two sets can be shared. Pages from the same template all
    collide in the index; this prunes those with too many unique shingles without comparing pairs.
    """

    def extract_shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, sizes = build_shingle_sets(block, similarity.width)
        return hashes, parent_indices(sizes), np.zeros_like(hashes)

    duplicate_postings = find_duplicate_postings(
        sets, extract_shingles, total(sets, "n_shingles")
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    return (
        sets.join(duplicate_postings.groupBy("doc_id").count(), "doc_id")
        .filter(col("count") * denominator >= col("n_shingles") * numerator)
        .selectExpr(
            *sets.columns,
            f"count * {denominator + numerator} DIV {numerator} - n_shingles AS size_limit",
        )
    )


def build_posting_lists(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a row per ``doc_id`` and posting ``list``, with a ``member`` flag and probe ``cost``.

    For each matching pair, the larger set probes a list containing the smaller. A list's id is a
    hash of its members, so the many identical lists shared by near duplicates collapse into one.
    ``centrality`` is high for a set whose subsets occur in many other sets.

    Each shard sends partial counts per signature to that signature's bucket and receives the
    totals. Neither side materializes a list, so even one containing a third of all sets costs at
    most one row per shard.
    """
    spark = sets.sparkSession
    n_shingles = total(sets, "n_shingles")
    count_fields = dict.fromkeys(("keys", "sizes", "names"), "long")
    n_buckets = choose_bucket_count(spark, _SIGNATURES_PER_SHINGLE * n_shingles)
    counts_shuffle = BucketShuffle(n_buckets, count_fields | {"shards": "long"})
    n_shards = choose_bucket_count(spark, n_shingles, _SHINGLES_PER_SHARD)
    totals_shuffle = BucketShuffle(
        n_shards, count_fields | {"twin_sizes": "long", "twin_names": "long"}
    )

    def group_by_shard() -> GroupedData:
        return group_by_bucket(sets, xxhash64("doc_id"), n_shards)

    def count_signatures(shard_sets: pa.Table) -> pa.Table:
        index = _build_index(shard_sets, similarity)
        shard_id = shard_sets["bucket"][0].as_py()
        keys, sizes, list_ids, _ = _sum_by_key(
            index.key, np.ones_like(index.key), _singleton_list_ids(index.doc_id)
        )
        bucket_ids = counts_shuffle.bucket_of(keys)
        shard_ids = np.full_like(keys, shard_id)
        return counts_shuffle.pack(
            shard_id,
            bucket_ids,
            keys=keys,
            sizes=sizes,
            names=list_ids,
            shards=shard_ids,
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        shard_ids, totals = _aggregate_list_totals(bucket)
        return totals_shuffle.pack(bucket["bucket"][0].as_py(), shard_ids, **totals)

    def plan_probes(shard_sets: pa.Table, totals: pa.Table) -> pa.Table:
        sizes = shard_sets.select(["doc_id", "n_shingles", "size_limit"])
        return _select_probes(_build_index(shard_sets, similarity), totals).join(
            sizes, "doc_id", use_threads=False
        )

    partial_counts = counts_shuffle.deliver(
        group_by_shard().applyInArrow(count_signatures, counts_shuffle.schema)
    )
    list_totals = totals_shuffle.deliver(
        partial_counts.applyInArrow(merge_counts, totals_shuffle.schema)
    )
    set_ddl = "doc_id long, n_shingles long, size_limit long, centrality double"
    schema = f"{set_ddl}, list long, member boolean, cost long"
    return group_by_shard().cogroup(list_totals).applyInArrow(plan_probes, schema)


def _singleton_list_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Return the ids of single-document posting lists. A longer list's id is the sum of these."""
    return mix64(doc_ids).view(np.int64)


def _build_index(sets: pa.Table, similarity: SimilarityConfig) -> _InvertedIndex:
    """Build the postings: subsets in segment order, then deletions, then fallback keys.

    Rarely, a small set's shingles hash to too few segments to hold its allowance. It then falls
    back to indexing the empty subset, which every entry in the band has as a deletion.
    """
    block = TextBlock.of(sets)
    entries, segments = partition_sets(
        *build_shingle_sets(block, similarity.width), similarity
    )
    shingle_segments = parent_indices(segments.size)
    deletable = np.flatnonzero(segments.size[shingle_segments] > 1)
    deletion_segments = shingle_segments[deletable]
    capacity = np.bincount(segments.entry, np.minimum(segments.size, 2))
    fallback_entries = np.flatnonzero(capacity <= entries.downward)
    empty_keys = empty_signature(entries.band).view(np.int64)
    deletions = segments.signature[deletion_segments] - segments.shingles[deletable]
    keys = [segments.signature.view(np.int64) & ~1, deletions.view(np.int64) | 1]
    keys += [empty_keys | 1, empty_keys[fallback_entries] & ~1]
    entry = [
        segments.entry,
        segments.entry[deletion_segments],
        np.arange(len(empty_keys)),
        fallback_entries,
    ]
    doc_id = block.doc_ids(entries.row[np.concatenate(entry)])
    segment = np.concatenate([np.arange(len(segments.size)), deletion_segments])
    return _InvertedIndex(entries, segments, np.concatenate(keys), doc_id, segment)


def _sum_by_key(
    keys: np.ndarray, sizes: np.ndarray, list_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, their summed sizes and list ids, and the inverse indices."""
    order = np.argsort(keys)
    run_starts, counts = find_runs(keys[order])
    inverse = np.empty_like(order)
    inverse[order] = parent_indices(counts)
    sums = (np.add.reduceat(values[order], run_starts) for values in (sizes, list_ids))
    return keys[order[run_starts]], *sums, inverse


def _aggregate_list_totals(
    bucket: pa.Table,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return destination shards and the posting list totals for their keys and those keys' twins.

    A subset key and a deletion key with the same signature are twins. Keys that cannot match
    another set are omitted.
    """
    keys, sizes, list_ids, inverse = _sum_by_key(
        *(flatten_list_column(bucket, c) for c in ("keys", "sizes", "names"))
    )
    is_deletion = keys & 1
    twin_idx = np.clip(np.arange(len(keys)) + 1 - 2 * is_deletion, 0, len(keys) - 1)
    has_twin = keys[twin_idx] == keys ^ 1
    can_match = (has_twin | ((is_deletion == 0) & (sizes > 1)))[inverse]
    columns = {"keys": keys, "sizes": sizes, "names": list_ids}
    columns |= {
        "twin_sizes": sizes[twin_idx] * has_twin,
        "twin_names": list_ids[twin_idx] * has_twin,
    }
    totals = {name: values[inverse[can_match]] for name, values in columns.items()}
    return flatten_list_column(bucket, "shards")[can_match], totals


def _select_probes(index: _InvertedIndex, totals: pa.Table) -> pa.Table:
    """Allocate each entry's allowance by posting list size and select the lists to probe."""
    totals_keys = flatten_list_column(totals, "keys")
    order = np.argsort(totals_keys)
    totals_idx = np.append(order, -1)[np.searchsorted(totals_keys[order], index.key)]
    has_totals = (totals_idx >= 0) & (
        np.append(totals_keys, 0)[totals_idx] == index.key
    )
    size, list_id, twin_size, twin_list_id = (
        np.append(flatten_list_column(totals, column), 0)[totals_idx] * has_totals
        for column in ("sizes", "names", "twin_sizes", "twin_names")
    )

    n_subsets = len(index.segments.size)
    n_segment_keys = len(index.segment)
    exact_matches = np.maximum(size[:n_subsets] - 1, 0)
    near_matches = np.bincount(index.segment, twin_size[:n_segment_keys])
    allowance = allocate_allowances(
        index.segments, index.entries.downward + 1, exact_matches, near_matches
    )
    cost = np.zeros_like(size)
    cost[:n_subsets] = exact_matches * (allowance > 0)
    twin_size[:n_segment_keys] *= allowance[index.segment] == 2

    row = index.entries.row[index.segments.entry]
    run_starts, counts = find_runs(row)
    centrality = np.add.reduceat(np.log1p(exact_matches), run_starts) / counts
    doc_centrality = pa.table(
        {"doc_id": index.doc_id[run_starts], "centrality": centrality}
    )
    is_probed = twin_size > 0
    columns = {
        "doc_id": np.concatenate([index.doc_id[has_totals], index.doc_id[is_probed]]),
        "list": np.concatenate([list_id[has_totals], twin_list_id[is_probed]]),
        "member": np.repeat([True, False], [has_totals.sum(), is_probed.sum()]),
        "cost": np.concatenate([cost[has_totals], twin_size[is_probed]]),
    }
    return (
        pa.table(columns)
        .group_by(["doc_id", "list"], use_threads=False)
        .aggregate([("member", "any"), ("cost", "sum")])
        .rename_columns(["doc_id", "list", "member", "cost"])
        .join(doc_centrality, "doc_id", use_threads=False)
    )
