"""Duplicate detection for large numbers of small hashes across a corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.llm.arrays import TextBlock, flatten_list_column, mix64, iter_text_blocks
from platewise.llm.bundles import ENTRIES_PER_BUCKET, BucketShuffle, choose_bucket_count

# Maps a block of texts to parallel arrays of hashes, source row indices and tags.
PostingsExtractor = Callable[[TextBlock], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_duplicate_postings(
    texts: DataFrame, extractor: PostingsExtractor, expected_count: float
) -> DataFrame:
    """Return the ``doc_id`` and ``tag`` of every posting whose hash occurs more than once.

    ``expected_count`` estimates the total number of postings. Only 32 bits are compared within a
    bucket, giving a false positive rate of about one in ten thousand. To avoid skew, each buffer
    flush sends a hash to its bucket only once, however common it is. Its remaining postings are
    flagged as known duplicates and spread across all buckets.
    """
    columns = {"key": "int", "doc_id": "long", "tag": "int", "known": "boolean"}
    shuffle = BucketShuffle(
        choose_bucket_count(texts.sparkSession, expected_count), columns
    )

    def flush(buffer: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
        hashes, doc_id, tag = map(np.concatenate, zip(*buffer, strict=True))
        is_duplicate, extra_indices = _find_duplicate_keys(hashes)
        bucket = shuffle.bucket_of(hashes)
        bucket[extra_indices] = shuffle.bucket_of(mix64(doc_id[extra_indices]))
        sender = mix64(doc_id[:1]).item()
        key = hashes.astype(np.int32)
        tag = tag.astype(np.int32)
        packed = shuffle.pack(
            sender, bucket, key=key, doc_id=doc_id, tag=tag, known=is_duplicate
        )
        return packed.to_batches()

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for block in iter_text_blocks(batches):
            hashes, rows, tags = extractor(block)
            buffer.append((hashes, block.doc_ids(rows), tags))
            size += len(hashes)
            if size >= ENTRIES_PER_BUCKET:
                yield from flush(buffer)
                buffer, size = [], 0
        if size:
            yield from flush(buffer)

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        is_duplicate = (
            flatten_list_column(bucket, "known")
            | _find_duplicate_keys(flatten_list_column(bucket, "key"))[0]
        )
        return pa.table(
            {
                name: flatten_list_column(bucket, name)[is_duplicate]
                for name in ("doc_id", "tag")
            }
        )

    # A posting's bucket depends on the other postings in its buffer, so sort the rows to keep
    # the assignment deterministic across task retries.
    packed = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_postings, shuffle.schema
    )
    return shuffle.deliver(packed).applyInArrow(
        select_duplicates, "doc_id long, tag int"
    )


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated keys, and the indices of all but one occurrence of each."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    pair_starts = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate, order[pair_starts + 1]
