"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is split into quantile buckets. Documents are sorted by the Hilbert index of their
buckets, which preserves locality in all dimensions, and then split into balanced, contiguous
shards. Each shard therefore covers a narrow range of every dimension.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    count,
    crc32,
    from_json,
    get,
    getbit,
    length,
    lit,
    struct,
    transform,
    when,
)

from platewise.llm.documents import deduplicate_by_doc_id, let, text_or_empty, total
from platewise.llm.staging import stage_table
from platewise.operators.skew import partition_by_range
from platewise.settings import SHUFFLE_PARTITIONS

# Per-document overhead in addition to the text: the ID and the length.
_RECORD_BYTES = 16


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[Column | str],
    balance_by: str = "bytes",
    bits: int = 6,
) -> DataFrame:
    """Assign each document to a shard and a slot within it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``curve_index``, ``shard`` and ``slot``.

    When balancing by ``rows``, shard row counts differ by at most one. When balancing by ``bytes``,
    each shard's size is within one document of the mean, so a huge document may leave the next
    shards empty. Slots start at 0 in each shard. Every dimension has ``2 ** bits`` buckets.

    Null text is treated as empty, and null dimension values sort first. Documents with the same
    Hilbert index are ordered by ``doc_id`` and may be split across shards. Rows with a null
    ``doc_id`` are dropped, duplicate IDs count once, and other columns are ignored.
    """
    points, index = _build_hilbert_points(deduplicate_by_doc_id(docs), dimensions, bits)
    return _split_into_shards(points, index, num_shards, balance_by)


def arrange_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[Column | str],
    balance_by: str = "bytes",
    bits: int = 6,
) -> DataFrame:
    """Repartition documents for writing, adding ``shard`` and ``slot`` as in ``assign_shards``.

    Existing columns with those names are replaced; all others are preserved. Each partition maps to
    one output file and holds a sorted, contiguous range of one shard's slots. The partition count
    is roughly the number of shuffle partitions, with at least one per shard.

    File boundaries are computed without the text. Each document then looks up its file from those
    boundaries, so the text is shuffled once, directly to the task that writes it.
    """
    docs = deduplicate_by_doc_id(docs)
    files_per_shard = math.ceil(
        SHUFFLE_PARTITIONS.get(docs.sparkSession) / max(num_shards, 1)
    )
    num_files = num_shards * files_per_shard
    points, index = _build_hilbert_points(docs, dimensions, bits)
    starts = _compute_file_starts(
        _split_into_shards(points, index, num_files, balance_by), files_per_shard
    )

    sort_key = array(index, col("doc_id").cast("long")).alias("place")
    start = get(starts, col("file"))
    row_number = F.row_number().over(Window.partitionBy("file").orderBy("place"))
    row = col("row").dropFields("shard", "slot").alias("row")
    return (
        docs.select("doc_id", struct("*").alias("row"), *dimensions)
        .toDF("doc_id", "row", *_dimension_column_names(dimensions))
        .select("row", sort_key)
        .withColumn(
            "file",
            let(col("place"), lambda key: _find_file_start(key, starts, num_files)),
        )
        .repartitionById(num_files, "file")
        .select(
            row,
            start["shard"].alias("shard"),
            (start["slot"] + row_number - 1).alias("slot"),
        )
        .select("row.*", "shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    docs: DataFrame,
    location: str,
    num_shards: int,
    dimensions: Sequence[str],
    balance_by: str = "bytes",
) -> DataFrame:
    """Write ``arrange_shards`` output as Parquet partitioned by ``shard`` and return a manifest.

    The manifest has each shard's document count (``documents``) and the min and max of each
    dimension. The write fails if ``location`` already exists.
    """
    sharded = arrange_shards(docs, num_shards, dimensions, balance_by)
    sharded.write.partitionBy("shard").parquet(location)
    min_max_stats = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    written = docs.sparkSession.read.schema(sharded.schema).parquet(location)
    return written.groupBy("shard").agg(count("*").alias("documents"), *min_max_stats)


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are below ``2 ** bits``.

    Uses Skilling's transform (2004). Starting at the most significant bit, each axis either
    reflects the first axis or swaps lower bits with it. Interleaving the resulting bits gives the
    Gray-coded index.
    """
    if not 0 < len(coords) * bits < 64:
        raise ValueError("the dimensions must have between 1 and 63 bits together")
    steps = lit(
        [[bit, axis] for bit in reversed(range(bits)) for axis in range(len(coords))]
    )

    def get_bit(point: Column, step: Column) -> Column:
        return getbit(get(point, step[1]), step[0]).cast("long")

    def rotate(point: Column, step: Column) -> Column:
        low_mask = call_function("shiftleft", lit(1).cast("long"), step[0]) - 1
        diff_bits = point[0].bitwiseXOR(get(point, step[1])).bitwiseAND(low_mask)

        def get_xor_mask(axis: Column) -> Column:
            reflect_mask = when(axis == 0, low_mask).otherwise(0)
            swap_mask = when((axis == 0) | (axis == step[1]), diff_bits).otherwise(0)
            return when(get_bit(point, step) == 1, reflect_mask).otherwise(swap_mask)

        return transform(
            point, lambda value, axis: value.bitwiseXOR(get_xor_mask(axis))
        )

    def decode_gray(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + get_bit(point, step).bitwiseXOR(index.bitwiseAND(1))

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(steps, array(*coords).cast("array<long>"), rotate, decode_gray)


def _dimension_column_names(dimensions: Sequence[Column | str]) -> list[str]:
    return [f"dimension_{i}" for i in range(len(dimensions))]


def _build_hilbert_points(
    docs: DataFrame, dimensions: Sequence[Column | str], bits: int
) -> tuple[DataFrame, Column]:
    """Return the documents as staged points without text, and their Hilbert index expression."""
    names = _dimension_column_names(dimensions)
    text = text_or_empty().cast("binary")
    size = length(text).cast("long") + _RECORD_BYTES
    points = docs.select("doc_id", size, crc32(text), *dimensions)
    points = stage_table(points.toDF("doc_id", "size", "text_crc32", *names))
    return points, hilbert_index(
        [_quantile_bucket(points, name, 2**bits) for name in names], bits
    )


def _split_into_shards(
    points: DataFrame, index: Column, num_shards: int, balance_by: str
) -> DataFrame:
    if balance_by not in ("bytes", "rows") or num_shards < 1:
        raise ValueError("the law must be bytes or rows, and there must be a shard")
    indexed = points.select("doc_id", "size", "text_crc32", index.alias("curve_index"))
    weights = {"bytes": col("size"), "rows": lit(1)}
    with_offsets = _with_prefix_sums(indexed, ["curve_index", "doc_id"], weights)
    shard = _weighted_bucket(
        col(balance_by),
        weights[balance_by],
        total(points, weights[balance_by]),
        num_shards,
    )
    sharded = stage_table(with_offsets.withColumn("shard", shard))

    shard_starts = sharded.groupBy("shard").agg(F.min("rows").alias("first"))
    slot = (col("rows") - col("first")).alias("slot")
    return sharded.join(broadcast(shard_starts), "shard").select(
        *indexed.columns, "shard", slot
    )


def _compute_file_starts(assignments: DataFrame, files_per_shard: int) -> Column:
    """Build a constant array of each non-empty file's first sort key, shard and slot.

    ``assignments`` maps documents to files through its ``shard`` column. One row per file is
    collected to the driver.
    """
    min_key = F.min(array("curve_index", col("doc_id").cast("long")))
    starts, shard_row_counts = [], Counter()
    for file_id, sort_key, num_rows in sorted(
        assignments.groupBy("shard").agg(min_key, count("*")).collect()
    ):
        shard = file_id // files_per_shard
        starts.append(
            {"place": sort_key, "shard": shard, "slot": shard_row_counts[shard]}
        )
        shard_row_counts[shard] += num_rows
    # Encode as JSON to send thousands of entries in a single call.
    schema = "array<struct<place: array<long>, shard: int, slot: long>>"
    return from_json(lit(json.dumps(starts)), schema)


def _find_file_start(sort_key: Column, starts: Column, num_files: int) -> Column:
    """Binary search for the index of the last file that starts at or before ``sort_key``.

    ``starts`` must have at most ``num_files`` entries.
    """

    def advance(i: Column, step: Column) -> Column:
        return when(get(starts, i + step)["place"] <= sort_key, i + step).otherwise(i)

    steps = lit([2**power for power in reversed(range(num_files.bit_length()))])
    return aggregate(steps, lit(0), advance)


def _quantile_bucket(points: DataFrame, dimension: str, num_buckets: int) -> Column:
    """Return each value's exact quantile bucket, collecting only the minimum of each bucket."""
    counts = points.groupBy(col(dimension).alias("value")).count()
    ranked = _with_prefix_sums(counts, ["value"], {"before": col("count")})
    bucket = _weighted_bucket(col("before"), col("count"), points.count(), num_buckets)
    boundaries = (
        ranked.filter(col("value").isNotNull()).groupBy(bucket).agg(F.min("value"))
    )
    boundaries = sorted(boundaries.collect())
    if not boundaries:
        return lit(0)
    bucket_ids, lower_bounds = map(list, zip(*boundaries, strict=True))
    lower_bounds = lit(lower_bounds).cast(f"array<{dict(points.dtypes)[dimension]}>")
    position = F.size(F.filter(lower_bounds, lambda bound: bound <= col(dimension)))
    return get(lit([0, *bucket_ids]), position)


def _weighted_bucket(
    offset: Column, weight: Column, total_weight: int, num_buckets: int
) -> Column:
    """Return the equal-width bucket of ``total_weight`` that contains the item's midpoint."""
    midpoint_x2 = (2 * offset + weight).cast("decimal(20, 0)")
    return call_function(
        "div", midpoint_x2 * num_buckets, lit(2 * max(total_weight, 1))
    ).cast("int")


def _with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum for each weight without moving all rows to a single partition.

    Rows are range-partitioned, and only the per-partition offsets are broadcast.
    """
    ranges = partition_by_range(df, order_by)
    sums = ranges.groupBy("_range").agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    range_window = Window.orderBy("_range")
    offsets = sums.select(
        "_range",
        struct(
            *((F.sum(n).over(range_window) - col(n)).alias(n) for n in weights)
        ).alias("_shift"),
    )
    row_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = [
        (col("_shift")[n] + F.sum(w).over(row_window) - w).alias(n)
        for n, w in weights.items()
    ]
    return ranges.join(broadcast(offsets), "_range").select(*df.columns, *prefix_sums)
