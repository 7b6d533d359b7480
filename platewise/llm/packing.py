"""Best-fit bin packing of pieces into sequences, with lower bounds to check optimality.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing.
Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on the number of sequences a
partition needs. A partition that meets its bound is optimal and is left unchanged. Those with an
optimality gap are grouped, and each group repacks the pieces of its unfilled sequences together.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from platewise.llm.staging import Workspace, stage_table

# Maximum order of the step functions used to compute the lower bound.
_NUM_STEP_FUNCTIONS = 20

_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, length long, "
    "partition long, sequence long, offset long, n_sequences long, lower_bound long"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 20_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id``, ``offset`` and per-partition bounds.

    ``pieces`` must have a ``length`` of 1 to ``capacity`` for each ``doc_id`` and ``piece``; any
    other length raises an error. Each row also gets its ``partition``, with that partition's
    ``n_sequences`` and ``lower_bound``. Partitions above their bound are repacked until a round
    saves no sequences, at most ``max_repack_rounds`` times. Ties in length are broken by ``doc_id``
    and ``piece``, so the result doesn't depend on row order. Other columns are preserved unless
    their names collide with the new ones.
    """
    pieces = stage_table(pieces)
    n_partitions = max(math.ceil(pieces.count() / partition_pieces), 1)

    def pack_partition(table: pa.Table) -> pa.Table:
        table = _sort_longest_first(table)
        sequence, offset = pack_best_fit(table["length"].to_numpy(), capacity)
        return _with_packing_bounds(
            table, table["partition"].to_numpy(), sequence, offset, capacity
        )

    def repack_group(group: pa.Table) -> pa.Table:
        return _repack_unfilled_sequences(
            _sort_longest_first(group.drop_columns("group")), capacity
        )

    with Workspace(pieces.sparkSession) as workspace:
        lengths = pieces.selectExpr("bigint(doc_id)", "int(piece)", "bigint(length)")
        partition = pmod(xxhash64("doc_id", "piece"), lit(n_partitions))
        partitioned = lengths.withColumn("partition", partition).groupBy("partition")
        packed = workspace.materialize(
            partitioned.applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
        )
        has_gap, prev_n_sequences = col("n_sequences") > col("lower_bound"), math.inf
        for round_idx in range(max_repack_rounds):
            sequence_starts = packed.filter(col("offset") == 0)
            counts = count("*"), count_if(has_gap & (col("sequence") == 0))
            n_sequences, n_with_gap = sequence_starts.agg(*counts).first()
            if n_with_gap < 2 or n_sequences == prev_n_sequences:
                break
            group = pmod(xxhash64("partition", lit(round_idx)), lit(n_with_gap // 2))
            grouped = packed.filter(has_gap).withColumn("group", group).groupBy("group")
            repacked = packed.filter(~has_gap).unionByName(
                grouped.applyInArrow(repack_group, _PLACEMENT_SCHEMA)
            )
            packed, prev_n_sequences = workspace.materialize(repacked), n_sequences
        sequence_id = col("sequence") * n_partitions + col("partition")
        packed = stage_table(
            packed.withColumn("sequence_id", sequence_id).drop("length", "sequence")
        )
    return pieces.drop(*packed.columns[2:]).join(packed, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``token_ids`` and per-piece ``doc_ids`` and ``lengths``.

    A trainer needs the lengths to mask attention across document boundaries.
    """
    piece = struct(
        "offset", "doc_id", "length", col("token_ids").cast("string").alias("ids")
    )
    sorted_pieces = sort_array(collect_list(piece)).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            array_join("pieces.ids", "").cast("binary").alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign items in order to the tightest-fitting sequence. Return their sequences and offsets."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every length must be between 1 and {capacity}")
    sequences_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some sequence has exactly r tokens of free space.
    space_mask, n_sequences, placements = 0, 0, []
    for length in lengths.tolist():
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            sequence = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            sequence = n_sequences
            n_sequences = n_sequences + 1
        placements.append((sequence, capacity - free_space))
        sequences_by_space[free_space - length].append(sequence)
        space_mask |= 1 << (free_space - length)
    sequences, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return sequences, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    Lengths that fit together still fit after a dual feasible function is applied to them, so their
    mapped sum also gives a bound. Each function is combined with every threshold: lengths below it
    count as zero, and lengths above ``capacity - threshold`` count as a full sequence.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    threshold = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - threshold]
    bound = 0
    for mapped in _dual_feasible_functions(capacity):
        prefix_sums = np.cumsum(counts * mapped)
        medium_sum = prefix_sums[capacity - threshold] - prefix_sums[threshold - 1]
        bound = max(bound, int((n_large - (-medium_sum // mapped[capacity])).max()))
    return bound


def _dual_feasible_functions(capacity: int) -> Iterator[np.ndarray]:
    """Yield the identity and step functions as lookup tables by length, scaled to integers."""
    length = np.arange(capacity + 1)
    yield length
    for order in range(1, _NUM_STEP_FUNCTIONS + 1):
        step, remainder = np.divmod((order + 1) * length, capacity)
        yield np.where(remainder == 0, order * length, step * capacity)


def _sort_longest_first(pieces: pa.Table) -> pa.Table:
    tie_breakers = [("doc_id", "ascending"), ("piece", "ascending")]
    return pieces.sort_by([("length", "descending"), *tie_breakers])


def _repack_unfilled_sequences(group: pa.Table, capacity: int) -> pa.Table:
    """Repack unfilled sequences across the group's partitions, if that reduces their count."""
    length, partition, sequence, offset = (
        group[name].to_numpy().copy()
        for name in ("length", "partition", "sequence", "offset")
    )
    partitions, partition_idx = np.unique(partition, return_inverse=True)
    old_ids = sequence * len(partitions) + partition_idx
    unfilled = np.bincount(old_ids, length)[old_ids] < capacity
    new_ids, offset[unfilled] = pack_best_fit(length[unfilled], capacity)
    if len(np.unique(new_ids)) >= len(np.unique(old_ids[unfilled])):
        return group
    partition[unfilled], sequence[unfilled] = (
        partitions[new_ids % len(partitions)],
        len(group) + new_ids,
    )
    return _with_packing_bounds(group, partition, sequence, offset, capacity)


def _with_packing_bounds(
    pieces: pa.Table,
    partition: np.ndarray,
    sequence: np.ndarray,
    offset: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Renumber each partition's sequences from 0, and add its sequence count and lower bound."""
    renumbered, counts, bounds = (np.empty(len(pieces), np.int64) for _ in range(3))
    for mask in (partition == partition_id for partition_id in np.unique(partition)):
        unique_sequences, renumbered[mask] = np.unique(
            sequence[mask], return_inverse=True
        )
        counts[mask] = len(unique_sequences)
        bounds[mask] = lower_bound(pieces["length"].to_numpy()[mask], capacity)
    columns = {name: pieces[name] for name in ("doc_id", "piece", "length")}
    columns |= {"partition": partition, "sequence": renumbered, "offset": offset}
    return pa.table(columns | {"n_sequences": counts, "lower_bound": bounds})
