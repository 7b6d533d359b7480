"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), for the texts of a single task.

A trigger is a short byte window whose rolling hash falls in a fixed range. A phrase runs from one
trigger to the end of the next, so identical text splits into identical phrases at any offset, and no
suffix of a phrase is a proper prefix of another. Two suffixes of the text are therefore ordered by
the suffixes of their first phrases and, if those are equal, by the phrases that follow.

Bytes are sorted only in the dictionary of distinct phrases, which is small for repetitive text.
"""

import numpy as np

from platewise.llm.arrays import GOLDEN_GAMMA, TextBlock, sliding_uint64_view, find_runs

TRIGGER_BYTES = 8
TRIGGER_SPACING = 16

# Masks selecting up to seven leading bytes of a big-endian integer, indexed by bytes remaining.
_LEADING_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * min(n_bytes, 7)) for n_bytes in range(9)], np.uint64
)


def find_triggers(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and row of each trigger that lies entirely within its text."""
    rolling_hashes = sliding_uint64_view(block.data) * GOLDEN_GAMMA
    starts = np.flatnonzero(
        rolling_hashes >= np.uint64(2**64 - 2**64 // TRIGGER_SPACING)
    )
    row = block.row_at(starts)
    in_bounds = starts + TRIGGER_BYTES <= block.ends[row]
    return starts[in_bounds], row[in_bounds]


def sort_suffixes(block: TextBlock, positions: np.ndarray) -> np.ndarray:
    """Return ``positions`` in lexicographic suffix order. Each suffix ends where its text ends."""
    is_start = np.zeros(len(block.data), bool)
    is_start[block.starts] = is_start[find_triggers(block)[0]] = True
    starts = np.flatnonzero(is_start)
    row = block.row_at(starts)
    is_last = np.diff(row, append=-1) != 0
    ends = np.where(is_last, block.ends[row], np.roll(starts, -1) + TRIGGER_BYTES)

    parse = _rank_slices(block.data, starts, ends - starts)
    next_suffix_rank = np.where(
        is_last, -1, np.roll(_rank_parse_suffixes(parse, row), -1)
    )

    # One occurrence of each phrase serves as its entry in the dictionary.
    entry_starts = np.empty_like(starts)
    entry_starts[parse] = starts
    phrase_at = np.cumsum(is_start, dtype=np.int32) - 1
    phrase = phrase_at[positions]
    dict_offsets = entry_starts[parse[phrase]] + positions - starts[phrase]
    rank_at = np.zeros(len(block.data), np.int32)
    rank_at[dict_offsets] = 1
    to_rank = np.flatnonzero(rank_at)
    rank_at[to_rank] = _rank_slices(
        block.data, to_rank, ends[phrase_at[to_rank]] - to_rank
    )

    sort_keys = (
        rank_at[dict_offsets].astype(np.int64) << 32 | next_suffix_rank[phrase] + 1
    )
    return positions[np.argsort(sort_keys)]


def _rank_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank each slice by the number of smaller slices, resolving ties seven bytes at a time."""
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        n_bytes = np.minimum(lengths[tied] - depth, 8)
        leading = (
            sliding_uint64_view(data)[starts[tied] + depth].byteswap()
            & _LEADING_BYTE_MASKS[n_bytes]
        )
        tied = _break_ties(ranks, tied, leading | n_bytes.astype(np.uint64))
        depth += 7
        tied = tied[lengths[tied] > depth]
    return ranks


def _rank_parse_suffixes(parse: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Rank the suffixes of each text's phrase sequence by prefix doubling."""
    run_starts, counts = find_runs(row)
    end = np.repeat(run_starts + counts, counts)
    ranks = parse.copy()
    tied = np.arange(len(parse))
    depth = 1
    while len(tied):
        next_ranks = np.where(
            tied + depth < end[tied], ranks.take(tied + depth, mode="clip"), -1
        )
        tied = _break_ties(ranks, tied, next_ranks)
        depth *= 2
        tied = tied[tied + depth <= end[tied]]
    return ranks


def _break_ties(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Refine the ranks of the ``tied`` items by ``keys``, in place. Return those still tied."""
    order = np.argsort(keys)
    order = order[
        np.sort(ranks[tied[order]] << 32 | np.arange(len(order))) & 0xFFFFFFFF
    ]
    tied, keys = tied[order], keys[order]
    old_ranks = ranks[tied]
    run_starts, counts = find_runs(old_ranks, keys)
    ranks[tied] = (
        old_ranks + np.repeat(run_starts, counts) - np.repeat(*find_runs(old_ranks))
    )
    return tied[np.repeat(counts > 1, counts)]
