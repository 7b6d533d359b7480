"""Blocked Bloom filters as DataFrames, which let most rows of a large table skip a shuffle.

A key picks one 64-bit word of the filter, and one bit in each quarter of that word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from platewise.llm.documents import total
from platewise.llm.staging import Workspace, stage_table
from platewise.operators.sizing import is_small

# At most about three in a hundred other keys then pass the filter by mistake.
_KEYS_PER_WORD = 8

# The counting filter is never broadcast, so it can be roomier.
_KEYS_PER_COUNTING_WORD = 2

# The largest filter: some 170 MB as a hash table. Given more keys than suit it, it fills up and
# rules out fewer rows, but it never misses a key.
MAX_WORDS = 2**22

_LANE_OFFSETS = range(0, 64, 16)


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``size`` words over the column ``key``. ``words`` holds those with bits set."""

    key: str
    size: int
    words: DataFrame

    @classmethod
    def of_keys(cls, rows: DataFrame, key: str) -> BloomFilter:
        """A filter that holds every key of ``rows``."""
        return cls._folded(
            key, rows.select(xxhash64(key).alias("word"), _bit_mask(key))
        )

    @classmethod
    def of_repeated_keys(cls, rows: DataFrame, key: str) -> BloomFilter:
        """A filter that holds every key that more than one of ``rows`` has.

        Each task fills a counting filter, the filters are merged word by word, and the bits that
        may have been hit twice remain. A key's copies therefore leave a task as one word. What
        remains is sparse, and folds into a filter whose size follows the repeated keys alone.
        """
        size = _required_word_count(rows.count(), _KEYS_PER_COUNTING_WORD)
        counted = rows.select(_word_index(key, size), _bit_mask(key)).groupBy("word")
        hit_twice = _collision_mask(bit_or("mask"), bit_xor("mask"), count("*")).alias(
            "mask"
        )
        can_match = (
            least(*(_count_lane_bits(col("mask"), low) for low in _LANE_OFFSETS)) > 0
        )
        return cls._folded(key, stage_table(counted.agg(hit_twice).filter(can_match)))

    @classmethod
    def _folded(cls, key: str, masks: DataFrame) -> BloomFilter:
        """Lay the words of a larger filter over each other. Sizes are powers of two for this."""
        keys = total(masks, bit_count("mask")) // len(_LANE_OFFSETS)
        size = min(_required_word_count(keys, _KEYS_PER_WORD), MAX_WORDS)
        words = masks.groupBy(pmod("word", lit(size)).alias("word"))
        return cls(key, size, stage_table(words.agg(bit_or("mask").alias("bits"))))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose key is certainly not in the filter, and the others, without a shuffle."""
        row = struct("*").alias("row")
        probed = rows.select(row, _word_index(self.key, self.size), _bit_mask(self.key))
        probed = probed.join(broadcast(self.words), "word", "left")
        hit = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        return probed.filter(~hit).select("row.*"), probed.filter(hit).select("row.*")


def bloom_join(docs: DataFrame, few: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` to a table about a minority of ``docs``, and shuffle only those.

    ``how`` is inner, left, left_semi or left_anti. ``few`` is stored first, and is itself broadcast
    if it turns out small.
    """
    few = Workspace(few.sparkSession).join_side(few)
    if is_small(few):
        rows = docs.select("doc_id", struct("*").alias("row"))
        joined = rows.join(broadcast(few), "doc_id", how)
        return joined.select("row.*", *joined.columns[2:])
    few = few.withColumn("doc_id", col("doc_id").cast(docs.schema["doc_id"].dataType))
    unmatched, candidates = BloomFilter.of_keys(few, "doc_id").split(docs)
    # Without the hint, documents that compress well could be taken for small and be broadcast.
    joined = candidates.join(few.hint("merge"), "doc_id", how)
    if how in ("inner", "left_semi"):
        return joined
    return unmatched.unionByName(joined, allowMissingColumns=True)


def _required_word_count(keys: int, keys_per_word: int) -> int:
    return 2 ** (keys // keys_per_word).bit_length()


def _word_index(key: str, size: int) -> Column:
    return pmod(xxhash64(key), lit(size)).alias("word")


def _bit_mask(key: str) -> Column:
    bits = (
        f"shiftleft(1L, {low} + (shiftright(hash(`{key}`), {low // 4}) & 15))"
        for low in _LANE_OFFSETS
    )
    return expr(" | ".join(bits)).alias("mask")


def _mask_lane(word: Column, low: int) -> Column:
    return word.bitwiseAND(shiftleft(lit(0xFFFF).cast("long"), low))


def _count_lane_bits(word: Column, low: int) -> Column:
    return bit_count(_mask_lane(word, low))


def _collision_mask(hit: Column, odd: Column, keys: Column) -> Column:
    """The bits of a word that may have been hit twice, from three numbers instead of 64 counters.

    Every key hits each quarter once. If one hit for each ``odd`` bit and two for the others add up
    to the ``keys``, then just those others were hit twice. Otherwise any of the quarter's may be.
    """
    twice = hit.bitwiseXOR(odd)
    for low in _LANE_OFFSETS:
        adds_up = 2 * _count_lane_bits(hit, low) - _count_lane_bits(odd, low) == keys
        twice = twice.bitwiseOR(when(adds_up, 0).otherwise(_mask_lane(hit, low)))
    return twice
