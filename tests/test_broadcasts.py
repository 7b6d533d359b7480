"""Test that data is not broadcast when only its compressed size is below the threshold."""

import pytest

from platewise.operators.sizing import is_small, is_small_in_memory, prefilter_by_keys
from platewise.operators.skew import many_to_many_join
from platewise.sources.scratch import ScratchSpace, materialize
from tests.support import configured, get_executed_plan, collect_rows


@pytest.fixture
def repeated(spark):
    """Yield 20 MB of identical rows compressed to a tiny file, with a 1 MB broadcast threshold."""
    df = spark.range(20_000).selectExpr("0L AS key", "repeat('soup ', 200) AS menu")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 2**20}):
        yield materialize(df)


def test_in_memory_check_uses_uncompressed_size(spark, repeated):
    assert is_small(repeated) and not is_small_in_memory(repeated)
    assert is_small_in_memory(repeated.select("key"))
    assert is_small_in_memory(repeated.filter("key > 0"))


def test_join_side_is_stored_uncompressed(spark, repeated):
    with ScratchSpace(spark) as scratch:
        assert not is_small(scratch.join_side(repeated))
        assert is_small(scratch.join_side(repeated.select("key")))


def test_highly_compressed_rows_use_shuffle_join(spark, repeated):
    joined_df = many_to_many_join(spark.range(200_000).toDF("key"), repeated, ["key"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert joined_df.count() == 20_000


def test_prefilter_deduplicates_keys_before_broadcast(spark, repeated):
    filtered_df = prefilter_by_keys(spark.range(5).toDF("key"), repeated, ["key"])
    assert (
        "HashAggregate"
        in get_executed_plan(filtered_df).partition("BroadcastExchange")[2]
    )
    assert collect_rows(filtered_df) == [(0,)]
