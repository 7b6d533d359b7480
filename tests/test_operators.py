"""Check that skew-safe operators match brute-force results and distribute hot keys."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    row_number,
    spark_partition_id,
    to_date,
)

from platewise.functions.reactions import percentage
from platewise.operators import overlap
from platewise.operators.components import find_component_roots
from platewise.operators.itemsets import find_frequent_itemsets
from platewise.operators.latest import apply_changes
from platewise.operators.overlap import compute_audience_overlap
from platewise.operators.ranking import rank_all
from platewise.operators.skew import (
    HotKeys,
    lookup_join,
    many_to_many_join,
    reduce_per_key,
)
from platewise.operators.timeline import as_of_join, build_version_timeline
from platewise.settings import HOT_KEY_ROWS
from platewise.sources.scratch import materialize
from tests.support import assert_same_rows, configured, get_executed_plan, collect_rows

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield rows one second apart, a third with key 0, in a session with many shuffle partitions."""
    settings = {
        HOT_KEY_ROWS.key: 200,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        yield spark.range(ROW_COUNT).selectExpr(
            "id",
            "if(id % 3 = 0, 0, id DIV 4 + 1) AS key",
            "timestampadd(SECOND, id, TIMESTAMP_NTZ '2023-03-12 00:00') AS time",
        )


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    tagged_df = df.withColumn("task", spark_partition_id())
    partition_sizes = Counter(row.task for row in tagged_df.collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_high_frequency_keys_are_hot(skewed):
    _, hot_df = HotKeys(skewed, ["key"]).split(skewed)
    assert collect_rows(hot_df.select("key").distinct()) == [(0,)]
    assert not HotKeys(skewed, ["id"]).exist()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_lookup_join_matches_plain_join_without_skew(spark, skewed, how, first_key):
    lookup_df = spark.range(first_key, ROW_COUNT, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))
    assert get_max_partition_share(joined_df) < 0.1


def test_many_to_many_join_distributes_key_hot_on_both_sides(skewed):
    left_df = skewed.filter("id < 900").selectExpr("key", "id AS a")
    right_df = skewed.filter("id < 300").selectExpr("key", "id AS b")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
    assert get_max_partition_share(joined_df) < 0.1


@pytest.mark.parametrize("small_side_first", [False, True])
def test_many_to_many_join_distributes_hot_key_with_broadcast(spark, small_side_first):
    def make_join_input(row_count, name):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "id * sign(id % 3) key", f"id {name}"
        )

    inputs = [make_join_input(900, "a"), make_join_input(600, "b")]
    if small_side_first:
        inputs[1] = inputs[1].union(make_join_input(10**7, "b").filter("key < 0"))
    joined_df = many_to_many_join(*inputs, ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(inputs[0].join(inputs[1], "key")))
    assert get_max_partition_share(joined_df) < 0.3


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(skewed, spark.range(9).selectExpr("int(id) AS key"), ["key"])


def test_chained_aggregations_shuffle_non_hot_keys_once(skewed):
    def count_days(df):
        return df.select("key", to_date("time")).distinct().groupBy("key").count()

    assert_same_rows(
        reduce_per_key(skewed, HotKeys(skewed, ["key"]), count_days),
        collect_rows(count_days(skewed)),
    )
    uniform_df = skewed.filter("key > 0")
    assert (
        get_executed_plan(
            reduce_per_key(uniform_df, HotKeys(uniform_df, ["key"]), count_days)
        ).count("Exchange")
        == 1
    )


def test_rank_all_distributes_duplicate_rows_of_hot_key(skewed):
    df = skewed.selectExpr("key", "id % 2 AS value")
    ranked_df = rank_all(df, ["key"], [desc("value")], "rank")
    expected_rank = row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_same_rows(ranked_df, collect_rows(df.withColumn("rank", expected_rank)))
    assert get_max_partition_share(ranked_df) < 0.2


def test_timeline_links_hot_key_versions_across_partitions(skewed):
    duplicated_df = skewed.union(skewed)
    timeline_df = build_version_timeline(
        duplicated_df, HotKeys(duplicated_df, ["key"]), "time", carry=["id"]
    )
    hot_df = timeline_df.filter("key = 0")
    time_by_id = dict(collect_rows(skewed.select("id", "time")))
    expected = [
        (n, n // 3 + 1, n - 3 if n else None, time_by_id.get(n + 3))
        for n in range(0, ROW_COUNT, 3)
    ]
    assert_same_rows(
        hot_df.select("id", "version_number", "previous.id", "next_time"), expected
    )
    assert get_max_partition_share(timeline_df) < 0.1


def test_as_of_join_matches_hot_key_events_to_much_older_versions(skewed):
    versions_df = skewed.filter("id IN (300, 303, 21000)").toDF(
        "version", "key", "since"
    )
    joined_df = as_of_join(
        skewed, versions_df, HotKeys(skewed, ["key"]), "time", "since"
    )
    expected = [
        (n, max((v for v in (300, 303, 21000) if v <= n and n % 3 == 0), default=None))
        for n in range(ROW_COUNT)
    ]
    assert_same_rows(joined_df.select("id", "version"), expected)
    assert get_max_partition_share(joined_df) < 0.1


def test_as_of_join_breaks_timestamp_ties_by_max_version_across_partitions(skewed):
    events_df = skewed.withColumn("time", expr("TIMESTAMP_NTZ '2023-03-12 00:00'"))
    versions_df = (
        events_df.filter("key = 0")
        .select(-col("id"), "key", "time")
        .toDF("v", "key", "since")
    )
    joined_df = as_of_join(
        events_df, versions_df, HotKeys(events_df, ["key"]), "time", "since"
    )
    assert_same_rows(
        joined_df.select("id", "v"),
        [(n, None if n % 3 else 0) for n in range(ROW_COUNT)],
    )


def test_changes_apply_in_sequence_and_null_condition_does_not_delete(spark):
    change_log = [
        (1, 2, "gone"),
        (1, 1, "a"),
        (2, 1, "gone"),
        (2, 2, "b"),
        (3, None, "c"),
        (3, 0, None),
    ]
    changes_df = spark.createDataFrame(
        change_log, "key int, sequence int, value string"
    )
    state_df = apply_changes(changes_df, ["key"], ["sequence"], col("value") == "gone")
    assert_same_rows(state_df, [(2, 2, "b"), (3, 0, None)])


@pytest.mark.parametrize(
    ("min_shared", "min_overlap"), [(1, 0), (3, 0), (6, 0), (2, 0.25), (5, 0.3)]
)
def test_overlap_counts_high_degree_users_exactly(
    spark, either_size, min_shared, min_overlap
):
    rng = random.Random(min_shared)
    user_degrees = [70, 70, 60, 50, 45, 40, 33, *[4] * 150]
    visits = [
        (user, f"r{n}")
        for user, k in enumerate(user_degrees)
        for n in rng.sample(range(70), k)
    ]
    audiences = {
        name: {user for user, restaurant in visits if restaurant == name}
        for _, name in visits
    }
    pairs = combinations(sorted(audiences), 2)
    shared_counts = [(a, b, len(audiences[a] & audiences[b])) for a, b in pairs]
    similar_pairs = [
        (a, b, n)
        for a, b, n in shared_counts
        if n / len(audiences[a] | audiences[b]) >= min_overlap
    ]

    visits_df = materialize(
        spark.createDataFrame(visits, "user_id long, restaurant_name string")
    )
    actual_df = compute_audience_overlap(visits_df, min_shared, min_overlap).drop(
        "users_a", "users_b", "overlap"
    )

    assert_same_rows(
        actual_df, [pair for pair in similar_pairs if pair[2] >= min_shared]
    )


def test_overlap_avoids_pair_explosion_for_high_degree_users(spark):
    """Four users who review every restaurant would generate 20 billion pairs in a naive self-join."""
    high_degree_df = spark.range(400_000).selectExpr("id % 4", "string(id DIV 4)")
    low_degree_df = spark.range(2).selectExpr("4L", "string(id)")
    visits_df = materialize(
        high_degree_df.union(low_degree_df).toDF("user_id", "restaurant_name")
    )
    assert collect_rows(compute_audience_overlap(visits_df, 5)) == [
        ("0", "1", 5, 5, 5, 1.0)
    ]


def test_overlap_generates_no_candidate_pairs_when_too_few_users_are_shared(
    spark, monkeypatch
):
    exclusive_visits_df = spark.range(2000 * 30).selectExpr(
        "id + 5", "string(id DIV 30)"
    )
    shared_visits_df = spark.range(2000 * 5).selectExpr("id % 5", "string(id DIV 5)")
    visits_df = materialize(
        exclusive_visits_df.union(shared_visits_df).toDF("user_id", "restaurant_name")
    )
    pair_counts = []
    count_cooccurrences = overlap._count_meetings

    def count_cooccurrences_spy(df):
        pair_counts.append(count_cooccurrences(df).count())
        return count_cooccurrences(df)

    monkeypatch.setattr(overlap, "_count_meetings", count_cooccurrences_spy)
    assert compute_audience_overlap(visits_df, 5, 0.25).isEmpty()
    assert pair_counts == [0]


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(1).sample(range(1000), 500)
    chain = nodes[:300]
    star = nodes[300:490]
    ring = nodes[490:]
    edges = [*pairwise(chain), *((star[0], n) for n in star), *pairwise(ring + ring)]
    roots_df = find_component_roots(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(roots_df, expected)


def test_frequent_itemsets_respect_max_size_min_count_and_min_support(spark):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzåäö"
    menus = (
        [rng.choices(letters[:9], k=5) for _ in range(88)]
        + [list(letters)] * 7
        + [[]] * 5
    )
    itemset_counts = Counter(
        s for m in menus for k in (2, 3) for s in combinations(sorted(set(m)), k)
    )
    menus_df = spark.createDataFrame(
        [(words,) for words in menus], "words array<string>"
    )
    for min_count, min_support, threshold in [(2, 0.07, 7), (12, 0.07, 12)]:
        expected = [
            (" ".join(s), len(s), n, n / 100)
            for s, n in itemset_counts.items()
            if n >= threshold
        ]
        assert_same_rows(
            find_frequent_itemsets(menus_df, min_count, min_support), expected
        )


def test_percentage_rounds_half_up(spark):
    cases = [
        (2, 3, 66.667),
        (1, 320, 0.313),
        (23, 320, 7.188),
        (5, 5, 100.0),
        (0, 0, None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "part long, total long")
    assert collect_rows(df.select("*", percentage("part", "total"))) == cases
