"""Frequent itemsets of two and three words, mined with Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth has no limit on itemset size: a long menu that is repeated often enough would make
all of its exponentially many subsets frequent.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from platewise.operators.sizing import use_all_cores
from platewise.operators.skew import lookup_join
from platewise.sources.scratch import ScratchSpace, materialize


def find_frequent_itemsets(
    menus: DataFrame, min_count: int, min_support: float
) -> DataFrame:
    """Find itemsets of two or three ``words`` that meet both ``min_count`` and ``min_support``.

    Menus with the same words are deduplicated into one weighted basket. An itemset can be frequent
    only if all its subsets are, so only frequent words are paired and only frequent pairs extended.
    There are at most (mean words per menu / ``min_support``) frequent words, which bounds the work
    per menu regardless of table size. Candidate counts are partially aggregated map-side.
    """
    with ScratchSpace(menus.sparkSession) as scratch:
        word_sets = scratch.materialize(
            menus.groupBy(sort_array(array_distinct("words")).alias("words"))
            .agg(count("*").alias("menu_count"))
            .withColumn("basket", monotonically_increasing_id())
        )
        total_menus = word_sets.agg(F.sum("menu_count")).first()[0] or 0
        count_threshold = max(
            min_count, math.ceil(Fraction(str(min_support)) * total_menus)
        )

        items = word_sets.select("basket", "menu_count", explode("words").alias("word"))
        # Integer codes compare faster than strings. Rarest-first order minimizes pair extensions.
        word_codes = materialize(
            _filter_by_support(items, ["word"], count_threshold)
            .orderBy("menu_count")
            .select("word", monotonically_increasing_id().alias("code"))
        )
        baskets = scratch.materialize(
            lookup_join(items, word_codes, ["word"])
            .groupBy("basket", "menu_count")
            .agg(sort_array(collect_list("code")).alias("codes"))
            .drop("basket")
        )
        itemsets = materialize(
            _find_frequent_pairs_and_triples(
                use_all_cores(baskets), count_threshold, scratch
            )
        )

    return (
        lookup_join(itemsets.withColumn("code", explode("codes")), word_codes, ["code"])
        .groupBy("codes", "menu_count")
        .agg(concat_ws(" ", sort_array(collect_list("word"))).alias("word_set"))
        .select("word_set", size("codes").alias("set_size"), "menu_count")
        .withColumn("support", col("menu_count") / total_menus)
    )


def _find_frequent_pairs_and_triples(
    baskets: DataFrame, count_threshold: int, scratch: ScratchSpace
) -> DataFrame:
    """Find pairs and triples of ``codes`` with a weighted count of at least ``count_threshold``."""
    with_pairs = baskets.select("*", posexplode("codes").alias("before_a", "a")).select(
        "*", posexplode(_codes_after(col("before_a") + 1)).alias("between", "b")
    )
    frequent_pairs = scratch.materialize(
        _filter_by_support(with_pairs, ["a", "b"], count_threshold)
    )

    def filter_by_frequent_pair(df: DataFrame, *pair_cols: str) -> DataFrame:
        return lookup_join(
            df, frequent_pairs.select("a", "b").toDF(*pair_cols), pair_cols, "left_semi"
        )

    third_item = explode(_codes_after(col("before_a") + col("between") + 2)).alias("c")
    with_triples = filter_by_frequent_pair(with_pairs, "a", "b").select(
        "menu_count", "a", "b", third_item
    )
    candidates = filter_by_frequent_pair(
        filter_by_frequent_pair(with_triples, "a", "c"), "b", "c"
    )
    frequent_triples = _filter_by_support(candidates, ["a", "b", "c"], count_threshold)
    return frequent_pairs.select(
        array("a", "b").alias("codes"), "menu_count"
    ).unionByName(
        frequent_triples.select(array("a", "b", "c").alias("codes"), "menu_count")
    )


def _filter_by_support(
    df: DataFrame, keys: list[str], count_threshold: int
) -> DataFrame:
    counts = df.groupBy(keys).agg(F.sum("menu_count").alias("menu_count"))
    return counts.filter(col("menu_count") >= count_threshold)


def _codes_after(offset: Column) -> Column:
    return F.slice("codes", offset + 1, size("codes"))
