"""Nearest-neighbour search over sparse vectors by cosine similarity, with bounded error.

To avoid pairing all items that share a feature, each feature's posting list is truncated to its
highest-weighted items. A query item draws candidates from the posting lists of its own features.
Each list's *cutoff* weight bounds the score of unlisted items, as in the threshold algorithm
(Fagin, Lotem and Naor, 2001): a candidate's upper bound is the score it would get with the cutoff
weight in every feature, plus a contribution for its *excess* over the cutoff in each list it is on.

The candidates with the highest excess are scored exactly. An item has converged when no unscored
candidate can beat its neighbours by more than the tolerance. The remaining items are searched again
with longer posting lists, which eventually makes the search exact.

Query vectors and posting lists are materialized once per iteration in bundles of bounded size, and
each task reads the bundles it compares. Storage therefore scales with the number of weights rather
than the number of candidate pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from platewise.operators.ranking import top_k
from platewise.operators.sizing import use_all_cores
from platewise.operators.skew import HotKeys, lookup_join
from platewise.sources.scratch import ScratchSpace, materialize

# About 8 MB. A task compares one query bundle with one posting-list bundle at a time.
_WEIGHTS_PER_BUNDLE = 500_000

_FIRST_DEPTH = 256
_DEPTH_GROWTH_FACTOR = 4
_CANDIDATES_PER_NEIGHBOUR = 3
_ROUNDING_ERROR = 1e-9

_PAIR_KEYS = ["item", "neighbour"]


def nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float, first_depth: int = _FIRST_DEPTH
) -> DataFrame:
    """Return up to ``k`` rows of ``item``, ``rank``, ``neighbour`` and ``similarity`` per item.

    ``vectors`` has one positive ``weight`` per ``item`` and ``feature``. Similarities are exact.
    The similarity at each rank is at most ``tolerance`` below the optimum for that rank, with a
    missing neighbour counted as 0. A tolerance of 1 runs a single iteration, in which each weight
    is compared with at most ``first_depth`` others.
    """
    max_candidates = _CANDIDATES_PER_NEIGHBOUR * k
    kth_best = zeroifnull(get("nearest", k - 1)["similarity"])
    is_converged = col("unchecked_best") <= kth_best + tolerance + _ROUNDING_ERROR
    with ScratchSpace(vectors.sparkSession) as scratch:
        normalized = scratch.materialize(
            _normalize_vectors(scratch.materialize(vectors), scratch)
        )
        packed = scratch.join_side(
            _pack_vectors(normalized, _get_default_parallelism(normalized)).drop(
                "bundle"
            )
        )
        pending, depth, similarities, converged = normalized, first_depth, [], []
        while True:
            postings = scratch.materialize(_build_posting_lists(normalized, depth))
            ranked = scratch.materialize(
                _select_top_candidates(pending, postings, max_candidates + 1, scratch)
            )
            new_pairs = ranked.where(col("place") <= max_candidates).select(_PAIR_KEYS)
            if similarities:
                new_pairs = new_pairs.join(
                    _union_all(similarities), _PAIR_KEYS, "left_anti"
                )
            similarities.append(
                scratch.materialize(
                    _compute_cosine_similarity(
                        new_pairs, packed, HotKeys(ranked, ["neighbour"])
                    )
                )
            )
            bounds = _compute_unchecked_upper_bound(
                pending, postings, ranked.where(col("place") > max_candidates)
            )
            candidates = ranked.where(col("place") <= max_candidates).join(
                _union_all(similarities), _PAIR_KEYS
            )
            results = scratch.materialize(
                bounds.join(_select_top_k_neighbours(candidates, k), "item", "left")
            )
            converged.append(results.where(is_converged))
            unconverged = results.where(~is_converged).select("item")
            if unconverged.isEmpty():
                break
            pending = scratch.materialize(
                lookup_join(pending, unconverged, ["item"], "left_semi")
            )
            depth *= _DEPTH_GROWTH_FACTOR
        nearest = _union_all(converged).select("item", posexplode("nearest"))
        rank = (col("pos") + 1).alias("rank")
        return materialize(
            nearest.select("item", rank, "col.neighbour", "col.similarity")
        )


def _normalize_vectors(vectors: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """L2-normalize the vectors and replace each feature with a numeric ID."""
    features = vectors.select("feature").distinct()
    feature_ids = scratch.materialize(
        features.withColumn("number", monotonically_increasing_id())
    )
    norm = sqrt(F.sum(col("weight") ** 2)).alias("norm")
    norms = scratch.materialize(vectors.groupBy("item").agg(norm))
    joined = lookup_join(vectors, feature_ids, ["feature"])
    joined = lookup_join(joined, norms, ["item"], hot_keys=HotKeys(vectors, ["item"]))
    weight = (col("weight") / col("norm")).alias("weight")
    return joined.select("item", col("number").alias("feature"), weight)


def _build_posting_lists(normalized: DataFrame, depth: int) -> DataFrame:
    """Return each feature's top items, its cutoff as ``cut``, and their excess as ``weight``."""
    window = Window.partitionBy("feature")
    cutoff = when(
        count("*").over(window) == depth, F.min("weight").over(window)
    ).otherwise(0.0)
    # Add an epsilon so that items exactly at the cutoff can still become candidates.
    excess = col("weight") - col("cut") + 1e-15
    return (
        top_k(normalized, ["feature"], [desc("weight"), "item"], depth, "place")
        .withColumn("cut", cutoff)
        .select("item", "feature", "cut", excess.alias("weight"))
    )


def _pack_vectors(weights: DataFrame, min_bundles: int) -> DataFrame:
    """Pack each item into a row of ``bundle`` and arrays of ``feature`` (sorted) and ``weight``."""
    num_bundles = max(min_bundles, math.ceil(weights.count() / _WEIGHTS_PER_BUNDLE))
    return (
        weights.withColumn("bundle", pmod(F.hash("item"), num_bundles))
        .repartitionById(num_bundles, "bundle")
        .groupBy("bundle", "item")
        .agg(sort_array(collect_list(struct("feature", "weight"))).alias("entries"))
        .select("bundle", "item", "entries.feature", "entries.weight")
    )


def _bundle_vectors(weights: DataFrame, min_bundles: int) -> DataFrame:
    """Return one row per bundle: sorted ``items``, vector ``sizes`` and concatenated vectors."""
    return (
        _pack_vectors(weights, min_bundles)
        .groupBy("bundle")
        .agg(
            sort_array(collect_list(struct("item", "feature", "weight"))).alias(
                "vectors"
            )
        )
        .select(
            col("vectors.item").alias("items"),
            transform("vectors.feature", size).alias("sizes"),
            flatten("vectors.feature").alias("features"),
            flatten("vectors.weight").alias("weights"),
        )
    )


def _select_top_candidates(
    queries: DataFrame, postings: DataFrame, limit: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each query item's top ``limit`` candidates by ``excess``, ranked in ``place``."""

    def score_bundle_pair(query: dict, index: dict) -> Iterator[tuple]:
        by_feature = np.argsort(index["features"])
        features = index["features"][by_feature]
        excesses = index["weights"][by_feature]
        item_indices = np.repeat(np.arange(len(index["items"])), index["sizes"])[
            by_feature
        ]
        starts = np.searchsorted(features, query["features"])
        lengths = np.searchsorted(features, query["features"], side="right") - starts
        for item, span in zip(
            query["items"], pairwise([0, *query["sizes"].cumsum()]), strict=True
        ):
            start, length, weight = (
                a[slice(*span)] for a in (starts, lengths, query["weights"])
            )
            entries = np.arange(length.sum()) + np.repeat(
                start + length - length.cumsum(), length
            )
            scores = np.bincount(
                item_indices[entries], np.repeat(weight, length) * excesses[entries]
            )
            candidates = np.flatnonzero(scores)
            # Keep one extra candidate, since the item may match itself.
            top_indices = candidates[
                np.argsort(-scores[candidates], kind="stable")[: limit + 1]
            ]
            yield from ((item, index["items"][i], scores[i]) for i in top_indices)

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, index in batch.itertuples(index=False):
                yield pd.DataFrame(
                    score_bundle_pair(query, index), columns=[*_PAIR_KEYS, "excess"]
                )

    query_bundles = scratch.materialize(
        _bundle_vectors(queries, _get_default_parallelism(queries))
    )
    index_bundles = scratch.materialize(_bundle_vectors(postings, 1))
    item_type = queries.schema["item"].dataType.simpleString()
    candidate_pairs = (
        query_bundles.select(struct("*").alias("own"))
        # Tasks read both sides from their files. A broadcast could put all the work in one task.
        .crossJoin(
            index_bundles.select(struct("*").alias("listed")).hint(
                "shuffle_replicate_nl"
            )
        )
        .mapInPandas(
            score_batches, f"item {item_type}, neighbour {item_type}, excess double"
        )
        .where(col("item") != col("neighbour"))
    )
    return top_k(
        candidate_pairs, ["item"], [desc("excess"), "neighbour"], limit, "place"
    )


def _compute_cosine_similarity(
    pairs: DataFrame, packed: DataFrame, hot_neighbours: HotKeys
) -> DataFrame:
    """Add the exact cosine ``similarity`` to each pair."""

    def dot(pair: tuple) -> float:
        indices = np.searchsorted(pair.their_feature[:-1], pair.feature)
        is_shared = pair.their_feature[indices] == pair.feature
        return (pair.weight * pair.their_weight[indices])[is_shared].sum()

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[_PAIR_KEYS].assign(
                similarity=[dot(pair) for pair in batch.itertuples()]
            )

    pairs_with_vectors = lookup_join(use_all_cores(pairs), packed, ["item"])
    neighbour_vectors = packed.toDF("neighbour", "their_feature", "their_weight")
    return (
        lookup_join(
            pairs_with_vectors,
            neighbour_vectors,
            ["neighbour"],
            hot_keys=hot_neighbours,
        ).mapInPandas(score_batches, f"{pairs.schema.toDDL()}, similarity double")
        # Round so that floating-point error from summation order cannot decide ties.
        .withColumn("similarity", F.round("similarity", 12))
    )


def _compute_unchecked_upper_bound(
    queries: DataFrame, postings: DataFrame, best_unchecked: DataFrame
) -> DataFrame:
    """Compute ``unchecked_best``, an upper bound on each item's similarity to any unscored item."""
    cutoffs = lookup_join(
        queries, postings.select("feature", "cut").distinct(), ["feature"]
    )
    return (
        cutoffs.select("item", (col("weight") * col("cut")).alias("bound"))
        .union(best_unchecked.select("item", "excess"))
        .groupBy("item")
        .agg(least(F.sum("bound"), lit(1.0)).alias("unchecked_best"))
    )


def _select_top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Collect each item's top ``k`` candidates into ``nearest``, by descending ``similarity``."""
    entry = struct((-col("similarity")).alias("order"), "neighbour", "similarity")
    nearest = F.slice(sort_array(collect_list(entry)), 1, k)
    return candidates.groupBy("item").agg(nearest.alias("nearest"))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
