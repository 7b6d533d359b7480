"""Sample a corpus to match target weights using iterative proportional fitting (raking).

Tokens are summed per cell: a combination of source, language, topic or any other dimensions to
balance. Raking then scales one factor per category, one dimension at a time, until the expected
token counts meet every dimension's targets. A cell's sampling probability is the product of its
factors, capped at 1. Documents are sampled by id hash, so reruns and task retries are deterministic.

Every category has its own target, regardless of cardinality. Cells are raked as a DataFrame; if they
are small enough to broadcast, the same steps run on the driver to avoid per-iteration Spark jobs.
"""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from platewise.llm.bloom import bloom_join
from platewise.llm.documents import (
    WHITESPACE_CHARS,
    deduplicate_by_doc_id,
    let,
    text_or_empty,
    total,
)
from platewise.llm.staging import Workspace, stage_table
from platewise.operators.sizing import is_small
from platewise.operators.skew import HotKeys, lookup_join

log = logging.getLogger(__name__)

# Raking stops when every category's error is at most this fraction of the token budget.
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 5_000

# Cap the product of factors, which conflicting targets would otherwise increase without bound.
_MAX_PRODUCT = 1e12

# Keywords for classifying corpora without topic labels. The first matching topic wins.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("password", "token", "://"),
    "contact": ("@",),
}


@dataclass(frozen=True)
class TemperatureWeights:
    """Weights proportional to each category's token count raised to ``exponent``.

    1 preserves the corpus distribution and 0 makes it uniform. Null is treated as its own category.
    """

    exponent: float


# Explicit weights need not sum to 1. The key None covers all other values, including nulls.
Target = TemperatureWeights | Mapping[str | None, float]


def classify_topic(
    text: Column, topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the lower-cased text, or ``general`` if none."""

    def first_match(lower_text: Column) -> Column:
        matches = [
            when(lower_text.contains(word), topic)
            for topic in topics
            for word in topics[topic]
        ]
        return coalesce(*matches, lit("general"))

    return let(lower(text), first_match)


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    derived: Mapping[str, Column] | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``doc_id``, dimensions, ``n_tokens``, ``probability`` and ``kept``.

    ``targets`` gives the target token shares for each dimension, which is either a column or an
    expression in ``derived``. ``keep_share`` is the expected fraction of tokens retained.
    ``tokens`` computes a document's token count and defaults to its word count.

    Sampling is without replacement: a category too small for its weight is kept in full, and its
    shortfall is redistributed to the others. Conflicting targets are approximated, with a warning.
    A null or empty text has no tokens and is sampled with its cell's probability, or with
    ``keep_share`` if no cell has tokens. Rows with a null id are dropped, the rest are deduplicated
    by id, and other columns are ignored.
    """
    doc_cells = stage_table(
        _assign_cells(deduplicate_by_doc_id(docs), targets, derived, tokens).drop("row")
    )
    sampled = _sample_documents(
        doc_cells, _fit_probabilities(doc_cells, targets, keep_share), seed
    )
    values = (col("values")[i].alias(name) for i, name in enumerate(targets))
    return sampled.select("doc_id", *values, "n_tokens", "probability", "kept")


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    derived: Mapping[str, Column] | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the documents that ``sample_mixture`` keeps, with all their columns.

    No text is shuffled unless there are too many cells to broadcast.
    """
    docs = deduplicate_by_doc_id(docs)
    doc_cells = _assign_cells(docs, targets, derived, tokens)
    fitted = _fit_probabilities(doc_cells, targets, keep_share)
    if is_small(fitted):
        return _sample_documents(doc_cells, fitted, seed).filter("kept").select("row.*")
    sampled = _sample_documents(
        stage_table(doc_cells.select("doc_id", "cell")), fitted, seed
    )
    return bloom_join(docs, sampled.filter("kept").select("doc_id"), "left_semi").to(
        docs.schema
    )


def rake(
    tokens: np.ndarray,
    categories: Sequence[np.ndarray],
    target_totals: Sequence[np.ndarray],
) -> np.ndarray:
    """Fit each cell's probability from its token count and its category index in each dimension."""
    dimensions = list(zip(categories, target_totals, strict=True))
    product = np.ones(len(tokens))
    budget = target_totals[0].sum()
    for category, target in dimensions:
        # A category that must be kept in full would take thousands of iterations to converge.
        keep_all = (target > 0) & (target >= np.bincount(category, tokens, len(target)))
        product[keep_all[category]] = np.inf
    for category, target in dimensions:
        product[
            ((target == 0) & (np.bincount(category, tokens, len(target)) > 0))[category]
        ] = 0
    is_free = np.isfinite(product)

    for _ in range(_MAX_ITERATIONS):
        error, previous = 0.0, product[is_free]
        for category, target in dimensions:
            expected = np.bincount(
                category, tokens * np.minimum(product, 1), len(target)
            )
            error = max(error, np.abs(expected - target).max())
            scale = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            product[is_free] = np.minimum(
                product[is_free] * scale[category[is_free]], _MAX_PRODUCT
            )
        cap = np.maximum(previous, 1)
        delta = tokens[is_free] @ (
            np.abs(np.minimum(product[is_free], cap) - previous) / cap
        )
        if _should_stop_raking(error, delta, budget):
            break
    _warn_if_targets_missed(error, budget)
    return np.minimum(product, 1)


def _should_stop_raking(error: float, delta: float, budget: float) -> bool:
    """Return whether the targets are met, or the token ``delta`` is too small ever to meet them.

    A product decreasing towards 1 counts as progress, even though its probability is still 1.
    """
    return error <= _TOLERANCE * budget or delta <= min(
        _TOLERANCE * budget, error / _MAX_ITERATIONS
    )


def _warn_if_targets_missed(error: float, budget: float) -> None:
    if error > _TOLERANCE * budget:
        log.warning(
            "the targets cannot all be met; one is missed by %.0f tokens", error
        )


def _assign_cells(
    docs: DataFrame,
    targets: Mapping[str, Target],
    derived: Mapping[str, Column] | None,
    tokens: Column | None,
) -> DataFrame:
    values = [(derived or {}).get(name, col(name)).cast("string") for name in targets]
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+"))
    return docs.select(
        "doc_id",
        array(*values).alias("values"),
        array(*map(_map_to_category, values, targets.values())).alias("cell"),
        coalesce(tokens, lit(0)).cast("long").alias("n_tokens"),
        struct("*").alias("row"),
    )


def _map_to_category(value: Column, target: Target) -> Column:
    if isinstance(target, TemperatureWeights):
        return value
    return when(value.isin([name for name in target if name is not None]), value)


def _target_weight(category: Column, supply: Column, target: Target) -> Column:
    if isinstance(target, TemperatureWeights):
        return when(supply > 0, F.pow(supply, target.exponent)).otherwise(0.0)
    category_names = [key for key in target if key is not None]
    weights = map_from_arrays(
        lit(category_names).cast("array<string>"),
        lit([float(target[key]) for key in category_names]).cast("array<double>"),
    )
    return coalesce(try_element_at(weights, category), lit(float(target.get(None, 0))))


def _sample_documents(doc_cells: DataFrame, fitted: DataFrame, seed: int) -> DataFrame:
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(2**53)
    return lookup_join(doc_cells, fitted, ["cell"]).withColumn(
        "kept", uniform_hash < col("probability")
    )


def _fit_probabilities(
    doc_cells: DataFrame, targets: Mapping[str, Target], keep_share: float
) -> DataFrame:
    """Return a materialized table of each ``cell`` and its sampling ``probability``."""
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "there must be a target, and keep_share must be above 0 and at most 1"
        )
    spark = doc_cells.sparkSession
    dimensions = list(targets.values())
    with Workspace(spark) as workspace:
        cells = doc_cells.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens"))
        cells = workspace.join_side(cells)
        budget = keep_share * total(cells, "n_tokens")
        if not budget:
            fitted = cells.select("cell", lit(float(keep_share)).alias("probability"))
        elif is_small(cells):
            fitted = _fit_in_memory(cells, dimensions, budget)
        else:
            fitted = _fit_distributed(cells, dimensions, budget, workspace)
        return Workspace(spark).join_side(fitted)


def _fit_in_memory(
    cells: DataFrame, targets: Sequence[Target], budget: float
) -> DataFrame:
    keys, sizes = zip(*sorted(cells.collect(), key=str), strict=True)
    tokens = np.array(sizes, float)
    categories = []
    target_totals = []
    for i, target in enumerate(targets):
        category_ids = {}
        categories.append(
            np.array(
                [category_ids.setdefault(key[i], len(category_ids)) for key in keys]
            )
        )
        supply = np.bincount(categories[-1], tokens)
        if isinstance(target, TemperatureWeights):
            weights = np.power(
                supply, target.exponent, out=np.zeros(len(supply)), where=supply > 0
            )
        else:
            weights = np.array([target.get(name, 0.0) for name in category_ids], float)
        target_totals.append(_allocate_budget(budget, weights, supply))
    keys, probabilities = pa.array(keys, pa.list_(pa.string())), rake(
        tokens, categories, target_totals
    )
    fitted = cells.sparkSession.createDataFrame(
        pa.table({"cell": keys, "probability": probabilities})
    )
    return fitted.coalesce(1)


def _fit_distributed(
    cells: DataFrame, targets: Sequence[Target], budget: float, workspace: Workspace
) -> DataFrame:
    # Wrap each category in a single-element array to make the join key null-safe.
    keys = [f"category_{i}" for i in range(len(targets))]
    cells = cells.withColumns(
        {key: F.slice("cell", pos, 1) for pos, key in enumerate(keys, 1)}
    )
    hot_keys = {key: HotKeys(cells, [key]) for key in keys}
    cell_targets, share_cols, budgets = cells, [], []
    for key, target in zip(keys, targets, strict=True):
        sizes = cells.groupBy(key).agg(F.sum("n_tokens").alias("supply"))
        weight = _target_weight(col(key)[0], col("supply"), target)
        sizes = workspace.materialize(sizes.withColumn("weight", weight))
        target_tokens = least(
            _compute_allocation_rate(sizes, budget) * col("weight"), "supply"
        )
        budgets.append(total(sizes, target_tokens))
        share_cols.append(f"share_{key}")
        share = try_divide(target_tokens, "supply").alias(share_cols[-1])
        category_targets = workspace.join_side(
            sizes.select(key, target_tokens.alias(f"target_{key}"), share)
        )
        cell_targets = lookup_join(
            cell_targets, category_targets, [key], hot_keys=hot_keys[key]
        )
    target_shares = array(*share_cols)
    product = (
        when(array_min(target_shares) == 0, 0.0)
        .when(array_max(target_shares) >= 1, np.inf)
        .otherwise(1.0)
    )
    cell_targets = workspace.materialize(
        cell_targets.withColumn("product", product).drop(*share_cols)
    )
    return _rake_table(cell_targets, hot_keys, budgets[0], workspace)


def _rake_table(
    cells: DataFrame,
    hot_keys: Mapping[str, HotKeys],
    budget: float,
    workspace: Workspace,
) -> DataFrame:
    """Run the ``rake`` iterations in Spark: aggregate each marginal and join its scales back."""
    product = col("product")
    previous = col("before")
    tokens = col("n_tokens")
    probability = least(product, lit(1.0))
    cap = greatest(previous, lit(1.0))
    is_free = product < np.inf
    scaled = when(is_free, least(product * col("scale"), lit(_MAX_PRODUCT))).otherwise(
        product
    )
    cell_delta = when(
        is_free, tokens * F.abs(least(product, cap) - previous) / cap
    ).otherwise(0.0)
    with ExitStack() as cleanup_stack:
        for _ in range(_MAX_ITERATIONS):
            # Release the previous iteration's tables once this one has materialized its cells.
            with cleanup_stack.pop_all():
                iter_workspace = cleanup_stack.enter_context(
                    Workspace(cells.sparkSession)
                )
                cells = cells.withColumns({"before": product, "error": lit(0.0)})
                for key, hot in hot_keys.items():
                    expected, target = F.sum(tokens * probability), F.max(
                        f"target_{key}"
                    )
                    scales = cells.groupBy(key).agg(
                        coalesce(try_divide(target, expected), lit(1.0)).alias("scale"),
                        F.abs(expected - target).alias("miss"),
                    )
                    cells = (
                        lookup_join(
                            cells, iter_workspace.join_side(scales), [key], hot_keys=hot
                        )
                        .withColumns(
                            {"product": scaled, "error": greatest("error", "miss")}
                        )
                        .drop("scale", "miss")
                    )
                cells = iter_workspace.materialize(cells)
            error, delta = cells.agg(F.max("error"), F.sum(cell_delta)).first()
            if _should_stop_raking(error, delta, budget):
                break
        _warn_if_targets_missed(error, budget)
        return workspace.materialize(
            cells.select("cell", probability.alias("probability"))
        )


def _compute_allocation_rate(categories: DataFrame, budget: float) -> float:
    """Return tokens per unit of ``weight`` where ``supply`` suffices, as in ``_allocate_budget``."""
    rate = 0.0
    while True:
        is_capped = rate * col("weight") > col("supply")
        capped_tokens, uncapped_weight = categories.agg(
            F.sum(when(is_capped, col("supply")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= rate:
            return rate
        rate = (budget - capped_tokens) / uncapped_weight


def _allocate_budget(
    budget: float, weights: np.ndarray, supply: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each category at its ``supply``."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weights = np.where(is_capped, 0.0, weights)
        rate = (budget - supply[is_capped].sum()) / (uncapped_weights.sum() or np.inf)
        allocations = np.where(is_capped, supply, rate * uncapped_weights)
        if not (allocations > supply).any():
            return allocations
        is_capped |= allocations > supply
