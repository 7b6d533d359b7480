"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from platewise.operators.skew import lookup_join
from platewise.sources.scratch import ScratchSpace, materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns, one per endpoint. Each iteration attaches nodes to smaller ones and
    shortens paths by a constant factor, so even long paths converge quickly. Iterations are
    materialized to shared storage, so losing an executor recomputes only part of one iteration.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        directed_edges = scratch.materialize(_clean_edges(directed_edges))
        while not _is_star_forest(directed_edges):
            directed_edges = scratch.materialize(_large_star_step(directed_edges))
            directed_edges = scratch.materialize(_small_star_step(directed_edges))
        return materialize(directed_edges)


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _find_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    smallest_neighbours = _find_smallest_neighbour(edges).withColumnRenamed(
        "node", "root"
    )
    with_smallest = lookup_join(edges, smallest_neighbours, ["root"], "left")
    return with_smallest.select("node", coalesce("smallest", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    with_smallest = lookup_join(edges, _find_smallest_neighbour(edges), ["node"])
    endpoints = explode(array("node", "root")).alias("node")
    return _clean_edges(with_smallest.select(endpoints, col("smallest").alias("root")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    return degrees.filter((col("hangs") == 1) & (col("links") > 1)).isEmpty()
