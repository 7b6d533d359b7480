"""Exact word-level verification of candidates, without materializing every candidate pair.

Near-duplicates are all candidates of each other, so each shingle set is first compared only with
its hub: the most central member of its highest-cost posting lists. Sets with the same hub and the
same outcome form a cluster. The inverted index then pairs clusters instead of sets. Pairs already
connected through hubs are skipped, and the rest are compared in tiles of bounded size.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from platewise.llm.jaccard.segments import SimilarityConfig
from platewise.llm.staging import Workspace
from platewise.operators.skew import HotKeys, lookup_join, many_to_many_join

# Target number of shingles on each side of a tile.
TILE_SHINGLES = 100_000

_LINK_COLUMNS = ("doc_id", "other_id", "n_common", "n_union")


def filter_probed_lists(lists: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the rows of posting lists probed by at least one set, adding each list's ``hub``.

    A set is dropped from a list if every set in that list exceeds its size limit.
    """
    hub_priority = struct("centrality", bitwise_not("doc_id"))
    hubs = (
        lists.groupBy("list")
        .agg(
            max_by("doc_id", when(col("member"), hub_priority)).alias("hub"),
            F.max("cost").alias("cost"),
            F.min("n_shingles").alias("smallest"),
        )
        .filter(col("cost") > 0)
        .drop("cost")
    )
    rows = lookup_join(lists, hubs, ["list"]).filter(
        col("smallest") <= col("size_limit")
    )
    return workspace.materialize(rows.select("list", "doc_id", "member", "cost", "hub"))


def choose_hubs(lists: DataFrame) -> DataFrame:
    """Return the ``hub`` of each ``doc_id``. A set that probes no list is its own hub."""
    hub = when(col("cost") > 0, col("hub")).otherwise(col("doc_id")).alias("hub")
    return (
        lists.repartition("doc_id")
        .groupBy("doc_id", hub)
        .agg(F.sum("cost").alias("cost"))
        .groupBy("doc_id")
        .agg(max_by("hub", struct("cost", bitwise_not("hub"))).alias("hub"))
    )


def compare_with_hubs(
    hubs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``n_shingles`` and ``anchored``, which is true if a set is its hub or links to it."""

    @arrow_udf("boolean")
    def are_linked(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        get_hub_shingles = lru_cache(maxsize=8)(similarity.exact_shingles)

        def is_linked(text: bytes, hub_text: bytes) -> bool:
            if text == hub_text:
                return True
            doc_set = similarity.exact_shingles(text)
            hub_set = get_hub_shingles(hub_text)
            return similarity.links(len(doc_set & hub_set), len(doc_set), len(hub_set))

        return pa.array(
            map(is_linked, texts.to_pylist(), hub_texts.to_pylist()), pa.bool_()
        )

    hub_texts = sets.select(col("doc_id").alias("hub"), col("text").alias("hub_text"))
    hot_hubs = HotKeys(hubs, ["hub"])
    text_pairs = lookup_join(
        hubs.join(sets, "doc_id"), hub_texts, ["hub"], hot_keys=hot_hubs
    )
    anchored = are_linked("text", "hub_text").alias("anchored")
    return text_pairs.select("doc_id", "n_shingles", "hub", anchored)


def find_remaining_links(
    lists: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
    *,
    every_link: bool,
) -> DataFrame:
    """Find links between clusters that share a posting list and are not yet connected.

    ``members`` holds each set's ``hub``, its ``anchored`` flag and the ``root`` of its known
    connected component. Unless ``every_link`` is set, each tile omits links between sets that are
    already connected, so it returns fewer links than it has sets.
    """
    members = members.select(
        "doc_id",
        "n_shingles",
        "root",
        struct("hub", when(col("anchored"), col("root")).alias("root")).alias(
            "cluster"
        ),
    )
    members = workspace.materialize(members)
    hot_clusters = HotKeys(members, ["cluster"])
    cluster_sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("size"))
    members_with_size = lookup_join(
        members, cluster_sizes, ["cluster"], hot_keys=hot_clusters
    )
    cluster_postings = workspace.materialize(
        lists.join(members_with_size, "doc_id")
        .groupBy("list", struct("size", "cluster").alias("party"))
        .agg(F.max("member").alias("member"), (F.max("cost") > 0).alias("probes"))
    )
    assignments = workspace.materialize(
        _assign_tiles(workspace.materialize(_meetings(cluster_postings)))
    )

    own_block = pmod(xxhash64("doc_id"), col("own_blocks"))
    blocks = when(col("is_host"), array(own_block, "other_block"))
    tile_rows = (
        lookup_join(members, assignments, ["cluster"], hot_keys=hot_clusters)
        .join(sets.select("doc_id", "text"), "doc_id")
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
        .withColumn(
            "tile", xxhash64("host", blocks.otherwise(array("other_block", own_block)))
        )
        .select("tile", "doc_id", "root", "is_host", "text")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        links = np.array(
            [*_find_tile_links(tile, similarity, every_link)], np.int64
        ).reshape(-1, 4)
        return pa.table(dict(zip(_LINK_COLUMNS, links.T, strict=True)))

    schema = ", ".join(f"{column} long" for column in _LINK_COLUMNS)
    return tile_rows.groupBy("tile").applyInArrow(compare_tile, schema)


def _meetings(contacts: DataFrame) -> DataFrame:
    """Return distinct cluster pairs to compare, as ``host`` (larger) and ``guest`` (smaller)."""
    probe_side = contacts.filter("probes").select("list", col("party").alias("one"))
    index_side = contacts.filter("member").select("list", col("party").alias("other"))
    is_connected = col("one.cluster.root") == col("other.cluster.root")
    return (
        many_to_many_join(probe_side, index_side, ["list"])
        .filter(~coalesce(is_connected, lit(False)))
        .select(
            greatest("one", "other").alias("host"), least("one", "other").alias("guest")
        )
        .distinct()
    )


def _assign_tiles(cluster_pairs: DataFrame) -> DataFrame:
    """Return each cluster's host assignments, with block counts for its own and the other side.

    All guests of a host are grouped, so a large cluster isn't shuffled once per small cluster.
    """
    block_counts = cluster_pairs.groupBy("host").agg(
        ceil(col("host.size") / TILE_SHINGLES).alias("host_blocks"),
        ceil(F.sum("guest.size") / TILE_SHINGLES).alias("guest_blocks"),
    )
    hosts = block_counts.select(
        "host", "host.cluster", lit(True), "host_blocks", "guest_blocks"
    )
    guests = lookup_join(cluster_pairs, block_counts, ["host"]).select(
        "host", "guest.cluster", lit(False), "guest_blocks", "host_blocks"
    )
    return hosts.union(guests).toDF(
        "host", "cluster", "is_host", "own_blocks", "other_blocks"
    )


def _find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig, every_link: bool
) -> Iterator[tuple]:
    """Yield guest-host links, counting shared shingles with an inverted index of the hosts."""
    rows = tile.sort_by("doc_id").to_pylist()
    hosts = [row for row in rows if row["is_host"]]
    postings = defaultdict(list)
    sizes = np.zeros(len(hosts), np.int64)
    for host_idx, host in enumerate(hosts):
        shingles = similarity.exact_shingles(host["text"])
        sizes[host_idx] = len(shingles)
        for shingle in shingles:
            postings[shingle].append(host_idx)
    ids, roots = (
        np.array([host[name] for host in hosts], np.int64)
        for name in ("doc_id", "root")
    )

    # For shingles found in most hosts, store the complement to keep all posting lists short.
    all_hosts = set(range(len(hosts)))
    frequent = [
        shingle
        for shingle, indices in postings.items()
        if 2 * len(indices) > len(hosts)
    ]
    complements = {
        shingle: list(all_hosts.difference(postings.pop(shingle)))
        for shingle in frequent
    }

    def count_hits(index: dict, shingles: set) -> np.ndarray:
        hits = [host_idx for shingle in shingles for host_idx in index[shingle]]
        return np.bincount(np.array(hits, np.int64), minlength=len(hosts))

    for guest in (row for row in rows if not row["is_host"]):
        shingles = similarity.exact_shingles(guest["text"])
        frequent_keys = complements.keys() & shingles
        rare_keys = postings.keys() & shingles
        n_common = (
            len(frequent_keys)
            - count_hits(complements, frequent_keys)
            + count_hits(postings, rare_keys)
        )
        is_linked = similarity.links(n_common, len(shingles), sizes) & (
            ids != guest["doc_id"]
        )
        linked = np.flatnonzero(is_linked)
        if not every_link and len(linked):
            linked = linked[roots[linked] != guest["root"]]
            linked_roots, first_indices = np.unique(roots[linked], return_index=True)
            linked = linked[first_indices]
            roots[np.isin(roots, linked_roots)] = guest["root"]
        for host in linked:
            n_union = len(shingles) + sizes[host] - n_common[host]
            yield *sorted((guest["doc_id"], ids[host])), n_common[host], n_union
