"""Jaccard join entry points: cluster similar documents, list pairs, or drop near duplicates."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from platewise.llm.bloom import bloom_join
from platewise.llm.documents import deduplicate_by_doc_id, select_utf8_texts
from platewise.llm.jaccard.candidates import (
    summarize_shingle_sets,
    build_posting_lists,
    filter_candidate_sets,
    with_size_limits,
)
from platewise.llm.jaccard.segments import SimilarityConfig
from platewise.llm.jaccard.verification import (
    choose_hubs,
    compare_with_hubs,
    filter_probed_lists,
    find_remaining_links,
)
from platewise.llm.staging import Workspace, stage_table
from platewise.operators.components import find_component_roots
from platewise.operators.skew import lookup_join


class _SearchIndex(NamedTuple):
    """Index tables. ``sizes`` covers all documents; ``classes`` and ``sets`` only candidates."""

    sizes: DataFrame
    classes: DataFrame
    sets: DataFrame
    lists: DataFrame


def similar_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` per document.

    A document's set holds its distinct ``width``-word shingles, with ASCII letters lowercased; a
    shorter text is one shingle. Two documents are linked if the Jaccard index of their sets is at
    least ``threshold`` (inclusive). ``component_id`` is the smallest ``doc_id`` in the connected
    component, and ``class_id`` the smallest with an identical set. There are no false negatives.

    Null, empty and blank texts have an empty set and match nothing. Rows with a null id are
    dropped, rows with the same id count once, and other columns are ignored.
    """
    return _find_similar_groups(
        deduplicate_by_doc_id(docs), _build_similarity(threshold, width)
    )


def similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``class_id`` and all links between classes (see ``similar_groups``).

    Each link has the smaller ``doc_id``, ``other_id``, ``n_common`` and ``n_union``. The link count
    is quadratic in the size of a near-duplicate group; ``similar_groups`` avoids enumerating them.
    """
    similarity = _build_similarity(threshold, width)
    with Workspace(docs.sparkSession) as workspace:
        sizes, classes, sets, posting_lists = _build_search_index(
            deduplicate_by_doc_id(docs), similarity, workspace
        )
        members = choose_hubs(posting_lists).join(sets, "doc_id")
        members = members.withColumns({"anchored": lit(False), "root": col("doc_id")})
        links = find_remaining_links(
            posting_lists, members, sets, similarity, workspace, every_link=True
        )
        doc_classes = sizes.join(classes, "doc_id", "left")
        doc_classes = doc_classes.withColumn("class_id", coalesce("class_id", "doc_id"))
        return stage_table(doc_classes), stage_table(links.distinct())


def drop_near_copies(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id per ``similar_groups`` component, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    groups = _find_similar_groups(docs, _build_similarity(threshold, width))
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return bloom_join(docs, duplicate_ids, "left_anti")


def _build_similarity(threshold: float, width: int) -> SimilarityConfig:
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < rational_threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    return SimilarityConfig(rational_threshold, width)


def _build_search_index(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> _SearchIndex:
    """Index one representative per class of identical sets, skipping those that cannot match."""
    texts = select_utf8_texts(docs)
    summaries = workspace.materialize(summarize_shingle_sets(texts, similarity))
    candidates = workspace.materialize(
        filter_candidate_sets(texts, summaries, similarity)
    )
    representatives = workspace.materialize(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles")
        )
    )
    class_ids = representatives.select("digest", col("doc_id").alias("class_id"))
    classes = lookup_join(candidates, class_ids, ["digest"]).select(
        "doc_id", "class_id"
    )
    sets = workspace.join_side(
        bloom_join(texts, representatives.drop("digest"), "inner")
    )
    sets = workspace.join_side(with_size_limits(sets, similarity))
    posting_lists = filter_probed_lists(
        workspace.materialize(build_posting_lists(sets, similarity)), workspace
    )
    sizes = summaries.select("doc_id", "n_shingles")
    return _SearchIndex(sizes, workspace.materialize(classes), sets, posting_lists)


def _find_similar_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        sizes, classes, sets, posting_lists = _build_search_index(
            docs, similarity, workspace
        )
        hubs = workspace.materialize(choose_hubs(posting_lists))
        members = workspace.materialize(compare_with_hubs(hubs, sets, similarity))
        hub_roots = find_component_roots(
            members.filter("anchored").select("doc_id", "hub")
        )
        members = members.join(
            hub_roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        members = members.withColumn("root", coalesce("root", "doc_id"))
        links = find_remaining_links(
            posting_lists, members, sets, similarity, workspace, every_link=False
        )

        roots = find_component_roots(
            hub_roots.union(links.select("doc_id", "other_id"))
        )
        roots = roots.withColumnRenamed("node", "class_id")
        doc_roots = lookup_join(classes, roots, ["class_id"], "left")
        return stage_table(
            sizes.join(doc_roots, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("root", "class_id", "doc_id").alias("component_id"),
                coalesce("class_id", "doc_id").alias("class_id"),
            )
        )
