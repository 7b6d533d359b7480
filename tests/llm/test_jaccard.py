import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from platewise.llm import bundles
from platewise.llm.jaccard import (
    drop_near_copies,
    join,
    segments,
    similar_groups,
    similar_pairs,
    verification,
)
from platewise.llm.queries import near_copy_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_definition,
    collect_by_id,
    documents,
    apply_random_edits,
    add_edge_cases,
    generate_text,
    words,
)
from tests.support import collect_rows

COLUMNS = ("n_shingles", "component_id", "class_id")


def shingles(text, width):
    tokens = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold):
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    overlapping_pairs = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for a, b, n in pairs
        if n
    )
    return [
        pair
        for pair in overlapping_pairs
        if Fraction(*pair[2:]) >= Fraction(str(threshold))
    ]


def brute_force(texts, threshold=0.75, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in find_similar_pairs(shingle_sets, threshold):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    class_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    return {
        i: (len(shingle_set), min(components[i]), class_ids.get(shingle_set, i))
        for i, shingle_set in shingle_sets.items()
    }


def corpus(seed):
    """Generate clusters of texts near the similarity threshold, within and across all size bands."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO\n",
        "Ää ö",
        "ää ö",
    ]
    texts += ["la " * 500, "la " * 6]
    for size in (5, 7, 8, 12, 19, 22, 35, 40, 66, 75, 130, 150, 290, 600):
        original = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, size // 20 + 1))
            for _ in range(6)
        ]
        texts += [
            " ".join(original.split()[: int(size * fraction)])
            for fraction in (0.7, 0.78, 0.85)
        ]
    chain_text, cluster_base, shared_passage = (
        generate_text(rng, 80),
        generate_text(rng, 100),
        generate_text(rng, 70),
    )
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(40)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(50)
    ]
    # Boundary cases: Jaccard similarity of exactly 0.75, and just below it.
    boundary_words = generate_text(rng, 104).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:]),
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 30_000)
    texts = corpus(0) | {
        1: long_text,
        2: apply_random_edits(rng, long_text, 500),
        4: long_text[:9000] + generate_text(rng, 28_000),
    }
    actual_df = similar_groups(add_edge_cases(documents(spark, texts)))
    assert collect_by_id(actual_df, *COLUMNS) == brute_force(texts)


def test_groups_match_brute_force_with_small_tiles_low_fan_out_and_salting(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(bundles, "MAX_FAN_OUT", 1)
    monkeypatch.setattr(verification, "TILE_SHINGLES", 1500)
    actual_df = similar_groups(documents(spark, corpus(1)), threshold=0.85, width=3)
    assert collect_by_id(actual_df, *COLUMNS) == brute_force(corpus(1), 0.85, 3)


@pytest.mark.parametrize(("threshold", "cramped"), [(0.75, False), (0.4, True)])
def test_pairs_between_classes_match_brute_force(
    spark, monkeypatch, threshold, cramped
):
    if cramped:
        monkeypatch.setattr(segments, "_SPARE_FACTOR", 0.2)
        monkeypatch.setattr(segments, "_SPARE_SEGMENTS", 1)
    texts = corpus(2)
    members_df, pairs_df = similar_pairs(documents(spark, texts), threshold)
    expected_classes = {doc_id: row[2:] for doc_id, row in brute_force(texts).items()}
    assert collect_by_id(members_df, "class_id") == expected_classes
    shingle_sets = {
        class_id: shingles(texts[class_id], 5)
        for (class_id,) in expected_classes.values()
    }
    assert sorted(collect_rows(pairs_df)) == find_similar_pairs(shingle_sets, threshold)


def test_large_clusters_are_resolved_without_pairwise_comparison(spark, monkeypatch):
    """Near-duplicates all link to their hub; templated pages have too much unique text to match."""
    rng = random.Random(3)
    original = generate_text(rng, 200)
    template = generate_text(rng, 160)
    near_duplicates = [apply_random_edits(rng, original, 2) for _ in range(1500)]
    pages = [
        f"{template} {generate_text(rng, rng.randint(32, 45))}" for _ in range(1500)
    ]
    docs_df = add_edge_cases(documents(spark, [*near_duplicates, *pages, None]))
    comparison_counts = []
    find_comparisons = verification._meetings

    def spy_on_comparisons(candidates_df):
        comparison_counts.append(find_comparisons(candidates_df).count())
        return find_comparisons(candidates_df)

    monkeypatch.setattr(verification, "_meetings", spy_on_comparisons)
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(collect_by_id(deduped_df)) == [0, *range(1500, 3001)]
    assert comparison_counts == [0]


def test_allowances_are_allocated_to_lowest_cost_lists():
    doc_segments = segments.Segments(
        np.zeros(4, int), np.array([3, 1, 2, 2]), None, None
    )
    exact_match_costs = np.array([0, 0, 900, 2])
    near_match_costs = np.array([1, 0, 0, 50])
    assert segments.allocate_allowances(
        doc_segments, np.array([4]), exact_match_costs, near_match_costs
    ).tolist() == [2, 1, 0, 1]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        join._build_similarity(0, 5)


def test_report_matches_sql_definition(spark, sample_data):
    report_df = near_copy_groups(spark, str(sample_data / "sf0.01"))
    assert_matches_sql_definition(report_df, "near_copy_groups", sample_data / "sf0.01")
