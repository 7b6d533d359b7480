import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from platewise.llm.mixing import (
    TemperatureWeights,
    sample_mixture,
    classify_topic,
    mix_documents,
    rake,
)
from platewise.llm.queries import MIX_SAMPLE_FRACTION, MIX_TARGETS, source_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    records,
)
from tests.support import LARGE_DATA_CONF, configured


def topic():
    return {"topic": classify_topic(col("text"))}


def corpus(spark, size=6000):
    """Build a corpus skewed toward one source that has a different language distribution."""
    rng = random.Random(0)
    sources = rng.choices(["web", "books", "wiki", None], [12, 4, 3, 1], k=size)
    langs = [
        rng.choices(["en", "fi"], [8, 2] if s == "web" else [1, 1])[0] for s in sources
    ]
    texts = [
        rng.choice(["LICENSE", "plain"]) + " word" * rng.randint(0, 40) for _ in sources
    ]
    texts[: len(EDGE_CASE_TEXTS)] = EDGE_CASE_TEXTS
    return documents(spark, texts, source=sources, lang=langs)


def sum_tokens_by(rows, dimension, weight_col=None):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row["n_tokens"] * (
            row[weight_col] if weight_col else 1
        )
    return totals


def compute_shares(amounts):
    return {name: amount / sum(amounts.values()) for name, amount in amounts.items()}


def test_sample_matches_all_three_target_marginals(spark, either_size):
    targets = {
        "source": {"web": 4, "books": 3, "wiki": 2, None: 1},
        "lang": {"en": 0.55, "fi": 0.45},
        "topic": {"legal": 1, "general": 2},
    }
    rows = records(sample_mixture(add_edge_cases(corpus(spark)), targets, 0.3, topic()))
    assert len(rows) == 6000
    for dimension, weights in targets.items():
        expected = compute_shares(weights)
        assert compute_shares(
            sum_tokens_by(rows, dimension, "probability")
        ) == pytest.approx(expected, abs=1e-5)
        assert compute_shares(sum_tokens_by(rows, dimension, "kept")) == pytest.approx(
            expected, abs=0.03
        )
    weighted_total = sum_tokens_by(rows, "lang", "probability").total()
    assert weighted_total == pytest.approx(0.3 * sum_tokens_by(rows, "lang").total())


def test_keeps_all_of_scarce_source_and_drops_unlisted_sources(spark, either_size):
    rows = records(
        sample_mixture(corpus(spark), {"source": {"web": 1, "wiki": 9}}, 0.5)
    )
    available_tokens = sum_tokens_by(rows, "source")
    expected_tokens = sum_tokens_by(rows, "source", "probability")
    assert sum_tokens_by(rows, "source", "kept")["wiki"] == available_tokens["wiki"]
    assert expected_tokens["books"] == expected_tokens[None] == 0
    assert expected_tokens.total() == pytest.approx(available_tokens.total() / 2)


def test_rare_and_null_sources_have_separate_targets(spark, either_size):
    sources = ["big"] * 300 + [f"host{i}" for i in range(99)] + [None]
    docs = documents(spark, ["word"] * 400, source=sources)
    probabilities = collect_by_id(
        sample_mixture(docs, {"source": TemperatureWeights(0)}, 0.3), "probability"
    )
    assert [probabilities[i][0] for i in (0, 300, 399)] == pytest.approx(
        [20 / 300, 1, 1]
    )


def test_hot_source_is_downsampled_relative_to_long_tail(spark, either_size):
    sources = ["hot"] * 1000 + [f"host{i}" for i in range(2000)]
    docs = documents(spark, ["word"] * 3000, source=sources, lang=["en"] * 3000)
    probabilities = collect_by_id(
        sample_mixture(docs, MIX_TARGETS, MIX_SAMPLE_FRACTION, topic()), "probability"
    )
    rate = 1500 / (1000**0.5 + 2000)
    expected = [rate / 1000**0.5] * 1000 + [rate] * 2000
    assert [probabilities[i][0] for i in range(3000)] == pytest.approx(expected)


def test_large_data_path_samples_same_documents(spark):
    targets = {"source": TemperatureWeights(0.2), "topic": TemperatureWeights(0.5)}
    docs = add_edge_cases(corpus(spark, 500))
    docs = docs.select(*(f"`{name}`" for name in reversed(docs.columns)))
    expected = collect_by_id(mix_documents(docs, targets, 0.5, topic()), "text")
    with configured(spark, LARGE_DATA_CONF):
        mixed_df = mix_documents(docs, targets, 0.5, topic())
        assert mixed_df.columns == docs.columns
        assert collect_by_id(mixed_df, "text") == expected


def test_raking_terminates_on_conflicting_targets(spark, either_size, caplog):
    docs = documents(spark, ["word " * 100] * 2, source=["a", "b"], lang=["en", "fi"])
    sampled_df = sample_mixture(
        docs, {"source": {"a": 1, "b": 9}, "lang": TemperatureWeights(0)}, 0.5
    )
    assert [row["probability"] for row in records(sampled_df)] == pytest.approx(
        [0.5, 0.5]
    )
    assert "cannot all be met" in caplog.text


def test_sampling_is_independent_of_partitioning(spark):
    targets = {"source": TemperatureWeights(0.5), "topic": TemperatureWeights(0.5)}
    docs = add_edge_cases(corpus(spark, 500)).repartition(5)
    mixed_df = mix_documents(docs, targets, 0.5, topic())
    assert mixed_df.columns == docs.columns
    sampled_df = sample_mixture(corpus(spark, 500), targets, 0.5, topic())
    assert collect_by_id(mixed_df) == collect_by_id(sampled_df.filter("kept"))


def test_raking_preserves_cell_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    categories = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    a, b, c, d = tokens * rake(
        tokens, categories, [np.array([30.0, 70]), np.array([50.0, 50])]
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((30, 50, 6))


def test_conflicting_targets_log_warning(caplog):
    targets = [np.array([10.0, 90]), np.array([50.0, 50])]
    probabilities = rake(np.array([100.0, 100]), np.array([[0, 1], [0, 1]]), targets)
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    assert "cannot all be met" in caplog.text


@pytest.mark.parametrize("texts", [[], [None, ""], ["word " * 300_000]])
def test_degenerate_inputs_are_sampled_uniformly(spark, either_size, texts):
    sampled_df = sample_mixture(
        documents(spark, texts), {"source": TemperatureWeights(0.5)}, 0.25
    )
    assert collect_by_id(sampled_df, "probability") == dict.fromkeys(
        range(len(texts)), (0.25,)
    )


def test_report_applies_temperature_weights_to_languages(spark, sample_data):
    rows = records(source_mixture(spark, str(sample_data / "sf0.01")))
    available_tokens = sum_tokens_by(rows, "lang")
    expected_tokens = sum_tokens_by(rows, "lang", "probability")
    assert compute_shares(expected_tokens) == pytest.approx(
        compute_shares({k: v**0.5 for k, v in available_tokens.items()}), 1e-4
    )
    assert expected_tokens.total() == pytest.approx(
        MIX_SAMPLE_FRACTION * available_tokens.total()
    )
