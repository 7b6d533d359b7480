import random
import re
from collections import Counter

from platewise.llm.quality_rules import (
    QualityThresholds,
    clean_documents,
    evaluate_quality,
)
from platewise.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    read_sample_documents,
    words,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
COLUMNS = (*SIGNALS, "n_removed_lines", "kept")


def compute_signals(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    n_symbols, n_dup_lines = sum(c in "#*$%&|<>" for c in text), len(lines) - len(
        set(lines)
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def brute_force(texts, hosts, thresholds=QualityThresholds()):
    def normalize_lines(text):
        collapsed_lines = (" ".join(words(line)) for line in (text or "").split("\n"))
        return [re.sub("[0-9]+", "0", line.lower()) for line in collapsed_lines if line]

    host_sizes = Counter(hosts)
    pages = list(zip(hosts, texts, strict=True))
    doc_freq = Counter(
        (host, line) for host, text in pages for line in set(normalize_lines(text))
    )
    results = {}
    for doc_id, (host, text) in enumerate(pages):
        max_doc_freq = max(
            thresholds.max_line_documents, thresholds.max_line_share * host_sizes[host]
        )
        max_doc_freq = min(max_doc_freq, thresholds.max_line_documents_any_host)
        lines, signals = normalize_lines(text), compute_signals(text or "")
        remaining_lines = [
            line for line in lines if doc_freq[host, line] <= max_doc_freq
        ]
        has_enough_text = len(
            "".join(remaining_lines)
        ) >= thresholds.min_remaining_share * len("".join(lines))
        results[doc_id] = (
            *signals,
            len(lines) - len(remaining_lines),
            has_enough_text and not signals[-1],
        )
    return results


def test_quality_results_match_brute_force(spark, either_size):
    rng = random.Random(0)
    common_lines = [generate_text(rng, rng.randint(3, 25)) for _ in range(12)] + [
        "",
        " \r",
        "<b>#1 & 50%</b>",
    ]

    def generate_line():
        return rng.choice(
            [
                generate_text(rng, 12),
                rng.choice(common_lines),
                f"PAGE  {rng.randint(1, 999)}",
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(150)
    ]
    repeated_phrase = generate_text(rng, 9)
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 8,
        "la " * 9,
        f"{repeated_phrase} {generate_text(rng, 50_000)} {repeated_phrase}",
    ]
    texts += [
        f"{repeated_phrase} {generate_text(rng, num_words)} {repeated_phrase}"
        for num_words in (41, 42)
    ]
    texts += ["ab cd\n" * 30_000]
    hosts = rng.choices(["big", "small", None], [6, 1, 2], k=len(texts))
    thresholds = QualityThresholds(max_line_documents=3, max_line_share=0.1)
    quality_df = evaluate_quality(
        add_edge_cases(documents(spark, texts, source=hosts)), limits=thresholds
    )
    assert collect_by_id(quality_df, *COLUMNS) == brute_force(texts, hosts, thresholds)


def test_removes_footer_per_host_and_drops_mostly_boilerplate_pages(spark):
    rng = random.Random(1)
    footer = generate_text(rng, 25)
    bodies = [generate_text(rng, 40) for _ in range(7)]
    texts = [f"{body}\n{footer}\n\nbye {body[:9]}" for body in bodies] + [
        f"hello\n{footer}"
    ]
    docs = add_edge_cases(documents(spark, texts, source=["a"] * 6 + ["b", "a"]))
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    without_footer = {i: (texts[i].replace(f"{footer}\n", ""),) for i in range(6)}
    assert collect_by_id(cleaned_df, "text") == without_footer | {6: (texts[6],)}


def test_removes_footer_regardless_of_host_size(spark):
    # The pages are synthetic. Each repeated line appears on fewer than 0.5% of them.
    rng = random.Random(2)
    footer = generate_text(rng, 25)
    quote = generate_text(rng, 25)
    texts = [footer] + [
        f"{generate_text(rng, 40)}\n{line}" for line in [footer] * 30 + [quote] * 30
    ]
    texts += [generate_text(rng, 20) for _ in range(8000)]
    quality_df = evaluate_quality(documents(spark, texts, source=["hot"] * len(texts)))
    expected = [(1, False)] + [(1, True)] * 30 + [(0, True)] * 8030
    assert collect_by_id(quality_df, "n_removed_lines", "kept") == dict(
        enumerate(expected)
    )


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, sample_data):
    docs = read_sample_documents(sample_data, "sf0.01")
    expected = brute_force(
        [doc["text"] for doc in docs], [doc["source"] for doc in docs]
    )
    actual = collect_by_id(
        quality_verdicts(spark, str(sample_data / "sf0.01")), *COLUMNS
    )
    assert actual == {doc["doc_id"]: expected[i] for i, doc in enumerate(docs)}
