import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import substring_dedup
from platewise.llm.arrays import TextBlock, concat_ranges
from platewise.llm.prefix_free import sort_suffixes
from platewise.llm.queries import repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    add_edge_cases,
    generate_text,
    read_sample_documents,
)


def brute_force(texts, length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + length] for t in encoded for i in range(len(t) - length + 1)
    )
    for text in encoded:
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        yield len(text), spans, bytes(compress(text, keep_mask))


def corpus(length):
    rng = random.Random(length)

    def generate_letters(count):
        return "".join(rng.choices("abcdefghij ", k=count))

    texts = [
        *EDGE_CASE_TEXTS,
        "a" * length,
        "b" * (length + 1),
        "c" * 5000,
        "\0" * 900,
        "xyz" * 700,
    ]
    for size in (length - 1, length, length + 1, 3 * length):
        for _ in range(6):
            passage = generate_letters(size)
            texts += [
                passage + "1",
                f"{generate_text(rng, 40)}2{passage}",
                f"3{passage}4{generate_text(rng, 9)}",
            ]
    repeated_passage = generate_letters(length)
    split_passage = generate_letters(length)
    hot_passage = generate_letters(320)
    original = generate_text(rng, 500)
    texts += [
        f"{repeated_passage}5{repeated_passage}",
        split_passage,
        split_passage[:20],
        split_passage[20:],
        original,
        original,
    ]
    texts += [
        f"ä{hot_passage}ä",
        f"ô{hot_passage}ö",
        f"{generate_text(rng, 40_000)}{hot_passage}",
    ]
    texts += [
        f"{generate_text(rng, 12)}{hot_passage}{generate_text(rng, 12)}"
        for _ in range(60)
    ]
    return texts + [apply_random_edits(rng, original, 12) for _ in range(8)]


@pytest.mark.parametrize("length", [200, 45])
def test_removed_bytes_match_brute_force(spark, length):
    result = substring_dedup.remove_duplicate_substrings(
        add_edge_cases(documents(spark, corpus(length))), length
    )
    expected = dict(enumerate(brute_force(corpus(length), length)))
    assert collect_by_id(result, "n_bytes", "spans", "remaining") == expected


def test_skewed_buckets_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", 300)
    result = substring_dedup.remove_duplicate_substrings(documents(spark, corpus(200)))
    expected = dict(enumerate(brute_force(corpus(200), 200)))
    assert collect_by_id(result, "n_bytes", "spans", "remaining") == expected


def test_strip_repeats_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_text(random.Random(1), 60)
    # The characters on each side share their UTF-8 bytes next to the passage, so matches split them.
    texts = [*corpus(200), f"ä{passage}😀!", f"Ĥ{passage}😁"]
    docs = add_edge_cases(documents(spark, texts))
    stripped_df = substring_dedup.strip_repeats(docs)
    assert stripped_df.dtypes == docs.dtypes
    expected_texts = []
    for text, (size, spans, _) in zip(texts, brute_force(texts, 200), strict=True):
        boundaries = [0, *(offset for span in spans for offset in span.values()), size]
        segments = [
            (text or "").encode()[start:end] for start, end in pairwise(boundaries)
        ][::2]
        expected_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    assert expected_texts[-2:] == ["!", ""]
    assert collect_by_id(stripped_df, "text") == {
        i: (text and expected_texts[i],) for i, text in enumerate(texts)
    }


BYTE_FRAGMENTS = [
    b"\0",
    b"\xff",
    b"a",
    b"ab" * 9,
    *map(random.Random(0).randbytes, range(9, 60, 9)),
]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1).map(b"".join), min_size=1
    )
)
def test_sort_suffixes_returns_lexicographic_order(texts):
    block = TextBlock.of(pa.table({"text": texts}))
    positions = concat_ranges(block.starts, block.ends - block.starts)
    suffix_array = sort_suffixes(block, positions)
    ends = block.ends[block.row_at(suffix_array)]
    suffixes = [
        block.data[start:end].tobytes()
        for start, end in zip(suffix_array, ends, strict=True)
    ]
    assert suffixes == sorted(
        text[start:] for text in texts for start in range(len(text))
    )


def test_empty_table(spark):
    assert substring_dedup.remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, sample_data):
    docs = read_sample_documents(sample_data)
    reference_results = brute_force([doc["text"] for doc in docs], 200)
    expected = {
        doc["doc_id"]: (
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (size, spans, remaining) in zip(docs, reference_results, strict=True)
    }
    report_df = repeated_passages(spark, str(sample_data / "sf0.001"))
    assert (
        collect_by_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
