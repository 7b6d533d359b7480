import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewise.llm import tokenizing
from platewise.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    lower_bound,
    pack_pieces,
)
from platewise.llm.queries import packed_sequences
from platewise.llm.tokenizing import (
    DeduplicatingEncoder,
    default_tokenizer_path,
    tokenize_into_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    add_edge_cases,
    generate_text,
    records,
    read_sample_documents,
)


def validate_and_group_sequences(rows, capacity):
    """Group rows by sequence, checking offsets, capacity, and per-partition counts and bounds."""
    sequences = defaultdict(list)
    partitions = defaultdict(set)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequence_rows = sequences[row["sequence_id"]]
        assert row["offset"] == sum(previous["length"] for previous in sequence_rows)
        assert row["offset"] + row["length"] <= capacity
        sequence_rows.append(row)
        partitions[row["partition"]].add(row["sequence_id"])
    for row in rows:
        assert (
            row["lower_bound"]
            <= row["n_sequences"]
            == len(partitions[row["partition"]])
        )
    return sequences


def compute_min_sequences(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        compute_min_sequences(rest, capacity, o) for o in options if max(o) <= capacity
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(vocabularies, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 500)
    tokenizer_json = (vocabularies / vocabulary).read_text(encoding="utf-8")
    encoder = DeduplicatingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000\0.,.,'!1äあ😀",
        " ",
        " ",
        "  ",
    ]
    fragments += [
        "the",
        "s",
        "'ll",
        "Soup",
        "<|endoftext|>",
        "<|",
        "e\u0301",
        "\ua7cbႠ",
    ]
    rng = random.Random(0)
    for _ in range(60):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(50)
        ]
        ids, counts = encoder.encode(pa.array([text.encode() for text in texts]))
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    assert encoder.encode(pa.array([b""]))[1].tolist() == [0]


def test_documents_round_trip_through_packed_sequences(spark, vocabularies):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        " the" * 63,
        " the" * 64,
        " the" * 127,
        generate_text(rng, 20_000),
    ]
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)] + [
        "same"
    ] * 20
    pieces_df = tokenize_into_pieces(
        add_edge_cases(documents(spark, texts)), default_tokenizer_path(), 64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "-1 AS offset"), 64, partition_pieces=200
    )
    rows = sorted(records(packed_df), key=lambda row: (row["doc_id"], row["piece"]))
    tokens_by_sequence = {
        row["sequence_id"]: row["token_ids"]
        for row in records(assemble_sequences(packed_df))
    }
    assert tokens_by_sequence.keys() == validate_and_group_sequences(rows, 64).keys()

    restored = [[] for _ in texts]
    for row in rows:
        doc_tokens = restored[row["doc_id"]]
        assert row["start"] == len(doc_tokens) and (
            row["piece"] == 0 or row["length"] == 64
        )
        sequence = np.frombuffer(tokens_by_sequence[row["sequence_id"]], "<u4").tolist()
        doc_tokens += sequence[row["offset"] : row["offset"] + row["length"]]
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    assert restored == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 24).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_lower_bound_never_exceeds_optimum(case):
    capacity = case[0]
    lengths = sorted(case[1][:8], reverse=True)
    bound = lower_bound(np.array(lengths, int), capacity)
    num_sequences = len(set(pack_best_fit(np.array(lengths, int), capacity)[0]))
    assert (
        sum(lengths) / capacity
        <= bound
        <= compute_min_sequences(lengths, capacity)
        <= num_sequences
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([70] * 10 + [35] * 10), 100) == 15


def test_best_fit_picks_tightest_sequence_and_rejects_oversized_pieces():
    sequences, offsets = pack_best_fit(np.array([12, 9, 9, 2]), 20)
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 9, 18])
    with pytest.raises(ValueError, match="between 1 and 20"):
        pack_best_fit(np.array([21]), 20)


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "20 + pmod(xxhash64(id), 31) AS length"
    )
    baseline_rows, exchanged_rows = (
        records(pack_pieces(pieces_df, 100, 100, exchanges)) for exchanges in (0, 3)
    )
    assert sorted(row["doc_id"] for row in exchanged_rows) == list(range(3000))
    assert len(validate_and_group_sequences(exchanged_rows, 100)) < len(
        validate_and_group_sequences(baseline_rows, 100)
    )


def test_report_packs_all_tokens_with_minimal_padding(spark, sample_data, vocabularies):
    rows = records(packed_sequences(spark, str(sample_data / "sf0.01")))
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    expected = []
    for doc in read_sample_documents(sample_data, "sf0.01"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(ids, range((len(ids) - 1) % 2048 + 1, len(ids), 2048))
        expected += [
            (doc["doc_id"], i, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    actual = [
        (row["doc_id"], row["piece"], row["length"], row["ids_crc32"]) for row in rows
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        len(validate_and_group_sequences(rows, 2048))
        <= 1.01 * sum(row["length"] for row in rows) / 2048
    )
