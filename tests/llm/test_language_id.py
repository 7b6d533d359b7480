import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewise.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    learn_profiles,
)
from platewise.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    read_sample_documents,
)

ALPHABETS = {"aa": "aeiklmnoSTä", "bb": "abdegoruwß", "cc": "абвгдеЖИ𐐀"}


def generate_language_text(rng, lang, num_words):
    words = (
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(1, 7)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice([" ", " ", ", ", "\n", "-42 "]) for word in words)


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            c.lower()[0] if c.isalpha() else " " for c in text or ""
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def brute_force(text, profiles, size, missing_penalty):
    doc_profile = build_ngram_profile([text], size)
    if not doc_profile:
        return "und", 0.0

    def distance(lang):
        ranks = {ngram: rank for rank, ngram in enumerate(profiles[lang])}
        return sum(
            abs(i - ranks.get(ngram, i + missing_penalty))
            for i, ngram in enumerate(doc_profile)
        )

    nearest_lang = min(sorted(profiles), key=distance)
    return nearest_lang, pytest.approx(
        1 - distance(nearest_lang) / (missing_penalty * len(doc_profile))
    )


def test_profiles_and_distances_match_brute_force(spark):
    rng = random.Random(0)
    langs = rng.choices(list(ALPHABETS), k=120)
    texts = [generate_language_text(rng, lang, rng.randint(1, 80)) for lang in langs]
    texts += [
        *EDGE_CASE_TEXTS,
        "12 + 3!",
        "漢字",
        generate_language_text(rng, "aa", 2000)
        + generate_language_text(rng, "bb", 60_000),
    ]
    langs += ["letterless"] * 3 + [None] * (len(texts) - 123)
    docs = add_edge_cases(documents(spark, texts, lang=langs))

    profiles = learn_profiles(docs, 200)
    labeled_texts = list(zip(texts, langs, strict=True))
    assert profiles == {
        label: build_ngram_profile(
            [t for t, lang in labeled_texts if lang == label], 200
        )
        for label in ALPHABETS
    }
    actual = collect_by_id(identify_languages(docs, profiles, 60), "lang_pred", "score")
    assert actual == {
        i: brute_force(text, profiles, 60, 200) for i, text in enumerate(texts)
    }
    assert actual[len(texts) - 1][0] == "bb"


def test_ties_are_broken_alphabetically(spark):
    predictions_df = identify_languages(
        documents(spark, ["a"]), {"y": ["a"], "x": ["a"]}
    )
    assert collect_by_id(predictions_df, "lang_pred") == {0: ("x",)}


def test_filter_rejects_unknown_and_ambiguous_languages(spark):
    rng = random.Random(1)
    profiles = {
        lang: build_ngram_profile([generate_language_text(rng, lang, 5000)], 1000)
        for lang in ("aa", "bb")
    }
    profiles["twin of bb"] = profiles["bb"][:-1]
    texts = [
        generate_language_text(rng, "aa", 200),
        generate_language_text(rng, "aa", 4),
        generate_language_text(rng, "cc", 200),
        "1",
        None,
    ]
    texts.append(generate_language_text(rng, "bb", 200))
    docs = add_edge_cases(documents(spark, texts))
    filtered_df = filter_by_language_confidence(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert sorted(collect_by_id(filtered_df)) == [0, 1]


def test_empty_input_and_empty_profiles(spark):
    assert learn_profiles(documents(spark, [])) == {}
    assert identify_languages(documents(spark, []), {"x": ["a"]}).isEmpty()
    predictions_df = identify_languages(documents(spark, ["some text"]), {})
    assert collect_by_id(predictions_df, "lang_pred", "score") == {0: ("und", 0.0)}


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = read_sample_documents(sample_data, "sf0.01")
    held_out_ids = {
        d["doc_id"] for d in docs if zlib.crc32(str(d["doc_id"]).encode()) % 4 == 2
    }
    mislabeled_docs = [
        doc | {"lang": "leak"} if doc["doc_id"] in held_out_ids else doc for doc in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabeled_docs), tmp_path / "documents.parquet"
    )
    actual = collect_by_id(
        predicted_languages(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert {
        doc_id for doc_id, (is_held_out, _) in actual.items() if is_held_out
    } == held_out_ids
    assert all(lang != "leak" for _, lang in actual.values())
    assert sum(
        actual[doc["doc_id"]] == (True, doc["lang"]) for doc in docs
    ) >= 0.98 * len(held_out_ids)
