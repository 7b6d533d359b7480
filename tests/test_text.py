"""Check text processing on hand-picked cases and against a Python regex reference.

The malformed strings are synthetic test data.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, decode, explode, lit, lpad, split, unhex

from platewise.functions import text
from platewise.functions.lemmas import load_ending_stripper
from platewise.operators.lexicon import Lexicon
from platewise.plans.menu_text import menu_tokens_user_lemmatizer
from platewise.plans.views import read_lexicon, read_menu_log
from platewise.plans.word_report import build_word_report
from tests.support import (
    assert_matches_sql_definition,
    configured,
    run_reference_query,
    menu,
    collect_rows,
    write_tables,
)

TEXT_FRAGMENTS = [
    "http",
    "://",
    "(",
    ")",
    " ",
    "\n",
    "\u00a0",
    "a",
    "Ö",
    "é",
    "İ",
    "7",
    "٣",
    "²",
    "😀",
    ",",
]


def evaluate(spark, column_func, texts: list[str]) -> list:
    df = spark.range(1).select(explode(lit(texts)).alias("menu_raw"))
    return [value for (value,) in collect_rows(df.select(column_func("menu_raw")))]


@pytest.fixture
def lexicon(spark, awkward_dir) -> Lexicon:
    return read_lexicon(spark, awkward_dir)


@pytest.mark.parametrize(
    ("raw", "clean"),
    [
        ("Kala-2 (L (G)M)É", "kala 2 m  "),
        ("a http://x\u00a0b", "a  b"),
        ("kalahttps://x HTTP://y http", "kala http   y http"),
        ("a \n (b\nc) d (e", "a  d  e"),
        ("a (b http://x) c", "a  b  c"),
        ("\u212aİa\u0308٣²", "  a ٣ "),
    ],
)
def test_clean_text(spark, raw, clean):
    assert evaluate(spark, text.clean_text, [raw]) == [clean]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join), min_size=40
    )
)
def test_optimized_patterns_match_stepwise_cleaning(spark, texts):
    def clean_stepwise(raw: str) -> str:
        replacements = {
            text.LINK: "",
            text.BRACKETED_NOTE: " ",
            text.SPECIAL_CHARACTER: " ",
        }
        for pattern, replacement in replacements.items():
            raw = re.sub(pattern, replacement, raw)
        return raw.lower()

    expected = [clean_stepwise(raw) for raw in texts]
    assert evaluate(spark, text.clean_text, texts) == expected
    for tokens, clean in zip(
        evaluate(spark, text.tokenize, texts), expected, strict=True
    ):
        assert tokens == [token for token in clean.split() if not token.isdecimal()]


def test_tokenize_matches_clean_text_for_all_unicode_characters(spark):
    code_points_df = spark.range(0x110000).filter("id NOT BETWEEN 55296 AND 57343")
    character = decode(unhex(lpad(F.hex("id"), 8, "0")), "UTF-32")
    raw = concat(lit("a"), character, lit("B"))
    is_mismatch = text.tokenize(raw) != split(text.clean_text(raw), " ")
    assert collect_rows(code_points_df.filter(is_mismatch)) == []


def test_clean_words(spark):
    actual = evaluate(spark, text.clean_words, ["Kala, , a-b\u00a09,50€ --", " "])
    assert actual == [["Kala", "ab", "950"], []]


def test_chart_title_capitalizes_only_first_character_of_name(spark):
    titles = evaluate(
        spark, lambda name: text.chart_title("> ", name), ["ätö BBQ", " aino", ""]
    )
    assert titles == ["> Ätö bbq", ">  aino", "> "]


@pytest.mark.parametrize(
    ("raw", "words"),
    [
        pytest.param(
            "ja 12 sekä 180g", ["ja", "180g"], id="stop words and numbers go first"
        ),
        pytest.param(
            "Burgerit sulo brgr", ["suloinen"], id="house words go after lookup"
        ),
        pytest.param(
            "kalaa kala kalaa", ["kala", "kalanen", "kala"], id="lookup happens once"
        ),
        pytest.param("tyhjä väli", [], id="blank lemmas go"),
        pytest.param(None, [], id="no text"),
    ],
)
def test_token_filtering_and_lemmatization_order(
    spark, lexicon, either_size, raw, words
):
    menus_df = spark.range(1).select(lit(raw).cast("string").alias("menu_raw"))
    assert collect_rows(lexicon.with_word_list(menus_df)) == [(raw, words)]
    assert [word for _, word in sorted(collect_rows(lexicon.words(menus_df)))] == words


def test_lemmas_are_lowercased_consistently_across_code_paths(
    spark, tmp_path, either_size
):
    """Spark has a lowercase mapping for U+A7CB, but some Python versions do not."""
    data_dir = write_tables(
        tmp_path, menus_bronze=[menu("kala")], word_forms=[("kala", "\ua7cb")]
    )
    lexicon = read_lexicon(spark, data_dir)
    menus_df = read_menu_log(spark, data_dir)
    assert collect_rows(lexicon.with_word_list(menus_df).select("words")) == [
        (["\u0264"],)
    ]
    assert collect_rows(lexicon.words(menus_df).select("word")) == [("\u0264",)]


def test_long_texts_are_not_truncated(spark, lexicon):
    raw = "keittoa " * 20_000 + " " * 100_000 + "7" * 100_000 + "(" * 100_000 + "loppu"
    menus_df = spark.range(1).select(lit(raw).alias("menu_raw"))
    actual_df = lexicon.with_word_list(menus_df).select(
        "words", text.clean_text("menu_raw")
    )
    ((words, clean),) = collect_rows(actual_df)
    assert words == ["keitto"] * 20_000 + ["loppu"]
    assert clean == raw.replace("(", " ")


def test_strips_one_suffix_if_stem_is_long_enough():
    stems = map(
        load_ending_stripper(), ["kalalla", "teen", "ten", "olla", "pastan", "kanant"]
    )
    assert list(stems) == ["kala", "tee", "ten", "olla", "pasta", "kanan"]


def test_custom_lemmatizer_is_loaded_once_per_task(spark, tmp_path):
    load_count = spark.sparkContext.accumulator(0)

    def load_lemmatizer():
        load_count.add(1)
        return {"keitto": "SOUP", "piffi": "Burger", "vesi": " "}.get

    data_dir = write_tables(
        tmp_path, menus_bronze=[menu("Keitto piffi vesi muu")] * 200
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_rows(
            menu_tokens_user_lemmatizer(spark, data_dir, load_lemmatizer)
        )

    assert [row[-1] for row in actual] == [["soup"]] * 200
    assert load_count.value <= spark.sparkContext.defaultParallelism


def test_word_report_runs_on_named_table(spark, awkward_dir, lexicon, tmp_path):
    read_menu_log(spark, awkward_dir).createOrReplaceTempView("bronze")

    report = build_word_report(spark, "bronze", lexicon, str(tmp_path))

    vocabulary_size, menu_count = run_reference_query(
        "SELECT count(DISTINCT word), (SELECT count(*) FROM worded_menus) FROM menu_words",
        awkward_dir,
    ).fetchone()
    assert report.vocabulary_size == vocabulary_size
    assert report.non_null_counts == dict.fromkeys(
        spark.table("bronze").columns, menu_count
    )
    assert_matches_sql_definition(report.menus, "menu_tokens", awkward_dir)
    assert_matches_sql_definition(report.top_words, "menu_word_report", awkward_dir)
