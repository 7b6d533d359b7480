"""Tests for language model tagging. The pipeline defined here is a stub, not a real model."""

from types import SimpleNamespace

import pytest

from platewise.models.language_model import (
    FINNISH_MODEL,
    menu_tokens_language_model,
    tag_menus,
)
from tests.support import configured, menu, collect_rows, write_tables


def test_tag_menus_loads_pipeline_once_and_extracts_words(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_pipeline():
        def make_token(text):
            lemma = {"kalaa": "Kala", "burgerit": "burger", "hmm": " "}.get(text, text)
            tag = "NUM" if text.isdigit() else "NOUN"
            return SimpleNamespace(
                text=text,
                lemma_=lemma,
                pos_=tag,
                is_stop=text == "ja",
                is_space=not text,
            )

        load_count.add(1)
        return SimpleNamespace(
            pipe=lambda texts: (map(make_token, text.split(" ")) for text in texts)
        )

    texts = ["KALAA (L) ja 2, burgerit hmm 180g", "!"] * 10
    menus_df = spark.createDataFrame(
        [(text,) for text in texts], "menu_raw string"
    ).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = collect_rows(tag_menus(menus_df, load_pipeline))

    assert load_count.value == 1
    assert [words for _, _, words in actual] == [["kala", "180g"], []] * 10
    assert [tuple(token.values()) for token in actual[0][1][:3]] == [
        ("kalaa", "Kala", "NOUN", False),
        ("ja", "ja", "NOUN", True),
        ("2", "2", "NUM", False),
    ]


def test_finnish_model_lemmatizes_words(spark, tmp_path):
    pytest.importorskip(FINNISH_MODEL)
    data_dir = write_tables(tmp_path, menus_bronze=[menu("Kalaa ja perunoita")])
    assert collect_rows(menu_tokens_language_model(spark, data_dir))[0][-1] == [
        "kala",
        "peruna",
    ]
