import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    add_edge_cases,
    generate_text,
    records,
    read_sample_documents,
)

pytestmark = pytest.mark.usefixtures("vocabularies")


def test_each_stage_removes_its_target_documents(spark, sample_data, tmp_path):
    rows = read_sample_documents(sample_data)
    original = max(rows, key=lambda row: len(set(row["text"].split())))
    injected_texts = {
        "language_id": "1234 ### 5678",
        "exact_dedup": original["text"].replace(" ", " \t"),
        "near_dedup": apply_random_edits(random.Random(0), original["text"], 10),
    }
    injected_ids = {name: 10**6 + i for i, name in enumerate(injected_texts)}
    rows += [
        original | {"doc_id": injected_ids[name], "text": text}
        for name, text in injected_texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    *filters, (_, packing) = corpus_pipeline.STAGES
    before = collect_by_id(docs, *docs.columns)
    for name, stage in filters:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert filtered_df.schema == docs.schema
        after = collect_by_id(filtered_df, *filtered_df.columns)
        assert after.items() < before.items()
        if name in injected_texts:
            assert injected_ids[name] in before.keys() - after.keys()
            assert len(after) > 0.8 * len(before)
        docs, before = filtered_df, after
    assert {
        row["doc_id"] for row in records(packing(spark, docs, str(tmp_path)))
    } == before.keys()


@pytest.fixture
def odd_docs(spark):
    """Build three null or blank texts, a text with exact and near duplicates, and a long text."""
    rng = random.Random(0)
    text = generate_text(rng, 300)
    texts = [
        None,
        "",
        " \n",
        text,
        text,
        apply_random_edits(rng, text, 2),
        generate_text(rng, 30_000),
    ]
    langs = ["aa", None, "aa", "aa", "aa", None, "aa"]
    return documents(
        spark, texts, lang=langs, source=[None, "web", "web", None, "web", "web", ""]
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.language_id, {3, 4, 5, 6}),
        (corpus_pipeline.exact_dedup, {0, 2, 3, 5, 6}),
        (corpus_pipeline.near_dedup, {0, 1, 2, 3, 6}),
    ],
)
def test_filters_handle_edge_case_rows(spark, odd_docs, stage, expected):
    edge_case_df = add_edge_cases(odd_docs)
    filtered_df = stage(spark, edge_case_df, "")
    assert filtered_df.dtypes == edge_case_df.dtypes
    input_rows = collect_by_id(odd_docs, *odd_docs.columns)
    assert collect_by_id(filtered_df, *odd_docs.columns) == {
        doc_id: input_rows[doc_id] for doc_id in expected
    }


@pytest.mark.parametrize("stage", [corpus_pipeline.mixing, corpus_pipeline.packing])
def test_duplicate_rows_and_extra_columns_do_not_affect_output(spark, odd_docs, stage):
    baseline_df = stage(spark, odd_docs, "")
    edge_case_df = stage(spark, add_edge_cases(odd_docs), "").select(
        baseline_df.columns
    )
    expected = records(baseline_df.orderBy(baseline_df.columns))
    assert expected and records(edge_case_df.orderBy(baseline_df.columns)) == expected


def test_empty_corpus_passes_through_every_stage(spark, sample_data, tmp_path):
    schema = pq.read_schema(sample_data / "sf0.001" / "documents.parquet")
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
