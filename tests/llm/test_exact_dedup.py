import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    spark_partition_id,
    when,
)

from platewise.llm import bloom
from platewise.llm.__main__ import main
from platewise.llm.exact_dedup import drop_copies, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_definition,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
)
from tests.support import configured, get_executed_plan

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def corpus():
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    whitespace_variants = [
        "a b",
        "a  b",
        "a\t\r\nb",
        "a \nb",
        "a\nb",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
    ]
    distinct_texts = [generate_text(rng, 8) for _ in range(150)]
    return [
        *EDGE_CASE_TEXTS,
        *whitespace_variants,
        long_text,
        long_text + "!",
        long_text,
        *distinct_texts,
        *["hot"] * 100,
    ]


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_groups_match_brute_force(spark, either_size):
    actual_df = find_exact_duplicates(add_edge_cases(documents(spark, corpus())))
    assert collect_by_id(actual_df, *COLUMNS) == brute_force(corpus())


def test_deduplication_keeps_first_occurrence_with_all_columns(spark, either_size):
    texts = corpus()
    docs_df = add_edge_cases(documents(spark, texts))
    deduped_df = drop_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = {doc_id for doc_id, group in brute_force(texts).items() if group[2]}
    assert collect_by_id(deduped_df, "text", "kept") == {
        i: (texts[i], [("kept", 7)]) for i in expected_ids
    }


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    assert collect_by_id(
        find_exact_duplicates(documents(spark, corpus())), *COLUMNS
    ) == brute_force(corpus())


def test_bloom_filter_separates_unique_rows_without_shuffle(spark):
    df = spark.range(21_000, numPartitions=3).select((col("id") % 20_000).alias("key"))
    unique_df, candidates_df = bloom.BloomFilter.of_repeated_keys(df, "key").split(df)
    assert unique_df.agg(F.min("key")).first()[0] >= 1000
    assert 2000 <= candidates_df.count() < 3000
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)


def test_bloom_filter_size_scales_with_duplicate_keys_only(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 256)
    num_copies = when(col("id") < 600, 2 + col("id") % 6).otherwise(1).cast("int")
    df = spark.range(100_000).select(
        explode(array_repeat("id", num_copies)).alias("key")
    )
    bloom_filter = bloom.BloomFilter.of_repeated_keys(df, "key")
    min_key, unique_count = (
        bloom_filter.split(df)[0].agg(F.min("key"), count("*")).first()
    )
    assert bloom_filter.words.count() <= 256
    assert min_key >= 600 and unique_count > 95_000


def test_bloom_join_does_not_broadcast_large_compressible_table(spark):
    reasons_df = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('copy ', 200) AS reason"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 2**20}):
        joined_df = bloom.bloom_join(
            spark.range(10_000).toDF("doc_id"), reasons_df, "left"
        )
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert joined_df.agg(count("*"), count("reason")).first() == (10_000, 3000)


def test_skewed_duplicate_group_is_spread_across_partitions(spark, as_if_large):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with configured(spark, no_aqe_conf):
        partition_by_doc = collect_by_id(
            find_exact_duplicates(docs_df).withColumn("task", spark_partition_id()),
            "task",
        )
    assert (
        max(Counter(partition_by_doc[doc_id] for doc_id in range(0, 9000, 3)).values())
        < 750
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_cli_report_matches_sql_definition(spark, sample_data, tmp_path):
    main(["exact_copies", str(sample_data / "sf0.01"), str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_matches_sql_definition(report_df, "exact_copies", sample_data / "sf0.01")
