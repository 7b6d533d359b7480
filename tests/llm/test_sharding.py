import random
import zlib
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, shiftright

from platewise.llm.queries import hilbert_shards
from platewise.llm.sharding import (
    arrange_shards,
    assign_shards,
    hilbert_index,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    records,
)
from tests.support import configured, get_executed_plan, collect_rows


def validate_and_group_shards(df, num_shards):
    """Group rows by shard, checking that each shard is a contiguous range of the Hilbert curve."""
    rows = sorted(records(df), key=lambda row: (row["shard"], row["slot"]))
    assert rows == sorted(rows, key=lambda row: (row["curve_index"], row["doc_id"]))
    shards = defaultdict(list)
    for row in rows:
        assert 0 <= row["shard"] < num_shards and row["slot"] == len(
            shards[row["shard"]]
        )
        shards[row["shard"]].append(row)
    return [shards[shard_id] for shard_id in range(num_shards)]


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    coords = [shiftright("id", bits * axis) % 2**bits for axis in range(axes)]
    grid_df = spark.range(2 ** (axes * bits))
    points = sorted(collect_rows(grid_df.select(hilbert_index(coords, bits), *coords)))
    assert [point[0] for point in points] == list(range(len(points)))
    for (_, *cell), (_, *next_cell) in pairwise(points):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell, strict=True)) == 1


def test_row_counts_are_balanced_despite_skew(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *["same"] * 200,
        *(generate_text(rng, 9) for _ in range(94)),
    ]
    sources = [rng.choice(["hot", "hot", "ä", None]) for _ in texts]
    docs = add_edge_cases(documents(spark, texts, source=sources))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = assign_shards(docs, 7, ["source", "lang", length("text")], "rows")
        assert {len(shard) for shard in validate_and_group_shards(result, 7)} == {
            43,
            44,
        }
    encoded = [(text or "").encode() for text in texts]
    expected = {i: (len(text) + 16, zlib.crc32(text)) for i, text in enumerate(encoded)}
    assert collect_by_id(result, "size", "text_crc32") == expected


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "xxhash64(id) AS doc_id",
        "'text' AS text",
        "id % 64 AS quality",
        "date_add(date'2024-01-01', int(id div 64)) AS day",
        "'stale' AS slot",
    )
    manifest = records(
        write_shards(docs, str(tmp_path / "shards"), 16, ["quality", "day"])
    )
    assert [shard["documents"] for shard in manifest] == [256] * 16
    assert sum(s["min_quality"] <= 20 <= s["max_quality"] for s in manifest) == 4
    assert (
        sum(str(s["min_day"]) <= "2024-02-05" <= str(s["max_day"]) for s in manifest)
        == 4
    )
    (file,) = (tmp_path / "shards" / "shard=3").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(256))


@pytest.mark.parametrize("law", ["bytes", "rows"])
def test_written_shards_match_assignments(spark, tmp_path, law):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 600),
        *["same"] * 80,
        *(generate_text(rng, 9) for _ in range(90)),
    ]
    sources = [rng.choice(["hot", "hot", "ä", None]) for _ in texts]
    docs = add_edge_cases(documents(spark, texts, source=sources))
    output_dir = tmp_path / "shards"
    with configured(spark, {"spark.sql.shuffle.partitions": 11}):
        write_shards(docs, str(output_dir), 3, ["source", "lang"], law)
    written_df = spark.read.parquet(str(output_dir))
    assigned_df = assign_shards(docs, 3, ["source", "lang"], law)
    assert collect_by_id(written_df, "shard", "slot") == collect_by_id(
        assigned_df, "shard", "slot"
    )
    assert collect_by_id(written_df, "text") == {
        i: (text,) for i, text in enumerate(texts)
    }
    assert set(written_df.columns) == {*docs.columns, "slot"}
    slots_per_file = [
        pq.ParquetFile(f).read()["slot"].to_pylist()
        for f in output_dir.glob("*/*.parquet")
    ]
    assert len(slots_per_file) > 3
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_texts_are_shuffled_once(spark):
    docs = documents(spark, ["one", "two", "three"], source=["a", "b", None])
    assert (
        get_executed_plan(arrange_shards(docs, 2, ["source"])).count("Exchange ") == 1
    )


def test_empty_table(spark, tmp_path):
    assert assign_shards(documents(spark, []), 4, ["source", "lang"]).isEmpty()
    assert write_shards(
        documents(spark, []), str(tmp_path / "shards"), 4, ["source"]
    ).isEmpty()


def test_report_balances_shards_by_bytes(spark, sample_data):
    shards = validate_and_group_shards(
        hilbert_shards(spark, str(sample_data / "sf0.1")), 40
    )
    sizes = [[row["size"] for row in shard] for shard in shards]
    mean_shard_size = sum(map(sum, sizes)) / 40
    max_doc_size = max(map(max, sizes))
    assert all(abs(sum(shard) - mean_shard_size) <= max_doc_size for shard in sizes)
