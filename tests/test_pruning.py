"""Check that a micro-batch reads only the affected partitions, even with late-arriving rows."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from platewise.jobs import JOBS
from tests.support import (
    add_rows,
    assert_same_rows,
    menu,
    review,
    write_tables,
)

MONTHS = [f"{year}-{month:02}" for year in (2021, 2022, 2023) for month in range(1, 13)]
REVIEWS = [
    review(100 * month_index + minute, f"{month}-01 00:0{minute}")
    for month_index, month in enumerate(MONTHS)
    for minute in range(9)
]
MENUS = [
    menu(id=n, day=f"{month}-01", time=f"{month}-01 06:00")
    for n, month in enumerate(MONTHS)
]


def get_month_partitions(*months: str) -> set[int]:
    return {12 * int(month[:4]) + int(month[5:]) for month in months}


@contextmanager
def unreadable(files: list[Path]):
    """Temporarily corrupt the files so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def list_files_outside_partitions(directory: Path, partitions: set[int]) -> list[Path]:
    files = list(directory.rglob("part=*/*.parquet"))
    assert len(files) == len(MONTHS)
    return [
        file for file in files if int(file.parent.name.split("=")[1]) not in partitions
    ]


def test_menu_deduplication_reads_only_affected_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", menus_bronze=MENUS)
    out_dir = tmp_path / "out"
    JOBS["stream_ingest_menus"](spark, data_dir, str(out_dir))
    new_menus = [
        menu(id=2, time="2021-03-20 06:00"),
        menu(id=99, time="2023-12-20 06:00"),
    ]
    add_rows(data_dir, "menus", [*new_menus, MENUS[2], MENUS[-1]])
    log_files = list(Path(data_dir, "menus_bronze.parquet").iterdir())
    with unreadable(
        log_files
        + list_files_outside_partitions(
            out_dir, get_month_partitions("2021-03", "2023-12")
        )
    ):
        inserted_df = JOBS["stream_ingest_menus"](spark, data_dir, str(out_dir))
    assert_same_rows(inserted_df, new_menus)


def test_burst_spans_month_partition_boundary(spark, tmp_path):
    evening_reviews = [
        review(n, f"2023-01-31 {20 + n // 12}:{n % 12 * 5:02}") for n in range(48)
    ]
    data_dir = write_tables(tmp_path / "data", user_reviews_bronze=evening_reviews)
    JOBS["stream_reaction_bursts"](spark, data_dir, str(tmp_path / "out"))
    add_rows(data_dir, "user_reviews_bronze", [review(48, "2023-02-01 00:00")])
    bursts_df = JOBS["stream_reaction_bursts"](spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(bursts_df.select("presses"), [(49,)])
