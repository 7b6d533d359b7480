"""Tests for the command-line interface."""

from platewise.cli import main
from platewise.jobs import JOBS
from platewise.sources.tables import StoredTable
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    menu,
    review,
    write_tables,
)


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_passes_parameters_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_reviews_bronze=[review(time="2023-12-31 16:00")]
    )
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "stats_daily_local_time",
            data_dir,
            "--zone",
            "Asia/Tokyo",
            "--save",
            result_path,
        ]
    )
    assert str(spark.read.parquet(result_path).first().local_date) == "2024-01-01"


def test_rerun_supersedes_previous_table_version(spark, awkward_dir, tmp_path, capsys):
    for _ in range(2):
        main(["run", "stats_daily", awkward_dir, "--out-dir", str(tmp_path)])
    table = StoredTable(spark, str(tmp_path / "stats_daily"))
    assert_matches_sql_definition(table.read(), "stats_daily", awkward_dir)

    capsys.readouterr()
    main(["superseded", str(table.path)])
    assert capsys.readouterr().out.split() == [table.history()[0].location]


def test_sql_command_queries_stored_tables(spark, awkward_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    result_path = str(tmp_path / "result")
    main(["run", "stats_total_yearly", awkward_dir, "--out-dir", tables_dir])
    main(["sql", tables_dir, "SELECT * FROM stats_total_yearly", "--save", result_path])
    assert_matches_sql_definition(
        spark.read.parquet(result_path), "stats_total_yearly", awkward_dir
    )


def test_run_passes_boolean_flags_to_job(spark, tmp_path):
    data_dir = write_tables(tmp_path, user_reactions=[review(), review()])
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "ingest_reviews_idempotent",
            data_dir,
            "--no-deduplicate",
            "--save",
            result_path,
        ]
    )
    assert_same_rows(spark.read.parquet(result_path), [review(), review()])


def test_load_accepts_source_and_target(spark, tmp_path):
    data_dir = write_tables(tmp_path, menus=[menu()])
    target = str(tmp_path / "bronze")
    main(["load", "menus", f"{data_dir}/menus.parquet", target])
    assert_same_rows(StoredTable(spark, target).read(), [menu()])
