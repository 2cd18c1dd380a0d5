"""End-to-end tests for the CLI commands, chained as an operator would run them."""

import os
import shlex
from pathlib import Path

import pytest

from airtrace import catalog
from airtrace.cli import main
from tests.comparing import assert_matches_sql, list_data_files, rows_on_disk


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Run a CLI command and return stdout, expanding IN/ to the input dir and OUT/ to a temp dir."""

    def run_command(line):
        line = line.replace("IN/", f"{small_dir}/").replace("OUT/", f"{tmp_path}/")
        main(shlex.split(line), spark)
        return capsys.readouterr().out

    return run_command


def test_pipeline_commands_build_each_layer(run, spark, small_dir, tmp_path):
    assert "total_rows" in run("inspect --bronze IN/bronze_observations.parquet")
    run(
        "silver --bronze IN/bronze_observations.parquet --silver OUT/silver --period day"
    )
    run("gold --silver OUT/silver --gold OUT/gold")
    run("export --gold OUT/gold --serving OUT/serving")
    run("upsert --gold OUT/gold --serving OUT/serving")
    run("history --gold OUT/gold --output OUT/history --batch-name first")
    for table in ("serving", "history"):
        table_df = spark.read.parquet(str(tmp_path / table)).drop("bucket")
        assert_matches_sql(table_df, small_dir, catalog.sql_for("gold"))
    assert run("report --silver OUT/silver").count("place") == 3
    assert "|true" in run(
        "sql --silver OUT/silver --statement 'SELECT count(*) > 0 FROM silver'"
    )
    statement = "'SELECT *, repeat(\"x\", 99) AS long FROM silver'"
    for _ in range(2):
        assert "x" * 99 in run(
            f"sql --silver OUT/silver --statement {statement} --output OUT/sql"
        )
    assert rows_on_disk(tmp_path / "sql") == rows_on_disk(tmp_path / "silver")
    merge_output = run(
        "merge --topic IN/topic_messages.parquet --silver OUT/silver --period day"
    )
    assert "inserted" in merge_output


@pytest.mark.parametrize(
    "line",
    [
        "compact --bronze IN/bronze_observations.parquet --max-rows-per-file 500",
        "repair --bronze IN/bronze_observations.parquet",
        "correct --silver IN/bronze_observations.parquet",
        "validate --silver IN/bronze_observations.parquet --max-speed-ms 200",
        "maintain --table positions --bronze IN/bronze_observations.parquet",
        "maintain --table silver --topic IN/topic_messages.parquet",
        "watch-regions --topic IN/topic_messages.parquet --regions IN/region_boxes.parquet",
        "timely --topic IN/topic_messages.parquet",
        "monitor --topic IN/topic_messages.parquet",
        "quarantine --topic IN/topic_messages.parquet",
        "replay --topic IN/topic_messages.parquet --since 2025-03-26T12:00",
        "query --name cleaning_audit --data IN/",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output(run, tmp_path, line):
    run(f"{line} --output OUT/result")
    assert list_data_files(tmp_path / "result")


def test_geojson_and_ground_model_commands_write_output(run, spark, tmp_path):
    bronze_arg = "--bronze IN/bronze_observations.parquet"
    run(f"geojson {bronze_arg} --output OUT/lines")
    assert list((tmp_path / "lines").glob("utc_date=*/part-*"))
    run("train-ground --snapshots IN/feed_snapshots.parquet --model OUT/model")
    run(f"score-ground {bronze_arg} --model OUT/model --output OUT/scored")
    assert "ground_probability" in spark.read.parquet(str(tmp_path / "scored")).columns


def test_all_queries_are_listed_and_documented(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert list(descriptions) == list(catalog.queries())
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name in descriptions
        if f"| `{name}` | {descriptions[name]} |" not in docs
    ] == []
