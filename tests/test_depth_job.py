"""End-to-end tests for the CSV-to-CSV depth job, the CLI and the related reports."""

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from driftgauge import cli
from driftgauge.config import ForestSettings
from driftgauge.plans import sql
from driftgauge.sources import tables
from tests import scenarios
from tests.comparison import assert_same_rows, read_csv_parts, run_sql

SMALL_FOREST = ForestSettings(n_trees=20, max_depth=6)
FILE_DAY_KEYS = ["source_file", "date"]


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(FILE_DAY_KEYS, ignore_index=True)


def run_reference_query(data_dir: str, query: str) -> pd.DataFrame:
    return (
        run_sql(data_dir, sql.prepend_shared_definitions(query))
        .to_pandas()
        .sort_values(FILE_DAY_KEYS, ignore_index=True)
    )


def test_cli_end_to_end(spark, snowy_tables, tmp_path):
    data_dir = scenarios.make_snowy_network().write_csv(tmp_path)

    def run_cli(command: str) -> int:
        return cli.main(command.replace("@", data_dir).split())

    csv_inputs = "--sensor-folder @/sensor_csvs --sheet @/sheet.csv"
    assert (
        run_cli(
            f"land {csv_inputs} --auxiliary-file @/plot.csv --auxiliary-depths @/plot_depths.csv --out @/t"
        )
        == 0
    )
    assert run_cli("report training_summary --tables @/t --out @/summary") == 0
    expected = run_sql(snowy_tables, sql.load_statement("training_summary"))
    assert_same_rows(spark.read.parquet(f"{data_dir}/summary"), expected)

    assert (
        run_cli(
            f"run {csv_inputs} --preset basic --trees 5 --no-validation --out @/job"
        )
        == 0
    )
    assert len(read_csv_parts(tmp_path / "job" / "predictions")) == 12 * 27
    assert run_cli("train --tables @/t --trees 5 --model @/model") == 0
    assert run_cli("score --tables @/t --model @/model --out @/scored") == 0
    assert set(read_csv_parts(tmp_path / "scored")["source_file"]) == {"site_500.csv"}
    assert run_cli("run --sensor-folder @/absent --sheet @/sheet.csv --out @/job") == 1
