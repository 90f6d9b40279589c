"""Test that finding the days updated by a micro-batch avoids unnecessary shuffles and writes."""

import re

from driftgauge.storage.aggregate_table import AggregateTable, BatchId
from driftgauge.streaming.daily import _filter_to_updated_days


def test_updated_days_filter_shuffles_only_on_file_id(spark, no_broadcast, capsys):
    stored_df = spark.range(60).selectExpr(
        "id % 3 AS file_id",
        "date_add(date'2026-01-01', int(id % 5)) AS date",
        "int(id % 4) AS level",
    )
    batch_df = stored_df.where(
        "(file_id = 0 AND day(date) IN (1, 4)) OR (file_id = 2 AND day(date) = 2)"
    )
    updated_df = _filter_to_updated_days(stored_df, batch_df)
    updated_df.groupBy("file_id", "date").count().explain()
    partition_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out
    )
    assert [re.sub(r"#\w+", "", key) for key in partition_keys] == [
        "file_id",
        "file_id",
    ]
    assert sorted(updated_df.collect()) == sorted(batch_df.collect())
    assert _filter_to_updated_days(stored_df, batch_df.limit(0)).isEmpty()


def test_added_batch_is_read_back_from_its_part_files(spark, tmp_path):
    table = AggregateTable(spark, str(tmp_path / "table"))
    table.add(BatchId("batch", 0), spark.range(3))
    added_df, replayed_df = (
        table.add(BatchId("batch", 1), spark.range(3, 5)) for _ in range(2)
    )
    assert added_df.inputFiles() and table.read().count() == 5
    assert sorted(added_df.collect()) == sorted(replayed_df.collect()) == [(3,), (4,)]
