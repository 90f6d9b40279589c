"""Test that building a training set does not shuffle raw lines or unlabelled days."""

from driftgauge.operators.lookup import LookupTable, hash_salt
from driftgauge.sources import tables


def test_lines_are_not_shuffled_when_encoded_lookup_moderately_exceeds_broadcast_threshold(
    spark, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10k")
    file_lookup = LookupTable.of(
        spark.range(2_000).selectExpr("id", "id % 3 AS layout"), ["id"]
    )
    lines_df = file_lookup.attach_shared(
        spark.range(5_000), ["layout"], hash_salt("id")
    )
    lines_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert lines_df.count() == lines_df.where("layout = id % 3").count() == 2_000
