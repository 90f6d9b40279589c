"""Reader for the corpus tables, stored as Parquet in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from driftgauge.storage.filesystem import escape_glob


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))
