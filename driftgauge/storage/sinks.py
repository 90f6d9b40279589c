"""Output sinks that are fully overwritten on each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftgauge.storage.filesystem import escape_glob


def overwrite_table(
    df: DataFrame, path: str, row_group_bytes: int = 128 << 20
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.option("parquet.block.size", row_group_bytes).parquet(
        path, mode="overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def overwrite_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    max_parts: int | None = None,
) -> None:
    """Overwrite a directory of CSV part files, each with a header. File name order matches the sort order.

    `max_parts=1` writes a single file for use in a spreadsheet, and is only suitable for small results.
    """
    sorted_df = df.orderBy(*order_by).select(*columns)
    if max_parts:
        sorted_df = sorted_df.coalesce(max_parts)
    sorted_df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
