"""Parse raw lines using the header of their source file.

A *sample* is a line with a valid timestamp, and a *reading* is a numeric channel cell in a sample.
A timestamp or cell is *bad* if it is present but malformed. A single query plan handles all file
layouts, and Catalyst prunes any derived columns that the caller does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.config import LOCAL_TIMEZONE
from driftgauge.functions.arrays import evaluate_once
from driftgauge.functions.cells import (
    cell_number,
    unquote_cell,
    is_non_blank,
    is_missing,
    has_at_most_one_non_numeric_cell,
    split_cells,
)
from driftgauge.functions.times import local_day, to_instant, parse_timestamp_ntz
from driftgauge.operators.catalog import (
    LAYOUT_COLUMNS,
    SensorData,
    has_channels,
    has_header,
    has_time_column,
    has_upper_neighbour,
)


def line_block_id(bits: int = 16) -> Column:
    """Return the line's block ID. Line numbers are unique per file, so a block has at most `2 ** bits` lines."""
    return F.shiftright("line_no", bits)


def parse_lines(
    sensors: SensorData, *file_columns: str | Column, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Parse the non-blank lines of files that have a header, joining each to its layout and `file_columns`.

    Adds `cells`, `time_text`, `is_sample`, `instant`, `written_day`, `local_day`, `is_bad_time` and
    `is_overlong`. Millions of files share a few layouts, so these can be joined without a shuffle.
    File-specific columns may require one, so join those after aggregating where possible.
    """
    time_text = F.col("time_text")
    timestamp_ntz = F.col("clock")
    return (
        sensors.catalog.where(has_header())
        .attach_shared(
            sensors.lines, [*LAYOUT_COLUMNS, *file_columns], slice_by=line_block_id()
        )
        .where(is_non_blank(F.col("line_text")))
        .withColumn("cells", split_cells(F.col("line_text")))
        .withColumn("time_text", unquote_cell(F.get("cells", "time_position")))
        .withColumn(
            "clock",
            evaluate_once(
                parse_timestamp_ntz(time_text, sensors.settings.time_formats)
            ),
        )
        .withColumn("instant", to_instant(time_text, timestamp_ntz))
        .withColumns(
            {
                "is_sample": timestamp_ntz.isNotNull(),
                "written_day": timestamp_ntz.cast("date"),
                "local_day": local_day(
                    F.col("instant"), sensors.settings.zone_named(zone)
                ),
                "is_bad_time": timestamp_ntz.isNull() & ~is_missing(time_text),
                "is_overlong": F.size("cells") > F.col("n_columns"),
            }
        )
    )


def samples(
    sensors: SensorData, *file_columns: str | Column, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return the rows from `parse_lines` that have a valid timestamp."""
    return parse_lines(
        sensors.where(has_time_column()), *file_columns, zone=zone
    ).where("is_sample")


def may_have_faults() -> Column:
    """Return a cheap pre-filter for parsed lines that is false only if the line has no faults.

    A sample's timestamp is non-numeric, so it must be the one non-numeric cell allowed. Most lines
    are clean, so fault detection can skip exploding them into cells.
    """
    return (
        ~F.col("is_sample")
        | F.col("is_overlong")
        | ~has_at_most_one_non_numeric_cell(F.col("line_text"))
    )


def explode_channel_cells(lines_df: DataFrame, only: Column | bool = True) -> DataFrame:
    """Explode parsed lines into one row per line and channel.

    A line that has no channels or does not match `only` produces a single row with a null `level`.
    Adds `level`, the raw `cell`, `temp`, `is_bad_cell` and `gradient` (the upper neighbour's value minus
    this one). Neighbours come from the header, so a gradient never skips over a missing reading.
    """
    cell, temp = F.col("cell"), F.col("temp")
    positions = F.when(F.lit(only), F.col("channel_positions"))
    upper_position = F.when(
        has_upper_neighbour(), F.get("channel_positions", F.col("level") + 1)
    )
    return (
        lines_df.select("*", F.posexplode_outer(positions).alias("level", "position"))
        .withColumns(
            {
                "cell": F.get("cells", "position"),
                "upper_cell": F.get("cells", upper_position),
            }
        )
        .withColumn("temp", cell_number(cell))
        .withColumns(
            {
                "is_bad_cell": temp.isNull() & ~is_missing(unquote_cell(cell)),
                "gradient": cell_number(F.col("upper_cell")) - temp,
            }
        )
    )


def explode_suspect_cells(lines_df: DataFrame) -> DataFrame:
    """Explode channel cells for fault counting, expanding only the lines that may have faults."""
    return explode_channel_cells(lines_df, only=may_have_faults())


def is_first_cell() -> Column:
    """Flag the first `explode_channel_cells` row of each line, for line-level counts."""
    return F.coalesce("level", F.lit(0)) == 0


def extract_readings(samples_df: DataFrame) -> DataFrame:
    """Explode samples into channel cells and keep those with a numeric value."""
    cells_df = explode_channel_cells(samples_df)
    return cells_df.withColumn("temp", evaluate_once(F.col("temp"))).where(
        F.col("temp").isNotNull()
    )


def temperatures_by_level() -> Column:
    """Return a parsed line's temperatures ordered by level, with null for missing or malformed cells."""
    cells_by_level = F.transform(
        "channel_positions", lambda position: F.get("cells", position)
    )
    return F.transform(cells_by_level, cell_number)


def build_temperature_profiles(
    sensors: SensorData, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return one typed row per sample from files that have channels, using the same schema for all layouts."""
    return samples(
        sensors.where(has_channels()), "source_file", "site_id", zone=zone
    ).select(
        "source_file",
        "site_id",
        "instant",
        "written_day",
        "local_day",
        F.col("channel_names").alias("channels"),
        temperatures_by_level().alias("temps"),
    )
