"""The file catalog: metadata parsed once per sensor file from its name and header."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.config import DEFAULT_SETTINGS, InputSettings
from driftgauge.errors import NoSensorFilesError
from driftgauge.functions.cells import is_non_blank, split_cells, unquote
from driftgauge.functions.names import (
    TIME_COLUMN,
    parse_channel_height,
    is_channel,
    site_id_from_key,
    site_key_from_file_name,
)
from driftgauge.operators.lookup import LookupTable

LAYOUT_COLUMNS = [
    "n_columns",
    "time_position",
    "channel_names",
    "channel_positions",
    "channel_heights",
]


def build_file_catalog(files_df: DataFrame) -> DataFrame:
    """Add site and layout columns to a DataFrame of `file_id`, `source_file` and `header_text`.

    The layout consists of `n_columns`, `time_position` and three channel arrays, sorted by ascending
    height and then by header position. A channel's index in these arrays is its *level*.
    Channels without a height sort last and are omitted from `channel_heights`. Positions are
    zero-based, and only the first occurrence of a duplicate header name is used.
    """
    header = F.col("header_text")
    names = F.col("names")
    channels = F.col("channels")

    def find_position(name: Column) -> Column:
        return F.nullif(F.array_position(names, name) - 1, F.lit(-1)).cast("int")

    def build_sort_key(name: Column) -> Column:
        height = F.coalesce(parse_channel_height(name), F.lit(float("inf")))
        return F.struct(
            height.alias("height"),
            find_position(name).alias("position"),
            name.alias("name"),
        )

    header_cells = F.when(
        is_non_blank(header), F.transform(split_cells(header), unquote)
    )
    return (
        files_df.withColumns(
            {
                "site_key": site_key_from_file_name(F.col("source_file")),
                "names": F.coalesce(header_cells, F.array()),
            }
        )
        .withColumn(
            "channels",
            F.sort_array(
                F.transform(
                    F.array_distinct(F.filter(names, is_channel)), build_sort_key
                )
            ),
        )
        .select(
            *files_df.columns,
            "site_key",
            site_id_from_key(F.col("site_key")).alias("site_id"),
            F.size(names).alias("n_columns"),
            find_position(F.lit(TIME_COLUMN)).alias("time_position"),
            channels["name"].alias("channel_names"),
            channels["position"].alias("channel_positions"),
            F.array_remove(channels["height"], float("inf")).alias("channel_heights"),
        )
    )


def has_header() -> Column:
    """Check that a catalog row's header is neither null nor blank."""
    return F.col("n_columns") > 0


def has_time_column() -> Column:
    """Check that a catalog row's header has a column named exactly `timestamp`."""
    return F.col("time_position").isNotNull()


def has_channels() -> Column:
    """Check that a catalog row's header has at least one channel."""
    return F.size("channel_positions") > 0


def has_all_heights() -> Column:
    """Check that every channel in a catalog row has a height."""
    return F.size("channel_heights") == F.size("channel_positions")


def has_upper_neighbour() -> Column:
    """Check that the channel directly above the row's `level` exists and has a height."""
    return F.col("level") + 1 < F.size("channel_heights")


def channel_at(level_offset: int = 0) -> Column:
    """Return the name of the channel at the row's `level` plus `level_offset`."""
    return F.get("channel_names", F.col("level") + level_offset)


def height_at(level_offset: int = 0) -> Column:
    """Return the height of the channel at the row's `level` plus `level_offset`."""
    return F.get("channel_heights", F.col("level") + level_offset)


@dataclass(frozen=True)
class SensorData:
    """Raw lines (batch or streaming) with the catalog and settings needed to parse them.

    `ignored_files` holds the `file_id` of other known files in the landing directory, such as backups.
    """

    catalog: LookupTable
    lines: DataFrame
    settings: InputSettings = DEFAULT_SETTINGS
    ignored_files: DataFrame | None = None

    @classmethod
    def of(
        cls,
        files_df: DataFrame,
        lines_df: DataFrame,
        settings: InputSettings = DEFAULT_SETTINGS,
    ) -> Self:
        """Build the catalog from `files_df`. Lines from files outside the catalog are ignored."""
        return cls(
            LookupTable.of(build_file_catalog(files_df), ["file_id"]),
            lines_df,
            settings,
        )

    def where(self, condition: Column) -> Self:
        """Filter the catalog by `condition`. Lines from excluded files are not parsed."""
        return replace(self, catalog=self.catalog.where(condition))

    def with_lines(self, lines_df: DataFrame) -> Self:
        """Return a copy with the same catalog and different lines, such as those of a single delivery."""
        return replace(self, lines=lines_df)


def require_files(files_df: DataFrame) -> None:
    """Raise `NoSensorFilesError` if there are no sensor files, which usually indicates a wrong path."""
    if files_df.isEmpty():
        raise NoSensorFilesError(
            "there is no sensor file: the sensor folder holds no *.csv file"
        )


def build_file_manifest(sensors: SensorData) -> DataFrame:
    """Return one row per file with its site, header summary and count of non-blank data lines."""
    require_files(sensors.catalog.table)
    line_counts_df = (
        sensors.lines.where(is_non_blank(F.col("line_text"))).groupBy("file_id").count()
    )
    return sensors.catalog.table.join(line_counts_df, "file_id", "left").select(
        "source_file",
        "site_key",
        "site_id",
        "n_columns",
        F.size("channel_names").alias("n_channels"),
        has_time_column().alias("has_timestamp"),
        (has_time_column() & has_channels()).alias("header_ok"),
        F.coalesce("count", F.lit(0)).alias("n_lines"),
    )
