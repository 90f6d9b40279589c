"""Parse site keys from file names and sheet cells, and sensor heights from channel names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftgauge.functions.cells import to_number

TIME_COLUMN = "timestamp"
CHANNEL_SUFFIX = " m"
SENSOR_FILE_SUFFIX = ".csv"


def file_name_from_uri(uri: Column) -> Column:
    """Extract and decode the last segment of a percent-encoded URI, preserving plus signs."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def is_sensor_file_name(relative_path: Column) -> Column:
    """Check whether a path relative to the sensor folder is a non-hidden, top-level CSV file."""
    return (
        relative_path.endswith(SENSOR_FILE_SUFFIX)
        & ~relative_path.startswith(".")
        & ~relative_path.contains("/")
    )


def site_key_from_file_name(file_name: Column) -> Column:
    """Extract the first digit sequence as a string, so `007` and `7` stay distinct; null if there is none."""
    return F.regexp_substr(file_name, F.lit("[0-9]+"))


def site_key_from_cell(cell: Column) -> Column:
    """Trim Unicode whitespace from a sheet cell; return null if the cell is blank."""
    return F.regexp_substr(cell, F.lit(r"(?sU)\S(?:.*\S)?"))


def site_id_from_key(site_key: Column) -> Column:
    """Cast a digits-only site key to a long; return null for any other key or on overflow."""
    return F.when(site_key.rlike(r"^[0-9]+\z"), site_key.try_cast("long"))


def is_channel(column_name: Column) -> Column:
    """Check whether a column name identifies a temperature channel, such as `0.2 m`."""
    return column_name.endswith(CHANNEL_SUFFIX)


def parse_channel_height(channel: Column) -> Column:
    """Parse the first token of a channel name as its height above ground in metres; null if not numeric."""
    return to_number(F.regexp_extract(channel, r"(?U)\S+", 0))
