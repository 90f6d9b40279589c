"""Raw job inputs, independent of the source format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from driftgauge.config import DEFAULT_SETTINGS, InputSettings


@dataclass(frozen=True)
class AuxiliaryPlot:
    """An extra sensor file with its own manual measurements, used for training but never scored.

    Attributes:
        lines: `line_no`, `line_text`. The line with the smallest number is the header.
        depths: `obs_date`, `depth_in`, one row per local day.
        read_error: The error message if the read failed, in which case both DataFrames are empty.
    """

    lines: DataFrame
    depths: DataFrame
    read_error: str | None = None


@dataclass(frozen=True)
class Inputs:
    """The input data and settings required for training.

    Attributes:
        files: `file_id`, `source_file`, `header_text`, one row per sensor file.
        lines: `file_id`, `line_no`, `line_text`, `received_at`, one row per line after a header.
        sheet: `row_no` and the depth sheet's cells as string columns `c0`, `c1` and so on.
        auxiliary: The optional auxiliary plot.
        settings: The time zone, sheet layout and timestamp formats.
    """

    files: DataFrame
    lines: DataFrame
    sheet: DataFrame
    auxiliary: AuxiliaryPlot | None = None
    settings: InputSettings = DEFAULT_SETTINGS
