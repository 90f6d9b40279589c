"""Configuration that affects results: presets, random forest hyperparameters and input parsing settings."""

from dataclasses import dataclass
from typing import Self

DEFAULT_TIMEZONE = "America/Anchorage"
# Sentinel that resolves to the time zone configured in `InputSettings`.
LOCAL_TIMEZONE = "local"

# Minimum number of readings for a daily temperature range to be meaningful.
MIN_READINGS_FOR_RANGE = 4
# Maximum daily temperature range, in degrees, for a sensor to be considered buried.
DAMPED_RANGE_THRESHOLD = 1.0

# Identifiers for the auxiliary plot's training rows in outputs.
AUXILIARY_SITE_ID = 9999
AUXILIARY_SOURCE_FILE = "2024_reference"
AUXILIARY_SLOT = 0

# Manual depth measurements at the auxiliary plot in autumn 2024, as (local date, inches).
AUTUMN_2024_DEPTHS = (
    ("2024-10-16", 0),
    ("2024-10-20", 0),
    ("2024-10-26", 0),
    ("2024-10-29", 7.5),
    ("2024-10-31", 0),
    ("2024-11-01", 8),
    ("2024-11-02", 7),
    ("2024-11-04", 5),
    ("2024-11-05", 4),
    ("2024-11-06", 3.5),
)


@dataclass(frozen=True)
class Preset:
    """Validation and feature engineering options for turning sensor files into model inputs.

    Attributes:
        name: Preset name shown in reports.
        zone: Time zone that defines day boundaries. `None` uses dates as written, without conversion.
        strict: Reject a file with an invalid timestamp, an invalid cell or a channel without a height.
            Otherwise, an invalid timestamp drops only its line and an invalid cell only its channel.
        statistics: Daily aggregates to compute per channel: any of mean, min, max and var.
        gradients: Add the daily mean difference between each pair of adjacent heights.
        site_id_is_feature: Include the site ID as a numeric feature.
        uses_auxiliary: Include the auxiliary plot in the training data.
    """

    name: str
    zone: str | None
    strict: bool
    statistics: tuple[str, ...]
    gradients: bool
    site_id_is_feature: bool
    uses_auxiliary: bool


BASIC = Preset(
    name="basic",
    zone=None,
    strict=False,
    statistics=("mean", "min", "max"),
    gradients=False,
    site_id_is_feature=True,
    uses_auxiliary=False,
)

EXTENDED = Preset(
    name="extended",
    zone=LOCAL_TIMEZONE,
    strict=True,
    statistics=("mean", "min", "max", "var"),
    gradients=True,
    site_id_is_feature=False,
    uses_auxiliary=True,
)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the random forest regressor.

    `max_bins` limits the candidate split thresholds per feature. In leave-one-out validation, rows are
    resampled after at most `trees_per_deal` trees; 1 makes all trees independent, at the cost of more Spark jobs.
    """

    n_trees: int = 300
    max_depth: int = 8
    seed: int = 42
    max_bins: int = 64
    trees_per_deal: int = 5

    def __post_init__(self):
        if min(self.n_trees, self.trees_per_deal) < 1:
            raise ValueError("a forest, and each deal of it, needs at least one tree")


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class SheetLayout:
    """Zero-based column positions in the headerless depth sheet.

    Each entry in `actual_columns` is a *slot*: a column with a date in the first row and manual depth
    measurements below it. The next column holds the depths the monitors displayed on that visit.
    """

    key_column: int = 2
    actual_columns: tuple[int, ...] = (4, 6, 8, 10, 12, 14, 16)

    @property
    def n_columns(self) -> int:
        """Number of leading sheet columns in use."""
        return max(self.key_column, max(self.actual_columns) + 1) + 1


@dataclass(frozen=True)
class TimeFormats:
    """Timestamp formats accepted in addition to ISO 8601 and `M/d/yyyy[ H:mm[:ss]]`.

    Attributes:
        patterns: Additional Spark datetime patterns without a time zone, tried last.
        short_years: Parse `M/d/yy` as a date in the 2000s.
        day_first_over_12: Parse a slash-separated date as day-first if its first number is greater than 12.
    """

    patterns: tuple[str, ...] = ()
    short_years: bool = True
    day_first_over_12: bool = False


@dataclass(frozen=True)
class InputSettings:
    """Parsing settings for a sensor network's inputs, stored with its landing tables to keep outputs consistent."""

    zone: str = DEFAULT_TIMEZONE
    sheet_layout: SheetLayout = SheetLayout()
    time_formats: TimeFormats = TimeFormats()

    @classmethod
    def from_json(cls, data: dict) -> Self:
        """Deserialize settings from `dataclasses.asdict` output that was stored as JSON."""
        layout = data["sheet_layout"]
        formats = data["time_formats"]
        return cls(
            data["zone"],
            SheetLayout(layout["key_column"], tuple(layout["actual_columns"])),
            TimeFormats(**formats | {"patterns": tuple(formats["patterns"])}),
        )

    def zone_named(self, zone: str | None) -> str | None:
        """Resolve `LOCAL_TIMEZONE` to the configured time zone; return any other value unchanged."""
        return self.zone if zone == LOCAL_TIMEZONE else zone


DEFAULT_SETTINGS = InputSettings()
