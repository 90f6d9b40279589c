"""Build training rows and select the days that a trained model scores.

A *training row* pairs a usable file with one of its site's labels, on a date when the file has a sample.
Each site has only a few labels, so they are denormalized into the file catalog. Matching them is then
a per-row array lookup, and a site with many files does not become a hot key in the daily data.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgauge.config import (
    AUXILIARY_SITE_ID,
    AUXILIARY_SLOT,
    AUXILIARY_SOURCE_FILE,
    Preset,
)
from driftgauge.errors import NoTrainingRowsError
from driftgauge.functions.depths import inches_to_cm
from driftgauge.functions.hash_sets import bitmap_might_contain
from driftgauge.operators.catalog import SensorData, build_file_catalog
from driftgauge.operators.features import feature_days
from driftgauge.operators.lookup import LookupTable
from driftgauge.operators.rollup import channel_days, has_faults
from driftgauge.operators.screening import (
    audit_files,
    header_is_usable,
    filter_usable_channel_days,
)
from driftgauge.operators.sheet import DEPTH_COLUMN, DepthSheet
from driftgauge.sources.inputs import AuxiliaryPlot, Inputs
from driftgauge.storage.workspace import checkpoint_rows, checkpoint_with_metrics

log = logging.getLogger(__name__)

MIN_ROWS_TO_VALIDATE = 5

ROW_KEY = ["source_file", "slot", "date"]
ROW_ORDER = ["is_auxiliary", *ROW_KEY]
ROW_COLUMNS = ["site_id", *ROW_KEY, DEPTH_COLUMN]

# The auxiliary file goes through the same plan as the sensor files, under this reserved id.
_AUXILIARY_FILE_ID = -(2**63)


def has_site_labels() -> Column:
    """Return whether the site of a file in a labelled catalog has any labels."""
    return F.col("labels").isNotNull()


def is_labelled_day() -> Column:
    """Return whether any entry in a row's `labels` matches its `date`."""
    return F.coalesce(
        F.array_contains(F.col("labels.date"), F.col("date")), F.lit(False)
    )


def labels_for_date() -> Column:
    """Return the entries in a row's `labels` that match its `date`."""
    return F.filter("labels", lambda label: label["date"] == F.col("date"))


def _auxiliary_to_sensor_file(plot: AuxiliaryPlot) -> tuple[DataFrame, DataFrame]:
    """Convert the auxiliary plot to one labelled catalog row and its lines."""
    first_line = plot.lines.orderBy("line_no").select("line_no", "line_text").first()
    header_line_no, header = first_line or (None, None)
    file_id = F.lit(_AUXILIARY_FILE_ID).alias("file_id")
    label = F.struct(
        F.lit(AUXILIARY_SLOT).alias("slot"),
        F.col("obs_date").alias("date"),
        inches_to_cm(F.col("depth_in")).alias(DEPTH_COLUMN),
    )
    file_metadata = plot.depths.select(
        file_id,
        F.lit(AUXILIARY_SOURCE_FILE).alias("source_file"),
        F.lit(header).cast("string").alias("header_text"),
        F.collect_list(label).alias("labels"),
        F.lit(True).alias("is_auxiliary"),
    )
    site_columns = {
        "site_key": F.lit(None).cast("string"),
        "site_id": F.lit(AUXILIARY_SITE_ID).cast("long"),
    }
    lines = plot.lines.where(F.col("line_no") > F.lit(header_line_no))
    return build_file_catalog(file_metadata).withColumns(site_columns), lines.select(
        file_id, "line_no", "line_text"
    )


def build_labelled_sensors(inputs: Inputs, with_auxiliary: bool = False) -> SensorData:
    """Return all sensor files, adding `labels` (null if there are none) and `is_auxiliary` to the catalog."""
    sheet = DepthSheet(inputs.sheet, inputs.settings)
    site_labels = LookupTable.of(sheet.site_labels(), ["site_key"])
    catalog = site_labels.attach(
        build_file_catalog(inputs.files), "left", slice_by=F.shiftright("file_id", 14)
    ).withColumn("is_auxiliary", F.lit(False))
    lines = inputs.lines
    if with_auxiliary and inputs.auxiliary is not None:
        auxiliary_file, auxiliary_lines = _auxiliary_to_sensor_file(inputs.auxiliary)
        catalog = catalog.unionByName(auxiliary_file)
        lines = lines.unionByName(auxiliary_lines, allowMissingColumns=True)
    return SensorData(LookupTable.of(catalog, ["file_id"]), lines, inputs.settings)


def aggregate_auxiliary_channel_days(sensors: SensorData, preset: Preset) -> DataFrame:
    """Compute the daily rollup for the auxiliary file only."""
    auxiliary_lines = sensors.lines.where(F.col("file_id") == _AUXILIARY_FILE_ID)
    return channel_days(
        sensors.where(F.col("is_auxiliary")).with_lines(auxiliary_lines), preset.zone
    )


def _aggregate_labelled_channel_days(sensors: SensorData, preset: Preset) -> DataFrame:
    """Compute the minimal rollup for training: labelled days, plus fault counts for all other days."""
    candidates = sensors.where(has_site_labels() & header_is_usable(preset.strict))
    return channel_days(candidates, preset.zone, wanted_dates=F.col("labels.date"))


def _prune_rollup_for_training(days: DataFrame, catalog: LookupTable) -> DataFrame:
    """Prune fault-free days on which no site has a label. These make up most of a full rollup."""
    label_date_hashes = (
        catalog.table.select(F.explode("labels.date").alias("date"))
        .select(F.xxhash64("date"))
        .distinct()
    )
    return days.where(
        bitmap_might_contain(F.xxhash64("date"), checkpoint_rows(label_date_hashes))
        | has_faults()
    )


def join_labels(days: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per file day and matching label. Two slots with the same date produce two rows."""
    return days.withColumn("label", F.explode(labels_for_date())).select(
        "site_id",
        "source_file",
        "label.slot",
        "date",
        "is_auxiliary",
        f"label.{DEPTH_COLUMN}",
        *extra_columns,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training rows with `ROW_COLUMNS`, `is_auxiliary` and the `features` map."""

    rows: DataFrame
    n_rows: int
    n_auxiliary_rows: int

    @property
    def can_validate(self) -> bool:
        """Whether there are enough rows for a holdout set."""
        return self.n_rows >= MIN_ROWS_TO_VALIDATE

    def require_sensor_rows(self) -> None:
        """Raise if no sensor file produced a training row. The auxiliary plot alone leaves nothing to score."""
        if self.n_rows == self.n_auxiliary_rows:
            raise NoTrainingRowsError(
                "no training rows: no usable sensor file has a sample on a day with a measured depth"
            )


def build_training_set(
    sensors: SensorData, preset: Preset, days: DataFrame | None = None
) -> TrainingSet:
    """Build a training set from `build_labelled_sensors` output. Pass `days` to reuse a rollup of its lines."""
    days = (
        _aggregate_labelled_channel_days(sensors, preset)
        if days is None
        else _prune_rollup_for_training(days, sensors.catalog)
    )
    usable_days = filter_usable_channel_days(days, sensors.catalog, preset).where(
        is_labelled_day()
    )
    rows, counts = checkpoint_with_metrics(
        join_labels(feature_days(usable_days, sensors.catalog, preset), "features"),
        n_rows=F.count("*"),
        n_auxiliary_rows=F.count_if("is_auxiliary"),
    )
    training_set = TrainingSet(rows, **counts)
    if preset.uses_auxiliary:
        _warn_if_auxiliary_skipped(training_set, sensors, preset)
    return training_set


def _warn_if_auxiliary_skipped(
    training_set: TrainingSet, sensors: SensorData, preset: Preset
) -> None:
    if training_set.n_auxiliary_rows:
        log.info(
            "added %d training rows from the auxiliary file",
            training_set.n_auxiliary_rows,
        )
        return
    auxiliary_catalog = sensors.catalog.where(F.col("is_auxiliary"))
    reason = "missing"
    if not auxiliary_catalog.table.isEmpty():
        reason = (
            audit_files(
                aggregate_auxiliary_channel_days(sensors, preset),
                auxiliary_catalog,
                preset,
            )
            .first()
            .status
        )
    log.warning("going on without the auxiliary file: %s", reason)


def with_training_flag(usable_days: DataFrame) -> DataFrame:
    """Add a `trains` flag for rows whose file produces a training row. Requires no additional shuffle."""
    return usable_days.withColumn(
        "trains", F.bool_or(is_labelled_day()).over(Window.partitionBy("file_id"))
    )


def select_scoring_channel_days(
    days: DataFrame, catalog: LookupTable, preset: Preset
) -> DataFrame:
    """Select all usable channel days, labelled or not, from sensor files that produce a training row."""
    usable_days = filter_usable_channel_days(
        days, catalog.where(~F.col("is_auxiliary")), preset
    )
    return with_training_flag(usable_days).where("trains")


def scoring_days(days: DataFrame, catalog: LookupTable, preset: Preset) -> DataFrame:
    """Return the file days to predict a depth for, with their `features`."""
    return feature_days(
        select_scoring_channel_days(days, catalog, preset), catalog, preset
    )


def preview_training_rows(rows: DataFrame, n_rows: int = 20) -> DataFrame:
    """Return the first `n_rows` training rows by file name and slot, auxiliary rows last, numbered from 1."""
    first_rows = rows.orderBy(*ROW_ORDER).limit(n_rows)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*ROW_ORDER, "site_id", DEPTH_COLUMN))
    )
    return (
        first_rows.agg(sorted_rows.alias("rows"))
        .select(F.posexplode("rows").alias("index", "row"))
        .select(
            (F.col("index") + 1).alias("position"),
            *(
                f"row.{name}"
                for name in ("site_id", "date", DEPTH_COLUMN, "source_file")
            ),
        )
    )
