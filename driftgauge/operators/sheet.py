"""Parse the manual measurement sheet, a wide grid without a header, into dated labels.

The sheet's first row holds the slot dates. Rows are deduplicated by site key, keeping the first even if
it is empty. A *label* is a numeric actual-depth cell of a retained row, in a slot that has a date.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.config import DEFAULT_SETTINGS, InputSettings
from driftgauge.functions.arrays import array_literal
from driftgauge.functions.cells import strip_padding, to_number
from driftgauge.functions.names import site_id_from_key, site_key_from_cell
from driftgauge.functions.times import written_day

DEPTH_COLUMN = "true_snow_depth_cm"


class DepthSheet:
    """Views over a raw sheet with a `row_no` column and string columns `c0`, `c1` and so on."""

    def __init__(self, grid: DataFrame, settings: InputSettings = DEFAULT_SETTINGS):
        layout = settings.sheet_layout

        def build_cell_array(offset: int) -> Column:
            return F.array(
                *(strip_padding(F.col(f"c{c + offset}")) for c in layout.actual_columns)
            )

        self.rows = grid.select(
            "row_no",
            site_key_from_cell(F.col(f"c{layout.key_column}")).alias("site_key"),
            build_cell_array(0).alias("actual_cells"),
            build_cell_array(1).alias("recorded_cells"),
        )
        self._n_slots = len(layout.actual_columns)
        self._time_formats = settings.time_formats

    @cached_property
    def slot_dates(self) -> Column:
        """An array literal of slot dates, with null where the first row has no valid timestamp."""
        dates = F.transform(
            "actual_cells",
            lambda cell: written_day(cell, self._time_formats).cast("string"),
        )
        date_row = self.rows.orderBy("row_no").limit(1).select(dates).first()
        date_strings = date_row[0] if date_row else [None] * self._n_slots
        return array_literal(date_strings, "string").cast("array<date>")

    def slots(self) -> DataFrame:
        """Return the 1-based `slot` number and `date` of every slot."""
        slot = F.col("id").cast("int")
        return self.rows.sparkSession.range(
            1, self._n_slots + 1, numPartitions=1
        ).select(slot.alias("slot"), F.element_at(self.slot_dates, slot).alias("date"))

    def first_rows(self) -> DataFrame:
        """Return the first row for each site key. Uses an aggregation to tolerate skewed keys."""
        first_row = F.min_by(
            F.struct("row_no", "actual_cells", "recorded_cells"), "row_no"
        )
        keyed_rows = self.rows.where(F.col("site_key").isNotNull())
        return (
            keyed_rows.groupBy("site_key")
            .agg(first_row.alias("first"))
            .select("site_key", "first.*")
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per site key and slot, with `date`, `actual_text`, the depth and `recorded_cm`."""
        index = F.col("index")
        return (
            self.first_rows()
            .select("*", F.posexplode("actual_cells").alias("index", "actual_text"))
            .select(
                "site_key",
                (index + 1).alias("slot"),
                F.get(self.slot_dates, index).alias("date"),
                "actual_text",
                to_number(F.col("actual_text")).alias(DEPTH_COLUMN),
                to_number(F.get("recorded_cells", index)).alias("recorded_cm"),
            )
        )

    def labels(self, *extra_columns: str) -> DataFrame:
        """Return one row per label. `extra_columns` names additional columns of `cells` to keep."""
        site_id = site_id_from_key(F.col("site_key")).alias("site_id")
        valid_cells = self.cells().where(
            F.col("date").isNotNull() & F.col(DEPTH_COLUMN).isNotNull()
        )
        return valid_cells.select(
            "site_key", site_id, "slot", "date", DEPTH_COLUMN, *extra_columns
        )

    def site_labels(self) -> DataFrame:
        """Return one row per labelled site key, with a `labels` array of at most one entry per slot."""
        labels = F.sort_array(F.collect_list(F.struct("slot", "date", DEPTH_COLUMN)))
        return self.labels().groupBy("site_key").agg(labels.alias("labels"))
