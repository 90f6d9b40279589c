"""Tests for the settings stored with the ingested tables, which apply to the job, reports and streams."""

from datetime import date
from driftgauge.config import DEFAULT_SETTINGS
from driftgauge.sources import tables


def test_tables_without_settings_use_defaults(spark, small_tables):
    assert tables.read_settings(spark, small_tables) == DEFAULT_SETTINGS
