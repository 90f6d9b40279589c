"""Estimate daily snow depth from vertical temperature sensor arrays with Spark."""

from driftgauge.config import (
    BASIC,
    EXTENDED,
    ForestSettings,
    InputSettings,
    Preset,
    SheetLayout,
    TimeFormats,
)

__all__ = [
    "BASIC",
    "EXTENDED",
    "ForestSettings",
    "InputSettings",
    "Preset",
    "SheetLayout",
    "TimeFormats",
]
