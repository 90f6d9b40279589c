"""Readers that load landing tables or CSV files into the DataFrames defined in `inputs`."""
