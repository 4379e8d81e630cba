"""Readers and writers: download logs, CSV files, spreadsheet grids and Parquet tables."""
