"""Readers: raw Parquet tables, lake CSV files and data-package resources."""
