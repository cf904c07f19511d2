"""Staging layer: CSV import, type conversion and pre-load data quality checks."""
