"""A marketplace warehouse on Spark: typed loads, constraint checks, quality views and marts."""

__version__ = "0.1.0"
