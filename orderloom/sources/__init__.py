"""Data sources and storage: input tables, CSV deliveries and output tables."""
