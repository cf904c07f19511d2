"""End-to-end pipeline that runs every layer in order, from CSV files to published dashboards."""
