"""Restartable Structured Streaming jobs for ingestion and reporting.

No job uses a watermark, so late data is never dropped. Each function starts its queries and
returns them. By default, queries stop once all available data is processed, and resume from their
checkpoints when restarted with the same folder.
"""
