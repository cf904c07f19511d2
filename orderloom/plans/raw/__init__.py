"""The raw layer: idempotent loads and merges into typed tables, and their snapshots."""
