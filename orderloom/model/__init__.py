"""Table definitions: columns, keys, length limits, range checks and foreign keys."""
