"""Data quality layer: timestamp validation rules, valid subsets, timestamp repair and audits."""
