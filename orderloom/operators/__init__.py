"""Generic relational operators on DataFrames, independent of the marketplace domain."""
