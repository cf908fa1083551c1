"""Storage layer: Parquet tables with atomic commits, scratch space and the warehouse layout."""
