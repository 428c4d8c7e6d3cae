"""PySpark neighbourhood analytics for large sparse grids and their associated request and timing data."""
