"""Sinks: partitioned Parquet writes, staged member files, run manifests and catalog registration."""
