"""Composed jobs: a scheduled ingest run from stored mark to committed mark."""
