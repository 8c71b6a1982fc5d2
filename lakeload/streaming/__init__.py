"""Structured Streaming ingest: archives taken as they land, in any order."""
