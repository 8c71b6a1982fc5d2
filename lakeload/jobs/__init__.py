"""Runnable jobs over a folder of tables.

Each job takes a Spark session and the folder holding the deployment's tables (one Parquet table per
name, see :mod:`lakeload.tables`) and returns a DataFrame. Jobs that write (manifests, staging,
targets, state) write under a fresh folder inside ``spark.checkpoint.dir`` and never touch their
inputs.
"""
