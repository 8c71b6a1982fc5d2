"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and a function of
``(spark, tables_dir)`` that applies it with production parameters to the deployment's tables.
"""
