"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function on DataFrames with its parameters,
and a ``*_job(spark, data_dir)`` that applies it to a data folder's tables.
"""
