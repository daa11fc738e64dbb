"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a function of
(spark, tables_dir) that applies it to its table with production settings.
"""
