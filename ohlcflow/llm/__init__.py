"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function over DataFrames, and a job
taking ``(spark, data_dir)`` that applies it to the corpus tables in a folder.
"""
