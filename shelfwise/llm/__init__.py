"""Operators that prepare text corpora for training language models.

Every operator takes and returns Spark DataFrames; `queries` holds ready-made
runs over a folder of corpus tables. Nothing outside this subpackage imports it.
"""
