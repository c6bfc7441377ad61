"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` holds one
entry point per named query over a folder of tables.  Nothing outside this
subpackage imports it.
"""
