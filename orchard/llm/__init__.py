"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it. Every operator takes DataFrames and
column names, reads only the columns it is given, and returns its keys with
its own columns, so further columns of the input never clash with its own.
"""
