"""Operators that prepare text corpora and chat logs for language-model training.

Each module holds one operator with a general DataFrame interface and the
job that applies it to a folder of tables.  The documents operators take any
DataFrame with a text column; tables are read through
:mod:`pitwall.sources.tables`.
"""
