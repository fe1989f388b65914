"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames, and one function of (spark, tables_dir) that
applies it to a whole table of a folder that holds one ``<table>.parquet`` per table.
"""
