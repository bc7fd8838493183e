"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames with `doc_id` and `text` columns; `queries`
applies them to a folder of Parquet tables. Nothing else in the library imports this package.
"""
