"""Text corpus preparation for language model training.

Each operator lives in its own module and takes DataFrames. Documents need an integer ``doc_id`` and a ``text``
column; extra columns are allowed. ``jobs`` applies the operators to the tables in a data folder. Nothing else in the
library imports this package.
"""
