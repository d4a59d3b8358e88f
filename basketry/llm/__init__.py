"""Operators that turn raw text into training data for language models.

Each module holds one operator with its own general interface, and the
jobs that apply it to a folder of Parquet tables.  Nothing else in the
library depends on this subpackage.
"""
