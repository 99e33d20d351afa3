"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies them to a folder of
tables. Nothing outside this subpackage imports it.
"""
