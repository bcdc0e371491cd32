"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and reads only the columns listed in its docstring, so other columns
may have any name. ``queries`` runs each operator on its input table in a data directory.
"""
