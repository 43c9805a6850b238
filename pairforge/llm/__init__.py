"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface over DataFrames, and
below it the job that applies the operator to a folder of tables.
"""
