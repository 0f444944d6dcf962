"""Operators for preparing language-model training text with Spark.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to the stored tables. Documents have an integer id and a text column;
other columns pass through where an operator keeps whole rows.
"""
