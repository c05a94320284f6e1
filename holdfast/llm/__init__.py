"""Operators that turn crawled documents into language-model training data.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to the tables of a folder.  Nothing outside this package imports it.
"""
