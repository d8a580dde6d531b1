"""Operators that turn a crawl of documents and pages into training data for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
