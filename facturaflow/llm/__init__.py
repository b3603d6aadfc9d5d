"""Operators that turn crawled pages and documents into language-model training data.

Each module holds one operator as a function from DataFrames to a DataFrame and, as
``*_query(spark, root)``, the same operator over the tables under a folder.
"""
