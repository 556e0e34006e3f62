"""Operators for preparing language-model training data on Spark.

Every operator takes a DataFrame and returns a DataFrame. ``queries`` holds the
ready-made jobs over stored tables.
"""
