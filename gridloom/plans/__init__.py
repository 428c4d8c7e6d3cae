"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A sibling module ``x_sql`` holds the equivalent DuckDB SQL for module ``x``; the tests compare their results.
"""
