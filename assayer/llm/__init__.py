"""Operators for preparing language-model training data with Spark.

Each module holds one operator; :mod:`assayer.llm.jobs` applies them to the
tables of a data folder.
"""
