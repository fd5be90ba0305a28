"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Each module holds one
operator with its general interface and a query function
``(spark, data_dir) -> DataFrame`` that applies it to a stored table.
"""
