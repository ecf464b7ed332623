"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of documents; ``jobs`` has
one ``(spark, data_dir)`` function per operator over the stored tables.
"""
