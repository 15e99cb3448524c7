"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame functions, and a job of
``(spark, folder)`` that applies it to the ``documents`` table.
"""
