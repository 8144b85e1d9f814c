"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, where a job over the
standard tables is useful on its own, a function of ``(spark, data_dir)`` that runs it.
"""
