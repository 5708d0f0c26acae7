"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; the functions of ``(spark, data_dir)`` at
the end of each module apply one operator to the whole table it is meant for.
"""
