"""Operators that prepare text corpora for training language models.

Each module holds one operator with its DataFrame-level functions and a job
that takes ``(spark, folder)`` and reads the tables it needs.  The operators
read the columns they name and ignore all others, so extra columns never
clash.  Intermediate tables go to the shared checkpoint folder.
"""
