"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``run_*`` functions
apply one to the tables of a data folder.  Intermediate tables are written to
the session's shared folder (see :mod:`forkcast.llm.storage`).
"""
