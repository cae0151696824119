"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame interface and, below it, the job that runs
it on the corpus tables (``documents``, ``pages``, ``conversations``, ``embeddings``,
``benchmark``, ``labels``) of a folder.
"""
