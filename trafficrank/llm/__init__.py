"""Operators that prepare text corpora for language-model training, each a Spark job.

They read the tables ``documents``, ``labels``, ``embeddings`` and ``pages``. A document is a
row with ``doc_id`` and ``text``; other columns pass through untouched or are ignored.
"""
