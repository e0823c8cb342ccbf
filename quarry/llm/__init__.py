"""Preparing text corpora for training language models.

Each module holds one operator over documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or embeddings, as plain functions from DataFrame to
DataFrame; ``queries`` applies them to stored tables.
"""
