"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a ``documents`` table (``doc_id, text,
lang, source, n_chars``) or an ``embeddings`` table, and
:mod:`recordflow.llm.jobs` applies them to the tables of a folder. Nothing
else in the library imports this package.

Words are runs of characters other than the space and U+0009 to U+000D. A
null text has no words.
"""
