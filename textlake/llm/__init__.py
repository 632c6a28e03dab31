"""Operators that prepare a text corpus for training language models.

Each module holds one operator as functions on DataFrames of documents
(``doc_id``, ``text``); ``queries`` applies them to a stored ``documents``
table with production settings.
"""
