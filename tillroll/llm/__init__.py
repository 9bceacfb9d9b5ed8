"""Preparing text documents for language-model training.

Every module holds one operator over a table of documents (``doc_id``,
``text`` and, where it matters, ``source`` or ``lang``). An operator takes and
returns DataFrames; ``queries`` applies each of them to the tables of a folder.
"""
