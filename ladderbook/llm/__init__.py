"""Operators that prepare text corpora for training language models.

They read a table of documents with ``doc_id`` and ``text`` columns; some also use ``lang`` or
``source``. Nothing else in the library depends on this package.
"""
