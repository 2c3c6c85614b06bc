"""Prepare a text corpus for training language models.

Operators take *documents*: any DataFrame with an integer ``doc_id`` column and a ``text`` column. Per-document
operators append their output columns to the input, overwriting any column of the same name. Cross-document operators
return only ``doc_id`` and their output columns. ``jobs`` applies each operator to a data folder.
"""
