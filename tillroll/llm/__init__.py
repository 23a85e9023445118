"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators take documents with
an integer ``doc_id`` and a ``text`` column. Both are nullable, and ids need not be unique. Pass-through columns
may have any name, but are overwritten if it collides with the name of an output column.
"""
