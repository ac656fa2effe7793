"""Prepare a text corpus for language-model training: filter, deduplicate, mix, pack and store.

The operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this package.
"""
