"""Preparation of language-model training data: filters, deduplication, mixing, packing and storage.

Every operator takes a DataFrame and returns one; ``jobs`` applies them to
the tables of one folder. Nothing outside this package imports it.
"""
