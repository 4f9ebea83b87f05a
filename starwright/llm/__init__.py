"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators select only the columns they need, typically `doc_id` and `text`, so other input columns
cannot collide with their internal ones. Nothing else in the library depends on this package.
"""
