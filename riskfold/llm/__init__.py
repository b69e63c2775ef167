"""Preparation of text corpora for language-model training.

Each module holds one operator on documents or embeddings; ``queries`` applies
them to the standard tables.
"""
