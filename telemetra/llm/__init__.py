"""Corpus preparation for language-model training data.

Each module is one operator over text documents, embeddings or web captures.
Nothing else in the library imports this package.
"""
