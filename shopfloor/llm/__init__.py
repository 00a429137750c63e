"""Preparing text corpora for language-model training.

Near-duplicate and quality filters, mixing, tokenizing, archives and vector
search over tables of documents, pages and embeddings. Nothing else in the
library depends on this subpackage.
"""
