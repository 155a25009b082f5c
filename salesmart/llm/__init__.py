"""Preparation of text corpora for language-model training: duplicates, tokens, quality, packing."""
