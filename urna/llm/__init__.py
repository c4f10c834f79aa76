"""Preparing text corpora for language-model training: scoring, deduplication, cleaning, packing, search."""
