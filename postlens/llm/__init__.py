"""Preparation of text corpora for model training: filtering, deduplication, packing, search and encoding."""
