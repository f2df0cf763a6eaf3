"""Preparing text corpora for language models: filtering, deduplication, extraction and packing."""
