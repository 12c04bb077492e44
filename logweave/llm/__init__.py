"""Preparation of text corpora for language-model training: filtering,
near-duplicate removal, redaction, web archives, sharding and packing."""
