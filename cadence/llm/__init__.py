"""Operators for preparing text corpora: cleaning, near-duplicates, tokens, packing and sharding."""
