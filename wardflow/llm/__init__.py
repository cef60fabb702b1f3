"""Preparing text and vectors for training: search, mixing, deduplication, filters, sharding."""
