"""Prepare text corpora for training: scoring, filtering, deduplication, mixing and sharding."""
