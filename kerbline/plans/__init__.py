"""Query plan helpers: shared scratch storage, lineage truncation and size estimation."""
