"""Training-data operators: scoring, fingerprints, deduplication, mixing and packing."""
