"""Operators that prepare text corpora for training: sharding, duplicates, quality, mixing, scans and filters."""
