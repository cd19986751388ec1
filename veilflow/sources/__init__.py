"""Data sources: the topic, JSON files, the document store, lookups and stored tables."""
