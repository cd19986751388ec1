"""Data sinks: the checkpointed output table and JSON files."""
