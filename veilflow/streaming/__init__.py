"""Structured Streaming jobs on the patient topic."""
