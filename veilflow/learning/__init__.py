"""Lightweight models trained on patient records and postcode lookups."""
