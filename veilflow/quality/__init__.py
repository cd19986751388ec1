"""Data quality reports on incoming data: completeness, drift, spelling and patient identity."""
