"""Disclosure risk metrics for masked data, and anonymized releases that reduce that risk."""
