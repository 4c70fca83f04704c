"""Data quality and timeliness audits of the source tables."""
