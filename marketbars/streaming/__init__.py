"""Continuous ingest: provider frames applied to the stores as they land."""
