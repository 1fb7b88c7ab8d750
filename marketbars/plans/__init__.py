"""Whole jobs: refresh runs over the stores, and the entry points that read the landing tables."""
