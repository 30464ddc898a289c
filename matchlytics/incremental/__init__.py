"""Incremental table updates that match a full rebuild while reprocessing only affected data."""
