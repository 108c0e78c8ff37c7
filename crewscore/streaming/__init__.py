"""Continuous ingest of landed call drops, and a score republished after every delivery."""
