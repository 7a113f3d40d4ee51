"""Codebooks, source attribution and column lineage."""
