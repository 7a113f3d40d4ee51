"""Ingest, standardize and merge provider data."""
