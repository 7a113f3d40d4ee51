"""Derive the published indicators."""
