"""Enrich, aggregate and reshape the panel."""
