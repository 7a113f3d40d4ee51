"""Maintain entity names, aliases and group memberships."""
