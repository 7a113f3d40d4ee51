"""Read, validate and compare archived releases."""
