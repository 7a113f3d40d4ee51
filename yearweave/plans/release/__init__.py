"""Export, publish, validate and deliver releases."""
