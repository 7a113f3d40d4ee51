"""End-to-end pipeline from provider observations to a published release."""
