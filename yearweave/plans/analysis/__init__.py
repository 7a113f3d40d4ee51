"""Rankings, trends and models over the panel."""
