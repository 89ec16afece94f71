"""Reading the raw feeds and storing layer tables."""
