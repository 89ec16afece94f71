"""Layer builds and the named report queries over the raw feeds."""
