"""Reading, loading and writing the panel tables."""
