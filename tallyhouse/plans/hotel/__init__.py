"""Schema constraints, loading and maintenance for the hotel database."""
