"""Data quality checks. Each returns the rows that violate it, so an empty result means it passed."""
