"""General-purpose, skew-tolerant DataFrame operators with no banking-specific logic."""
