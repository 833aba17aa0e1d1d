"""Data ingestion and storage: source schemas, readers, Bronze loaders and persisted tables."""
