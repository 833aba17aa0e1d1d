"""The Silver layer: raw rows cleaned, deduplicated by key and validated."""
