"""SCD Type 2 account history, built from periodic snapshots or backfilled from all raw account states."""
