"""Incremental loading of Silver accounts and transactions, and the tables maintained alongside them."""
