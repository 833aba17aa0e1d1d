"""Warehouse models and the jobs that build, update and refresh them."""
