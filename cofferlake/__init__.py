"""A retail banking data warehouse on PySpark, with batch and streaming pipelines from raw extracts to validated KPIs."""

from cofferlake.plans.warehouse import Warehouse
from cofferlake.rules import Rules
from cofferlake.session import start_session
from cofferlake.sources.extracts import parquet_source

__all__ = ["Rules", "Warehouse", "parquet_source", "start_session"]
