"""Predefined queries that run a warehouse-wide job and return a report of the run."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cofferlake.incremental.loads import append_transactions, merge_accounts
from cofferlake.incremental.replay import replay_runs, with_run_numbers
from cofferlake.incremental.schedule import CATCH_UP_RUNS, Run
from cofferlake.plans.adhoc import DataSource, open_on_bronze, open_warehouse
from cofferlake.plans.purge import purge

logger = logging.getLogger(__name__)
