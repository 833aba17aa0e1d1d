"""Scheduled runs."""

from datetime import datetime
from typing import NamedTuple

from cofferlake.sources.tables import WriteStep


class Run(NamedTuple):
    """A scheduled run, identified by `time`, that reads the raw rows delivered before `landed_before`.

    If `landed_before` is None, all landed rows are visible. Run times must be strictly increasing.
    """

    time: datetime
    landed_before: datetime | None = None

    @property
    def step(self) -> WriteStep:
        """The idempotency key that tables record for this run, so that a rerun writes nothing."""
        return WriteStep("schedule", self.time.isoformat(timespec="microseconds"))


# Default schedule that the predefined queries replay into a new warehouse: an initial load, a mid-year
# run, and a final catch-up run with no landing cutoff.
CATCH_UP_RUNS = (
    Run(datetime(2025, 1, 1), landed_before=datetime(2025, 1, 1)),
    Run(datetime(2025, 7, 1), landed_before=datetime(2025, 7, 1)),
    Run(datetime(2026, 2, 1)),
)
