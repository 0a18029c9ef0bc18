"""Run parameters.

Every result that depends on "today" takes an explicit ``as_of`` instant
instead of the wall clock, so a rebuild over the same extracts gives the same
rows.  ``run_ts`` stamps the tables of one run (``updated_at`` and friends).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc

# Default reference instant of the shipped extracts (midnight UTC).
DEFAULT_AS_OF = dt.datetime(2026, 1, 12, tzinfo=UTC)


def _now() -> dt.datetime:
    return dt.datetime.now(tz=UTC).replace(microsecond=0)


@dataclass(frozen=True)
class RunConfig:
    """The clock of one run.

    ``as_of`` is midnight UTC of the reference day; the activity windows are
    counted back from it.  ``run_ts`` is the instant stamped on outputs.
    """

    as_of: dt.datetime = DEFAULT_AS_OF
    run_ts: dt.datetime = field(default_factory=_now)
    recent_days: int = 30
    active_days: int = 90

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.astimezone(UTC).date()

    @property
    def recent_cutoff(self) -> dt.datetime:
        """Start of the "last 30 days" window (inclusive, no upper bound)."""
        return self.as_of - dt.timedelta(days=self.recent_days)

    @property
    def active_cutoff(self) -> dt.datetime:
        """Last app session at or after this instant means digitally active."""
        return self.as_of - dt.timedelta(days=self.active_days)

    def with_as_of(self, as_of: dt.datetime) -> "RunConfig":
        return RunConfig(as_of=as_of, run_ts=self.run_ts,
                         recent_days=self.recent_days, active_days=self.active_days)


def parse_as_of(text: str) -> dt.datetime:
    """'2026-01-12' -> midnight UTC of that day."""
    d = dt.date.fromisoformat(text)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)
