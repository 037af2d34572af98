"""Run-wide parameters shared by every step of one warehouse run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """One ``as_of`` date, one load time ``now`` and one ``run_id`` per run.

    Making the clock an argument keeps runs reproducible: the same inputs and
    the same context always give the same tables.
    """

    as_of: date = field(default_factory=lambda: _utc_now().date())
    now: datetime = field(default_factory=_utc_now)
    run_id: str = "manual"

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            object.__setattr__(self, "now", self.now.replace(tzinfo=timezone.utc))

    @classmethod
    def at(cls, day: date, run_id: str) -> "RunContext":
        """Context of a run taking place at midnight UTC of ``day``."""
        return cls(as_of=day, now=datetime(day.year, day.month, day.day, tzinfo=timezone.utc), run_id=run_id)
