"""The dates and model settings a deployment runs with.

The defaults describe the sample deployment shipped with the tables: the risk
table learns from September 2025, the detector trains and calibrates on
1-29 October, and scoring runs for 30 October. A daily production run would
pass ``Schedule(run_date=yesterday())`` or use the command-line entry points.
"""

from __future__ import annotations

import dataclasses
import datetime as dt


def yesterday() -> str:
    return (dt.date.today() - dt.timedelta(days=1)).isoformat()


@dataclasses.dataclass(frozen=True)
class Schedule:
    # Risk-table window: sign-ups labelled from evidence.
    risk_start: str = "2025-09-01"
    risk_end: str = "2025-09-30"
    # Detector training and calibration window.
    train_start: str = "2025-10-01"
    train_end: str = "2025-10-29"
    # Daily scoring date.
    run_date: str = "2025-10-30"
    # Ranges for multi-day scoring, backfills and daily monitoring.
    score_start: str = "2025-10-01"
    score_end: str = "2025-10-31"
    backfill_start: str = "2025-10-25"
    backfill_end: str = "2025-10-31"

    def with_run_date(self, run_date: str) -> "Schedule":
        return dataclasses.replace(self, run_date=str(run_date))


DEFAULT_SCHEDULE = Schedule()
